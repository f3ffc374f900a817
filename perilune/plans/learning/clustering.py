"""K-means with multiple initialisations and a guard for inputs with fewer than two distinct points."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt, xxhash64

from perilune.session import run_in_parallel


def fit_clusters(
    k_means: KMeans, features_df: DataFrame, num_inits: int = 1
) -> KMeansModel | None:
    """Fit k-means on `features` with `num_inits` seeds in parallel and return the model with the lowest training cost.

    Return None if there are fewer than two distinct points, since Spark's k-means fails on such input.
    """
    feature_hash = xxhash64(unwrap_udt("features"))
    (has_distinct_points,) = features_df.agg(
        F.min(feature_hash) < F.max(feature_hash)
    ).first()
    if not has_distinct_points:
        return None
    estimators = [
        k_means.copy({k_means.seed: k_means.getSeed() + offset})
        for offset in range(num_inits)
    ]
    models = run_in_parallel(
        features_df.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
