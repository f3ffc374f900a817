"""Clustering of mission days by event counts, as an alternative to fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count_if, lit, log1p

from perilune.functions.solar import is_major_flare
from perilune.functions.times import utc_date
from perilune.plans.learning.clustering import fit_clusters
from perilune.schemas import EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.scratch import materialise

COUNT_COLUMNS = ("flare_count", "shock_count", "particle_count", "major_count")
# A single initialisation often wastes a cluster on a few outlier days.
KMEANS_NUM_INITS = 6


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count flares, shocks, proton events and M- or X-class rows for each mission day with a timestamped event."""
    conditions = [
        *[col("event_type") == event_type for event_type in ("FLR", "IPS", "SEP")],
        is_major_flare("class_type"),
    ]
    return (
        events.filter("event_time IS NOT NULL")
        .groupBy("mission_name", utc_date("event_time").alias("event_date"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in zip(COUNT_COLUMNS, conditions)
            ]
        )
    )


def cluster_days(events: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Assign each mission day a `cluster_id` using k-means on log-scaled counts, numbered by increasing activity.

    Days with identical counts are fitted as one weighted point, so training cost grows little with data volume.
    """
    daily_counts, _ = materialise(count_daily_events(events), "mission-days")
    features = array_to_vector(array(*[log1p(name) for name in COUNT_COLUMNS]))
    weighted_points, _ = materialise(
        daily_counts.groupBy(*COUNT_COLUMNS).count(), "day-mixes"
    )
    k_means = KMeans(k=num_clusters, seed=seed, weightCol="count", tol=1e-2)
    model = fit_clusters(
        k_means, weighted_points.withColumn("features", features), KMEANS_NUM_INITS
    )
    if model is None:
        return daily_counts.withColumn("cluster_id", lit(0))

    activity_scores = [center.sum() for center in model.clusterCenters()]
    cluster_order = sorted(range(len(activity_scores)), key=activity_scores.__getitem__)
    cluster_id = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return model.transform(daily_counts.withColumn("features", features)).select(
        *daily_counts.columns, cluster_id.alias("cluster_id")
    )


def activity_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mission day with its event counts, assigned to one of four clusters."""
    return cluster_days(read_table(spark, data_dir, EVENTS))
