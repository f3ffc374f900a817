"""Predict whether a solar region that flared on a given day will produce a major flare the next day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    expr,
    lit,
    log1p,
    trim,
    unix_date,
    upper,
    zeroifnull,
)

from perilune.functions.solar import flare_flux, is_major_flare
from perilune.functions.times import utc_date
from perilune.plans.learning.holdout import (
    FIRST_TEST_DATE,
    Forecast,
    linear_score,
    split_name,
)
from perilune.reporting import report
from perilune.schemas import EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.scratch import materialise

REGION_KEY = ("mission_name", "active_region_number")
LOOKBACK_DAYS = 3


def region_days(events: DataFrame) -> DataFrame:
    """Build the `inputs` features and `major_next_day` label for each region and day with flares.

    Features use only data available by the end of that day: its flare counts and strength, and prior days' counts.
    """
    daily_stats = (
        events.filter(
            "event_type = 'FLR' AND event_time IS NOT NULL AND active_region_number IS NOT NULL"
        )
        .withColumn(
            "strength", zeroifnull(log1p(flare_flux(upper(trim("class_type")))))
        )
        .groupBy(*REGION_KEY, utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("flares"),
            count_if(is_major_flare("class_type")).alias("majors"),
            F.max("strength").alias("peak"),
            avg("strength").alias("typical"),
        )
    )
    region_window = Window.partitionBy(*REGION_KEY).orderBy(unix_date("event_date"))
    lookback_window = region_window.rangeBetween(-LOOKBACK_DAYS, -1)
    counts = [
        col("flares"),
        col("majors"),
        F.sum("flares").over(lookback_window),
        F.sum("majors").over(lookback_window),
    ]
    return daily_stats.select(
        *REGION_KEY,
        "event_date",
        (zeroifnull(F.sum("majors").over(region_window.rangeBetween(1, 1))) > 0).alias(
            "major_next_day"
        ),
        array(*[log1p(zeroifnull(count)) for count in counts], "peak", "typical").alias(
            "inputs"
        ),
    )


def forecast_flares(
    events: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> Forecast:
    """Fit a logistic regression on the days before `first_test_date`, and score all days.

    Fall back to a constant smoothed base rate if the training set does not contain both classes.
    """
    split = split_name(col("event_date"), first_test_date)
    daily_features, _ = materialise(
        region_days(events).withColumn("split_name", split), "region-days"
    )
    count_rows = (
        daily_features.groupBy("split_name", "major_next_day").count().collect()
    )
    class_counts = {
        name: {
            label: count for row_split, label, count in count_rows if row_split == name
        }
        for name in ("train", "test")
    }

    examples = daily_features.withColumns(
        {
            "features": array_to_vector(col("inputs")),
            "label": expr("int(major_next_day)"),
        }
    )
    method = "regression" if len(class_counts["train"]) == 2 else "base_rate"
    if method == "regression":
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            examples.filter("split_name = 'train'")
        )
        scored = examples.withColumn(
            "probability", 1 / (1 + exp(-linear_score(model, "inputs")))
        )
    else:
        base_rate = (class_counts["train"].get(True, 0) + 1) / (
            sum(class_counts["train"].values()) + 2
        )
        scored = examples.withColumn("probability", lit(base_rate))

    area_under_roc = None
    if len(class_counts["test"]) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        area_under_roc = evaluator.evaluate(scored.filter("split_name = 'test'"))
    split_sizes = {
        f"{name}_rows": sum(counts.values()) for name, counts in class_counts.items()
    }
    return Forecast(
        scored.select(
            *REGION_KEY, "event_date", "split_name", "major_next_day", "probability"
        ),
        report(
            "forecast_flares",
            method=method,
            **split_sizes,
            test_area_under_roc=area_under_roc,
        ),
    )


def flare_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a next-day M- or X-class flare for each region and day with flares."""
    return forecast_flares(read_table(spark, data_dir, EVENTS)).scored
