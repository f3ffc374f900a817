"""Predict the transit time from a coronal mass ejection (CME) to its shock arrival."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from perilune.config import QUANTILE_ACCURACY
from perilune.functions.times import HOUR, time_between, utc_date
from perilune.plans.learning.holdout import (
    FIRST_TEST_DATE,
    Forecast,
    linear_score,
    split_name,
)
from perilune.plans.silver.event_details import EVENT_KEY_COLUMNS, extract_cme_analyses
from perilune.plans.silver.event_parsing import event_versions
from perilune.plans.weather.links import parse_linked_ids
from perilune.reporting import report
from perilune.schemas import RAW_EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.scratch import materialise

ASTRONOMICAL_UNIT_KM = 149_597_870.7
# Speeds outside this range are treated as measurement errors and clamped to the nearest bound.
PLAUSIBLE_SPEED_KM_S = (50.0, 5000.0)
PLAUSIBLE_TRANSIT_HOURS = (1.0, 1000.0)
MIN_TRAINING_ROWS = 10


def compute_transit_times(responses: DataFrame) -> DataFrame:
    """Compute `transit_hours` to the first subsequent linked shock for each CME with a start time and speed."""
    cmes = extract_cme_analyses(responses).filter(
        "start_time IS NOT NULL AND speed_km_s IS NOT NULL"
    )
    shocks = (
        event_versions(
            responses.filter("coalesce(event_type, source_endpoint) = 'IPS'")
        )
        .select(
            "mission_name", explode(parse_linked_ids()).alias("event_id"), "event_time"
        )
        .distinct()
    )
    hours = time_between("start_time", "event_time", HOUR)
    return (
        cmes.join(shocks, list(EVENT_KEY_COLUMNS), "left")
        .groupBy(*cmes.columns)
        .agg(F.min(when(hours > 0, hours)).alias("transit_hours"))
    )


def forecast_arrivals(
    responses: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> Forecast:
    """Regress log transit time on log speed and width for CMEs before `first_test_date`, and score all CMEs.

    Fall back to a constant-speed estimate using the initial speed if there are too few observed arrivals to train on.
    """
    split = split_name(utc_date("start_time"), first_test_date)
    transits, _ = materialise(
        compute_transit_times(responses).withColumn("split_name", split), "transits"
    )

    speed = _clamp(col("speed_km_s"), PLAUSIBLE_SPEED_KM_S)
    width_features = [
        zeroifnull("half_angle_deg"),
        isnull("half_angle_deg").cast("double"),
    ]
    examples = transits.withColumn("inputs", array(log(speed), *width_features))
    train_df = examples.filter(
        "split_name = 'train' AND transit_hours IS NOT NULL"
    ).select(
        array_to_vector(col("inputs")).alias("features"),
        log("transit_hours").alias("label"),
    )
    train_rows = train_df.count()
    if train_rows >= MIN_TRAINING_ROWS:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        method = "regression"
        hours = exp(linear_score(model, "inputs"))
    else:
        method = "constant_speed"
        hours = ASTRONOMICAL_UNIT_KM / speed / HOUR.total_seconds()
    scored = examples.withColumn(
        "predicted_hours", _clamp(hours, PLAUSIBLE_TRANSIT_HOURS)
    )

    abs_error = expr("abs(predicted_hours - transit_hours)")
    test_stats = scored.filter("split_name = 'test'").agg(
        count(abs_error), percentile_approx(abs_error, 0.5, QUANTILE_ACCURACY)
    )
    test_rows, median_error = test_stats.first()
    metrics = {
        "train_rows": train_rows,
        "test_rows": test_rows,
        "test_median_error_hours": median_error,
    }
    return Forecast(
        scored.select(
            *EVENT_KEY_COLUMNS,
            "start_time",
            "speed_km_s",
            "split_name",
            "transit_hours",
            "predicted_hours",
        ),
        report("forecast_arrivals", method=method, **metrics),
    )


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return least(greatest(value, lit(bounds[0])), lit(bounds[1]))


def shock_arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CME's predicted transit time and, where available, its observed transit time."""
    return forecast_arrivals(read_table(spark, data_dir, RAW_EVENTS)).scored
