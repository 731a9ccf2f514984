"""Detect gradual wear from daily vibration trends that five-minute windows cannot capture."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    datediff,
    flatten,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gaugewell.functions.numbers import is_finite
from gaugewell.functions.risk import FULL_RISK_VIBRATION, RISK_THRESHOLD
from gaugewell.functions.times import WEEK, timestamp_or_now, time_before, utc_date
from gaugewell.operators.cumulative import running_totals

# Vibration level that reaches the risk threshold with no contribution from temperature.
VIBRATION_LIMIT = RISK_THRESHOLD * FULL_RISK_VIBRATION


def compute_vibration_trends(
    readings: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = WEEK,
    min_days: int = 3,
) -> DataFrame:
    """Compute the `slope` of daily median vibration per device with at least `min_days` of data.

    The slope is the median over all pairs of days (the Theil-Sen estimator), so it is robust to an
    outlier day. `days_to_limit` is measured from the last day: 0 if `VIBRATION_LIMIT` is reached,
    otherwise null if vibration isn't rising. Medians are exact and use the lower middle value for
    even counts.
    """
    event_time = col("event_time_ts")
    recent = readings.filter(
        (event_time >= time_before(now, lookback))
        & (event_time < timestamp_or_now(now))
    )
    daily_levels = sort_array(collect_list(struct("day", "level"))).alias("levels")
    device_series = (
        _daily_medians(recent.filter(is_finite("vibration")))
        .groupBy("device_id")
        .agg(daily_levels)
    )
    trends = device_series.filter(size("levels") >= min_days).select(
        "device_id",
        size("levels").cast("long").alias("days"),
        array_max("levels")["day"].alias("last_date"),
        array_max("levels")["level"].alias("last_level"),
        _median_slope(col("levels")).alias("slope"),
    )
    margin = VIBRATION_LIMIT - col("last_level")
    slope = col("slope")
    return trends.withColumn(
        "days_to_limit", when(margin <= 0, 0.0).when(slope > 0, margin / slope)
    )


def _daily_medians(readings: DataFrame) -> DataFrame:
    """Compute each device's daily median from running counts, avoiding skew from hot keys."""
    dated = readings.withColumns({"day": utc_date("event_time_ts"), "readings": lit(1)})
    running_counts = running_totals(
        dated, "vibration", ["readings"], by=["device_id", "day"]
    )
    upper_half = running_counts.filter(
        2 * col("readings_so_far") >= col("readings_total")
    )
    return upper_half.groupBy("device_id", "day").agg(F.min("vibration").alias("level"))


def _median_slope(daily_levels: Column) -> Column:
    def compute_pairwise_slopes(later: Column, index: Column) -> Column:
        def compute_slope(earlier: Column) -> Column:
            return (later["level"] - earlier["level"]) / datediff(
                later["day"], earlier["day"]
            )

        return transform(F.slice(daily_levels, 1, index), compute_slope)

    slopes = sort_array(flatten(transform(daily_levels, compute_pairwise_slopes)))
    return get(slopes, shiftright(size(slopes) - 1, 1))
