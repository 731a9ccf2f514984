"""Gold metrics: clean readings aggregated per device and event-time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from gaugewell.functions.numbers import finite
from gaugewell.functions.risk import RISK_THRESHOLD
from gaugewell.functions.times import DAY, HOUR, floor_time, to_interval_string
from gaugewell.schemas import METRICS

# Five-minute windows slide every minute. A window closes once the latest event time across all
# devices is ten minutes (the watermark delay) past its end.
WINDOW_LENGTH = timedelta(minutes=5)
WINDOW_SLIDE = timedelta(minutes=1)
ALLOWED_LATENESS = timedelta(minutes=10)
WINDOWS_PER_READING = WINDOW_LENGTH // WINDOW_SLIDE

# Maps each mean metric to its source sensor column.
_MEANS = {
    "temp_avg_5m": "temperature",
    "vib_avg_5m": "vibration",
    "pressure_avg_5m": "pressure",
}


def assign_windows(readings: DataFrame, slide: timedelta = WINDOW_SLIDE) -> DataFrame:
    """Expand each reading into one row per `window` that contains it."""
    window = F.window(
        "event_time_ts", to_interval_string(WINDOW_LENGTH), to_interval_string(slide)
    )
    return readings.select("*", window)


def aggregate_window_metrics(windowed: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the five metrics and any `extra_aggs` per device and window from `assign_windows`.

    With map-side partial aggregation, even a high-volume device adds only one row per task and
    window to the shuffle.
    """
    aggregates = {
        **{metric: avg(sensor) for metric, sensor in _MEANS.items()},
        "temp_std_5m": stddev_samp("temperature"),
        "risk_max_5m": F.max("risk_score"),
        **extra_aggs,
    }
    grouped = windowed.groupBy("device_id", "window")
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())).select(
        "device_id",
        *METRICS,
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *extra_aggs,
    )


def compute_sliding_metrics(readings: DataFrame) -> DataFrame:
    """Compute the metrics and `readings` count for each sliding window."""
    return aggregate_window_metrics(assign_windows(readings), readings=count("*"))


def tumbling_metrics(readings: DataFrame) -> DataFrame:
    """Compute the metrics and `readings` count for each tumbling window."""
    return aggregate_window_metrics(
        assign_windows(readings, slide=WINDOW_LENGTH), readings=count("*")
    )


def merge_partial_metrics(left: Column, right: Column) -> Column:
    """Merge two partial aggregates of a window, each a struct of metrics and a `readings` count."""
    total_count = left.readings + right.readings
    means = [
        (
            (left[name] * left.readings + right[name] * right.readings) / total_count
        ).alias(name)
        for name in _MEANS
    ]

    def sum_squared_deviations(partial: Column) -> Column:
        return coalesce(partial.temp_std_5m**2 * (partial.readings - 1), lit(0.0))

    mean_diff = left.temp_avg_5m - right.temp_avg_5m
    sum_squares_between = mean_diff**2 * left.readings * right.readings / total_count
    sum_squares = (
        sum_squared_deviations(left)
        + sum_squared_deviations(right)
        + sum_squares_between
    )
    return struct(
        *means,
        sqrt(sum_squares / (total_count - 1)).alias("temp_std_5m"),
        greatest(left.risk_max_5m, right.risk_max_5m).alias("risk_max_5m"),
        total_count.alias("readings"),
    )


def compute_rollups(readings: DataFrame) -> DataFrame:
    """Compute hourly and daily rollups per device, deriving the daily ones from the hourly ones."""
    agg_specs = {
        "readings": (count("*"), F.sum),
        "risky_readings": (count_if(col("risk_score") > RISK_THRESHOLD), F.sum),
        "temp_min": (F.min("temperature"), F.min),
        "temp_sum": (F.sum("temperature"), F.sum),
        "temp_max": (F.max("temperature"), F.max),
        "vib_sum": (F.sum(finite("vibration")), F.sum),
        "vib_count": (count(finite("vibration")), F.sum),
        "pressure_sum": (F.sum(finite("pressure")), F.sum),
        "pressure_count": (count(finite("pressure")), F.sum),
        "risk_max": (F.max("risk_score"), F.max),
    }
    hourly = readings.groupBy(
        "device_id", floor_time("event_time_ts", HOUR).alias("period_start")
    ).agg(*(hourly_agg.alias(name) for name, (hourly_agg, _) in agg_specs.items()))
    daily = hourly.groupBy(
        "device_id", floor_time("period_start", DAY).alias("period_start")
    ).agg(
        *(rollup_func(name).alias(name) for name, (_, rollup_func) in agg_specs.items())
    )
    rollups = hourly.withColumn("grain", lit("hour")).unionByName(
        daily.withColumn("grain", lit("day"))
    )
    return rollups.select(
        "device_id",
        "grain",
        "period_start",
        "readings",
        "risky_readings",
        "temp_min",
        try_divide("temp_sum", "readings").alias("temp_avg"),
        "temp_max",
        try_divide("vib_sum", "vib_count").alias("vib_avg"),
        try_divide("pressure_sum", "pressure_count").alias("pressure_avg"),
        "risk_max",
    )
