"""Batch simulation, from historical data, of how the scheduled gold stream handles late readings.

Readings ingested in the same schedule interval form a run. A run's watermark (`cutoff`) is the
maximum event time of all earlier runs minus the allowed lateness. Windows that end at or before
the watermark are closed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    when,
)

from gaugewell.functions.numbers import total
from gaugewell.functions.times import (
    MINUTE,
    subtract_duration,
    floor_time,
    timestamp_or_now,
    seconds_between,
    utc_date,
)
from gaugewell.operators.frames import broadcast_if_small
from gaugewell.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_SLIDE,
    WINDOWS_PER_READING,
    assign_windows,
    aggregate_window_metrics,
)
from gaugewell.sources.time_span import TimeSpan

_EVENT_TIME_COLUMN = "event_time_ts"
_LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Approximate quantiles have a relative rank error of about 1 / accuracy.
_LAG_ACCURACY = 10_000


@dataclass(frozen=True)
class Schedule:
    """The gold job's trigger interval and allowed lateness."""

    period: timedelta = timedelta(minutes=10)
    allowed_lateness: timedelta = ALLOWED_LATENESS


def with_watermarks(readings: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Add each run's watermark (`cutoff`, null in the first) and the final one (`final_cutoff`)."""
    with_run = readings.withColumn("run", floor_time("ingest_ts", schedule.period))
    # One row per run (144 a day regardless of volume), so an unpartitioned window is safe.
    runs = with_run.groupBy("run").agg(
        subtract_duration(F.max("event_time_ts"), schedule.allowed_lateness).alias(
            "reached"
        )
    )
    preceding_runs = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    all_runs = preceding_runs.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    watermarks = runs.select(
        "run",
        F.max("reached").over(preceding_runs).alias("cutoff"),
        F.max("reached").over(all_runs).alias("final_cutoff"),
    )
    return with_run.join(broadcast_if_small(watermarks), "run").drop("run")


def compute_scheduled_metrics(
    readings: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Reproduce the scheduled job's gold table: closed windows only, excluding late readings."""
    window_end = col("window.end")
    was_open = isnull("cutoff") | (window_end > col("cutoff"))
    windowed = assign_windows(with_watermarks(readings, schedule))
    return aggregate_window_metrics(
        windowed.filter(was_open & (window_end <= col("final_cutoff")))
    )


def compute_late_corrections(
    readings: DataFrame, schedule: Schedule = Schedule(), since: datetime | None = None
) -> DataFrame:
    """Recompute full metrics for windows with late readings (ingested from `since` on, if given).

    Affected windows are identified first, so only their readings are aggregated. `action` is
    "insert" if all of a window's readings were late, so it is missing from gold, else "update".
    """
    watermarked = with_watermarks(readings, schedule)
    was_closed = col("window.end") <= col("cutoff")
    late_candidates = watermarked.filter(col("event_time_ts") < col("cutoff"))
    if since is not None:
        late_candidates = late_candidates.filter(
            col("ingest_ts") >= timestamp_or_now(since)
        )
    affected_windows = (
        assign_windows(late_candidates)
        .filter(was_closed)
        .select("device_id", "window")
        .distinct()
    )

    slide_starts = (
        subtract_duration("window.end", (n + 1) * WINDOW_SLIDE)
        for n in range(WINDOWS_PER_READING)
    )
    by_slide = affected_windows.withColumn(
        "slide", explode(array(*slide_starts))
    ).groupBy("device_id", "slide")
    window_lookup = broadcast_if_small(
        by_slide.agg(collect_list("window").alias("windows"))
    )
    in_range = watermarked.filter(
        TimeSpan.of(
            window_lookup.withColumnRenamed("slide", _EVENT_TIME_COLUMN),
            _EVENT_TIME_COLUMN,
        ).holds()
    )
    with_slide = in_range.withColumn(
        "slide", floor_time(_EVENT_TIME_COLUMN, WINDOW_SLIDE)
    )
    affected_readings = with_slide.join(window_lookup, ["device_id", "slide"])

    windowed = affected_readings.withColumn("window", explode("windows"))
    metrics = aggregate_window_metrics(
        windowed, readings=count("*"), late_readings=count_if(was_closed)
    )
    action = when(col("late_readings") == col("readings"), "insert").otherwise("update")
    return metrics.withColumn("action", action)


def count_late_readings(
    readings: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Count each device's readings that arrive too late for some or all of their windows."""
    with_lateness = with_watermarks(readings, schedule).withColumn(
        "slides_behind", _slides_behind_watermark()
    )
    return with_lateness.groupBy("device_id").agg(
        *_late_reading_aggregates(col("slides_behind"), lit(1))
    )


def sweep_allowed_lateness(
    readings: DataFrame,
    minutes: Sequence[int] = (0, 5, 10, 20, 30, 60, 360, 1440),
    period: timedelta = Schedule.period,
) -> DataFrame:
    """Compute fleet-wide `count_late_readings` totals for each allowed lateness, in one pass.

    A larger value drops fewer readings, but delays every window and keeps more of them open.
    """
    lateness_counts = (
        with_watermarks(readings, Schedule(period, allowed_lateness=timedelta(0)))
        .groupBy(_slides_behind_watermark().alias("slides_behind"))
        .count()
    )
    allowed_slides = col("allowed_minutes") * (MINUTE // WINDOW_SLIDE)
    return (
        lateness_counts.withColumn("allowed_minutes", explode(lit(list(minutes))))
        .groupBy("allowed_minutes")
        .agg(
            *_late_reading_aggregates(
                col("slides_behind") - allowed_slides, col("count")
            )
        )
    )


def compute_ingest_lag(bronze: DataFrame) -> DataFrame:
    """Summarize event-to-bronze lag in seconds per ingest date; quantiles are approximate."""
    lags = bronze.filter(isnotnull("event_time_ts")).select(
        utc_date("ingest_ts").alias("ingest_date"),
        seconds_between("event_time_ts", "ingest_ts").alias("lag"),
    )
    daily_stats = lags.groupBy("ingest_date").agg(
        count("*").alias("readings"),
        count_if(col("lag") > ALLOWED_LATENESS.total_seconds()).alias(
            "over_10_minutes"
        ),
        F.max("lag").alias("max_lag"),
        percentile_approx("lag", list(_LAG_QUANTILES.values()), _LAG_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: col("quantiles")[index] for index, name in enumerate(_LAG_QUANTILES)
    }
    return daily_stats.withColumns(quantiles).drop("quantiles")


def _slides_behind_watermark() -> Column:
    """Count the window ends between a reading and its run's watermark; 0 in the first run."""
    seconds_behind = seconds_between(
        floor_time("event_time_ts", WINDOW_SLIDE), "cutoff"
    )
    return greatest(floor(seconds_behind / WINDOW_SLIDE.total_seconds()), lit(0))


def _late_reading_aggregates(slides_behind: Column, weight: Column) -> list[Column]:
    """Build the `count_late_readings` aggregates, counting each row as `weight` readings."""
    missed_windows = least(greatest(slides_behind, lit(0)), lit(WINDOWS_PER_READING))
    return [
        F.sum(weight).alias("readings"),
        total(when(missed_windows.between(1, WINDOWS_PER_READING - 1), weight)).alias(
            "partly_lost"
        ),
        total(when(missed_windows == WINDOWS_PER_READING, weight)).alias("wholly_lost"),
        F.sum(missed_windows * weight).alias("missed_windows"),
    ]
