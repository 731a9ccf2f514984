"""Device incident detection: outages, stuck sensors, risk alerts and anomaly episodes."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lag, lead, lit, when

from gaugewell.functions.logic import all_of, fails
from gaugewell.functions.numbers import is_finite
from gaugewell.functions.risk import RISK_THRESHOLD
from gaugewell.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    timestamp_or_now,
    seconds_between,
)
from gaugewell.operators.runs import LagAccessor, repartition_by_time_bucket, merge_runs
from gaugewell.schemas import SENSORS
from gaugewell.session import get_shuffle_partitions


def detect_outages(
    readings: DataFrame, now: datetime | None = None, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find gaps longer than `max_gap` in each device's readings; `back_at` is null if ongoing."""
    max_gap_seconds = max_gap.total_seconds()
    # An outage cannot fit in a `max_gap` bucket, so only its first and last timestamps matter.
    activity = (
        readings.filter(col("event_time_ts") <= timestamp_or_now(now))
        .groupBy("device_id", floor_time("event_time_ts", max_gap).alias("slot"))
        .agg(
            F.min("event_time_ts").alias("run_start"),
            F.max("event_time_ts").alias("run_end"),
        )
    )

    def is_within_max_gap(previous: LagAccessor) -> Column:
        return seconds_between(previous("run_end"), "run_start") <= max_gap_seconds

    gaps = merge_runs(activity, is_within_max_gap, {}, DAY).select(
        "device_id",
        col("run_end").alias("last_seen"),
        col("next_start").alias("back_at"),
        seconds_between("run_end", coalesce("next_start", timestamp_or_now(now))).alias(
            "silent_seconds"
        ),
    )
    return gaps.filter(col("silent_seconds") > max_gap_seconds)


def detect_stuck_sensors(readings: DataFrame, min_instants: int = 10) -> DataFrame:
    """Find runs of at least `min_instants` timestamps with all sensors finite and unchanged."""
    # Non-finite values, or conflicting values at one timestamp, become null and never match.
    sensor_aggs = [
        when((F.min(name) == F.max(name)) & is_finite(F.max(name)), F.max(name)).alias(
            name
        )
        for name in SENSORS
    ]

    def is_unchanged(previous: LagAccessor) -> Column:
        return all_of(previous(name) == col(name) for name in SENSORS)

    # The aggregation and the lag/lead window share one shuffle. Partial and final aggregation
    # then run in the same task, so double the partition count to halve the rows per task.
    num_partitions = 2 * get_shuffle_partitions(readings.sparkSession)
    instants = _aggregate_by_timestamp(
        repartition_by_time_bucket(readings, "event_time_ts", HOUR, num_partitions),
        *sensor_aggs,
        by=["lane"]
    )
    meets_min_length = col("instants") >= min_instants
    candidates = _drop_singleton_runs(instants, is_unchanged, keep=meets_min_length)
    runs = merge_runs(
        # Healthy sensors leave few candidates; repartition to merge them in a separate stage.
        repartition_by_time_bucket(candidates, "run_start", HOUR),
        is_unchanged,
        {"instants": F.sum, **dict.fromkeys(SENSORS, F.max)},
        HOUR,
        keep=meets_min_length,
    )
    return runs.select("device_id", "run_start", "run_end", "instants", *SENSORS)


def max_risk_per_timestamp(readings: DataFrame) -> DataFrame:
    """Return the max risk per device and timestamp, as singleton runs for `merge_risk_runs`."""
    scored = readings.filter(isnotnull("risk_score"))
    return _aggregate_by_timestamp(scored, F.max("risk_score").alias("peak_risk"))


def merge_risk_runs(
    runs: DataFrame, threshold: float = RISK_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Merge consecutive runs on the same side of `threshold`, per device and `by` group.

    Accepts both singleton and previously merged runs. A run at or below the threshold is returned
    only if it is the device's last, so that a later batch can resume from it.
    """
    is_high_risk = col("peak_risk") > threshold
    return merge_runs(
        runs,
        lambda previous: (previous("peak_risk") > threshold) == is_high_risk,
        {"instants": F.sum, "peak_risk": F.max},
        HOUR,
        keep=is_high_risk | isnull("next_start"),
        by=by,
    )


def runs_to_alerts(runs: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Convert high-risk runs from `merge_risk_runs` to alerts; `cleared_at` is null while open."""
    return runs.filter(col("peak_risk") > threshold).select(
        "device_id",
        col("run_start").alias("raised_at"),
        col("next_start").alias("cleared_at"),
        "instants",
        "peak_risk",
    )


def merge_anomaly_episodes(scores: DataFrame) -> DataFrame:
    """Merge each device's overlapping or adjacent anomalous windows into episodes."""
    anomalous = scores.filter(col("is_anomaly") == 1).select(
        "device_id",
        col("window_start").alias("run_start"),
        col("window_end").alias("run_end"),
        lit(1).alias("windows"),
        col("anomaly_score").alias("peak_score"),
        col("risk_max_5m").alias("peak_risk"),
    )
    episodes = merge_runs(
        anomalous,
        lambda previous: col("run_start") <= previous("run_end"),
        {"windows": F.sum, "peak_score": F.max, "peak_risk": F.max},
        DAY,
    )
    gap_minutes = seconds_between("previous_end", "run_start") / MINUTE.total_seconds()
    return episodes.select(
        "device_id",
        col("run_start").alias("episode_start"),
        col("run_end").alias("episode_end"),
        "windows",
        "peak_score",
        "peak_risk",
        gap_minutes.cast("long").alias("minutes_since_previous"),
    )


def _drop_singleton_runs(
    instants: DataFrame, is_same_run: Callable[[LagAccessor], Column], keep: Column
) -> DataFrame:
    """Drop rows that differ from both neighbours in their time bucket, unless they satisfy `keep`.

    The remaining rows record the timestamps of their differing neighbours, so that `merge_runs`
    still detects those run boundaries.
    """
    window_spec = Window.partitionBy("device_id", "lane").orderBy("run_start")

    def neighbour_ts_if_different(offset_fn: Callable[[str], Column]) -> Column:
        differs = fails(is_same_run(lambda name: offset_fn(name).over(window_spec)))
        return when(differs, offset_fn("run_start").over(window_spec))

    with_boundaries = instants.withColumns(
        {
            "previous_end": neighbour_ts_if_different(lag),
            "next_start": neighbour_ts_if_different(lead),
        }
    )
    return with_boundaries.filter(
        isnull("previous_end") | isnull("next_start") | keep
    ).drop("lane")


def _aggregate_by_timestamp(
    readings: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per device, `by` group and event time, deduplicating before any sort."""
    grouped = readings.groupBy(
        "device_id", *by, col("event_time_ts").alias("run_start")
    )
    return grouped.agg(*aggregates).withColumns(
        {"run_end": col("run_start"), "instants": lit(1).cast("long")}
    )
