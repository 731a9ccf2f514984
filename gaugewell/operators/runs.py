"""Sessionize intervals into runs without sorting a device's entire history in one task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from gaugewell.functions.logic import fails
from gaugewell.functions.times import floor_time

# Returns the named column's value from the previous row.
LagAccessor = Callable[[str], Column]
Aggregate = Callable[[str], Column]


def repartition_by_time_bucket(
    rows: DataFrame, time: str, slot: timedelta, tasks: int | None = None
) -> DataFrame:
    """Repartition `rows` by device and time bucket, into `tasks` partitions if given.

    The bucket is `time` floored to `slot` and is added as the `lane` column. As long as later
    groupings and joins use both keys, `merge_runs` can reuse this partitioning to avoid a shuffle.
    """
    time_bucket = floor_time(time, slot)
    num_partitions_arg = [] if tasks is None else [tasks]
    return rows.repartition(*num_partitions_arg, "device_id", time_bucket).withColumn(
        "lane", time_bucket
    )


def merge_runs(
    intervals: DataFrame,
    continues_run: Callable[[LagAccessor], Column],
    measures: Mapping[str, Aggregate],
    slot: timedelta,
    keep: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge each device's consecutive intervals into one run for as long as `continues_run` holds.

    Intervals have a `device_id`, a `run_start` that is unique per device, a `run_end` and the
    `measures` columns. Each run has the same columns, with the measures aggregated, plus
    `previous_end` and `next_start` from the adjacent runs. Runs that fail `keep` are filtered out
    but still count as adjacent. Runs passed back in as input retain their `previous_end` and
    `next_start`. The `by` columns are additional grouping keys alongside `device_id`.

    Runs are first built within time buckets of length `slot`, which spreads a high-volume device
    across many tasks. Only the first and last run of a bucket can cross its boundaries, so at most
    two rows per bucket are then merged per device. Input from `repartition_by_time_bucket` keeps
    its existing buckets.
    """
    keep_condition = lit(True) if keep is None else keep
    null_ts = lit(None).cast("timestamp")
    defaults = {
        "lane": floor_time("run_start", slot),
        "previous_end": null_ts,
        "next_start": null_ts,
    }
    bucketed = intervals.withColumns(
        {name: defaults[name] for name in defaults if name not in intervals.columns}
    )
    partial_runs = _merge_within_lanes(bucketed, continues_run, measures, by)

    is_complete = isnotnull("previous_end") & isnotnull("next_start")
    regrouped = partial_runs.filter(~is_complete | keep_condition).withColumn(
        "lane", when(is_complete, col("lane"))
    )
    return (
        _merge_within_lanes(regrouped, continues_run, measures, by)
        .filter(keep_condition)
        .drop("lane")
    )


def _merge_within_lanes(
    intervals: DataFrame,
    continues_run: Callable[[LagAccessor], Column],
    measures: Mapping[str, Aggregate],
    by: Sequence[str],
) -> DataFrame:
    """Merge intervals per device and `lane`. A non-null `previous_end` always starts a new run."""
    ordered_window = Window.partitionBy("device_id", "lane", *by).orderBy("run_start")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    extends_previous = isnull("previous_end") & continues_run(
        lambda name: lag(name).over(ordered_window)
    )
    with_boundaries = intervals.withColumns(
        {
            "starts_run": fails(extends_previous),
            "previous_end": coalesce(
                "previous_end", lag("run_end").over(ordered_window)
            ),
            "next_start": coalesce(
                "next_start", lead("run_start").over(ordered_window)
            ),
        }
    )
    return (
        with_boundaries.withColumn(
            "run_no", count_if("starts_run").over(cumulative_window)
        )
        .groupBy("device_id", "lane", *by, "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            min_by("previous_end", "run_start").alias("previous_end"),
            max_by("next_start", "run_start").alias("next_start"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .drop("run_no")
    )
