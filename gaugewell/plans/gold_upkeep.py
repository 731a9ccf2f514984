"""Batch jobs that rebuild or repair a gold table from historical clean readings."""

from datetime import datetime

from pyspark.sql import DataFrame

from gaugewell.operators.lateness import (
    Schedule,
    compute_late_corrections,
    compute_scheduled_metrics,
)
from gaugewell.operators.windows import compute_sliding_metrics
from gaugewell.sources.protocols import KeyedTable
from gaugewell.sources.shared import truncate_lineage


def backfill(readings: DataFrame, gold: KeyedTable) -> None:
    """Overwrite `gold` with the metrics for every window, including late readings."""
    gold.replace(compute_sliding_metrics(readings))


def replay(
    readings: DataFrame, gold: KeyedTable, schedule: Schedule = Schedule()
) -> None:
    """Overwrite `gold` with the output that the scheduled stream would have written."""
    gold.replace(compute_scheduled_metrics(readings, schedule))


def repair(
    readings: DataFrame,
    gold: KeyedTable,
    schedule: Schedule = Schedule(),
    since: datetime | None = None,
) -> DataFrame:
    """Upsert and return recomputed metrics for the windows that dropped late readings.

    Pass the time of the last repair as `since` to correct only for readings dropped after it.
    """
    corrections = truncate_lineage(compute_late_corrections(readings, schedule, since))
    gold.merge(corrections)
    return corrections
