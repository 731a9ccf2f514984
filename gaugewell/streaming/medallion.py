"""Streaming jobs that process enriched events through the bronze, silver and gold tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, struct, when

from gaugewell.functions.logic import all_of
from gaugewell.functions.times import to_interval_string, utc_date
from gaugewell.operators import windows
from gaugewell.operators.frames import cached
from gaugewell.operators.readings import clean_readings, dropped_readings, to_bronze
from gaugewell.schemas import (
    COUNTED_WINDOW_METRICS,
    DAY_COLUMN,
    DOUBLE,
    LONG,
    METRICS,
    SENSORS,
    STRING,
    TIMESTAMP,
    WINDOW_KEY,
    build_schema,
)
from gaugewell.sources.protocols import KeyedTable, Sink, Source
from gaugewell.sources.versioned import VersionedTable
from gaugewell.streaming.job import EachBatch, StreamJob

DISTINCT_READING = build_schema(
    device_id=STRING,
    event_time_ts=TIMESTAMP,
    **dict.fromkeys(SENSORS, DOUBLE),
    risk_score=DOUBLE,
)
REVISED_WINDOW = build_schema(COUNTED_WINDOW_METRICS, batch_id=LONG)


def bronze_job(
    enriched: Source, bronze: Sink, now: datetime | None = None
) -> StreamJob:
    """Build a job that converts enriched records to typed rows and appends them to bronze."""
    return StreamJob("bronze", enriched, bronze, partial(to_bronze, now=now))


def silver_job(bronze: Source, silver: Sink) -> StreamJob:
    """Build a job that appends readings that pass validation to the silver table."""
    return StreamJob("silver", bronze, silver, clean_readings)


def dropped_readings_job(bronze: Source, quarantine: Sink) -> StreamJob:
    """Build a job that appends readings that fail validation to a quarantine table."""
    return StreamJob("dropped_readings", bronze, quarantine, dropped_readings)


def closed_windows(
    readings: DataFrame, allowed_lateness: timedelta = windows.ALLOWED_LATENESS
) -> DataFrame:
    """Aggregate a stream of clean readings into sliding windows, each emitted once when it closes.

    Only open windows are kept in state. A late reading still counts toward any of its windows that
    are open. Spark's watermark starts at the Unix epoch, so pre-1970 windows are always closed.
    """
    watermarked_df = readings.withWatermark(
        "event_time_ts", to_interval_string(allowed_lateness)
    )
    return windows.aggregate_window_metrics(windows.assign_windows(watermarked_df))


def gold_job(
    silver: Source, gold: Sink, allowed_lateness: timedelta = windows.ALLOWED_LATENESS
) -> StreamJob:
    """Build a job that appends `closed_windows` to gold, with a date column it can partition by."""

    def aggregate_with_date(readings: DataFrame) -> DataFrame:
        windows_df = closed_windows(readings, allowed_lateness)
        return windows_df.withColumn(DAY_COLUMN, utc_date("window_end"))

    return StreamJob("gold", silver, gold, aggregate_with_date)


def tumbling_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for `tumbling_job`, stored at `path`."""
    return VersionedTable(
        spark, path, REVISED_WINDOW, WINDOW_KEY, "window_end", hourly=True
    )


def tumbling_job(silver: Source, table: KeyedTable) -> StreamJob:
    """Build a job that upserts tumbling-window metrics, accepting arbitrarily late readings.

    Windows never close, so streaming state would be unbounded. The table holds the state instead:
    each micro-batch's metrics are merged with the stored ones. Each row records the last batch ID
    applied to it, which makes replays idempotent.
    """
    agg_cols = [*METRICS, "readings"]
    stored = col("stored")
    merged = windows.merge_partial_metrics(stored, struct(*agg_cols))
    update_exprs = {
        c: when(stored.isNull(), col(c)).otherwise(merged[c]) for c in agg_cols
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(windows.tumbling_metrics(batch_df)) as metrics_df:
            existing_df = table.read_near(metrics_df).select(
                *WINDOW_KEY, struct(*agg_cols, "batch_id").alias("stored")
            )
            table.merge(
                metrics_df.join(existing_df, list(WINDOW_KEY), "left")
                .filter(~stored.batch_id.eqNullSafe(batch_id))
                .withColumns({**update_exprs, "batch_id": lit(batch_id)})
            )

    return StreamJob("tumbling_windows", silver, EachBatch(upsert_batch))


def distinct_readings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for `deduplication_job`, stored at `path`."""
    key_cols = tuple(DISTINCT_READING.names)
    return VersionedTable(spark, path, DISTINCT_READING, key_cols, "event_time_ts")


def deduplication_job(silver: Source, table: KeyedTable) -> StreamJob:
    """Build a job that appends deduplicated readings, no matter how late duplicates arrive.

    To avoid unbounded streaming state, each micro-batch is anti-joined against the stored readings
    for the hours it covers.
    """
    key_cols = DISTINCT_READING.names

    def append_new_readings(batch_df: DataFrame, _: int) -> None:
        deduped_df = batch_df.select(key_cols).distinct().alias("fresh")
        condition = all_of(
            equal_null(f"fresh.{name}", f"stored.{name}") for name in key_cols
        )
        table.append(
            deduped_df.join(
                table.read_near(batch_df).alias("stored"), condition, "left_anti"
            )
        )

    return StreamJob("deduplication", silver, EachBatch(append_new_readings))
