"""Streaming jobs that score windows or incrementally update tables from a stream of scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewell.functions.times import timestamp_or_now
from gaugewell.ml.forest import Scorer
from gaugewell.ml.scoring import flagged_windows, score_windows
from gaugewell.operators.dashboard import hourly_anomaly_rate
from gaugewell.operators.frames import cached
from gaugewell.operators.merging import get_latest_scores, drop_stale_updates
from gaugewell.schemas import (
    DOUBLE,
    LONG,
    SCORED_WINDOW,
    TIMESTAMP,
    WINDOW_KEY,
    build_schema,
)
from gaugewell.sources.protocols import KeyedTable, Sink, Source
from gaugewell.sources.versioned import VersionedTable
from gaugewell.streaming.job import EachBatch, StreamJob
from gaugewell.streaming.medallion import closed_windows

MODEL_ALERT = build_schema(
    field for field in SCORED_WINDOW if field.name not in ("is_anomaly", "scored_at")
)
HOURLY_RATE = build_schema(
    hour_ts=TIMESTAMP, total_windows=LONG, anomaly_count=LONG, anomaly_rate=DOUBLE
)


def score_merge_job(updates: Source, scores: KeyedTable) -> StreamJob:
    """Build a job that upserts the latest score for each window, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(get_latest_scores(batch_df)) as latest_df:
            _upsert_latest_scores(latest_df, scores)

    return StreamJob("score_merge", updates, EachBatch(upsert_batch))


def hourly_rate_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the hourly rate table for `hourly_rate_job`, stored at `path`."""
    return VersionedTable(spark, path, HOURLY_RATE, ("hour_ts",))


def hourly_rate_job(
    updates: Source, scores: KeyedTable, hourly_rates: KeyedTable
) -> StreamJob:
    """Build a job that upserts scores like `score_merge_job` and refreshes hourly anomaly rates.

    Hours affected by a micro-batch are recomputed from the scores, because applying deltas would
    not be idempotent on replay. Backfill `hourly_rates` with `rebuild_hourly_rates` first.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(get_latest_scores(batch_df)) as latest_df:
            _upsert_latest_scores(latest_df, scores)
            hourly_rates.merge(
                hourly_anomaly_rate(lookback=None).of(scores.read_near(latest_df))
            )

    return StreamJob("hourly_rate", updates, EachBatch(upsert_batch))


def rebuild_hourly_rates(scores: KeyedTable, hourly_rates: KeyedTable) -> None:
    """Overwrite `hourly_rates` with anomaly rates recomputed from all stored scores."""
    hourly_rates.replace(hourly_anomaly_rate(lookback=None).of(scores.read()))


def hourly_rates_since(
    scores: KeyedTable, hourly_rates: KeyedTable, since: datetime
) -> DataFrame:
    """Return hourly anomaly rates for windows ending at or after `since`.

    The first hour may be partial, so it is computed directly from the scores.
    """
    first_hour_df = scores.read_near(
        scores.spark.range(1).select(timestamp_or_now(since).alias("window_end"))
    )
    partial_hour_df = first_hour_df.filter(col("window_end") >= timestamp_or_now(since))
    later_rates_df = hourly_rates.read().filter(
        col("hour_ts") > timestamp_or_now(since)
    )
    return (
        hourly_anomaly_rate(lookback=None)
        .of(partial_hour_df)
        .unionByName(later_rates_df)
    )


def new_window_scoring_job(
    gold: Source, scorer: Scorer, scores: KeyedTable, now: datetime | None = None
) -> StreamJob:
    """Build a job that scores unscored gold windows without modifying existing scores."""

    def score_new_windows(batch_df: DataFrame, _: int) -> None:
        unscored_df = batch_df.join(
            scores.read_near(batch_df), list(WINDOW_KEY), "left_anti"
        )
        scores.append(
            score_windows(unscored_df, scorer).withColumn(
                "scored_at", timestamp_or_now(now)
            )
        )

    return StreamJob("new_window_scoring", gold, EachBatch(score_new_windows))


def model_alert_job(silver: Source, scorer: Scorer, alerts: Sink) -> StreamJob:
    """Build a job that appends flagged windows to `alerts` as they close, bypassing gold."""
    return StreamJob(
        "model_alerts",
        silver,
        alerts,
        lambda df: flagged_windows(closed_windows(df), scorer),
    )


def _upsert_latest_scores(latest_df: DataFrame, scores: KeyedTable) -> None:
    scores.merge(drop_stale_updates(latest_df, scores.read_near(latest_df)))
