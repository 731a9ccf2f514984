"""Prepare and preview upserts of new scores into the scores table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    max_by,
    when,
)

from gaugewell.schemas import WINDOW_KEY


def get_latest_scores(updates: DataFrame) -> DataFrame:
    """Deduplicate updates, keeping the latest by `scored_at` for each window.

    Uses an aggregation rather than a ranking window so duplicates are combined before the shuffle.
    """
    value_cols = [name for name in updates.columns if name not in WINDOW_KEY]
    latest_values = (max_by(name, "scored_at").alias(name) for name in value_cols)
    return updates.groupBy(*WINDOW_KEY).agg(*latest_values)


def drop_stale_updates(latest_scores: DataFrame, target: DataFrame) -> DataFrame:
    """Drop rows from the output of `get_latest_scores` that are older than the target's score."""
    target_timestamps = target.select(*WINDOW_KEY, col("scored_at").alias("stored_at"))
    joined = latest_scores.join(target_timestamps, list(WINDOW_KEY), "left")
    is_current = isnull("stored_at") | (col("scored_at") >= col("stored_at"))
    return joined.filter(is_current).drop("stored_at")


def find_merge_conflicts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Find duplicate window keys in `updates` and report how each would affect a merge."""
    duplicates = (
        updates.groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("source_rows"),
            count_distinct("scored_at").alias("scoring_runs"),
            (F.min("is_anomaly") != F.max("is_anomaly")).alias("verdicts_differ"),
        )
        .filter(col("source_rows") > 1)
    )
    target_keys = target.select(*WINDOW_KEY, lit("merge_fails").alias("effect"))
    return duplicates.join(target_keys, list(WINDOW_KEY), "left").fillna(
        {"effect": "duplicate_insert"}
    )


def find_prediction_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Find the anomalies that merging the latest updates would add ("new"), raise or clear."""
    previous_scores = target.select(
        *WINDOW_KEY,
        col("is_anomaly").alias("was_anomaly"),
        col("anomaly_score").alias("old_score"),
    )
    was_anomaly = col("was_anomaly")
    change_type = (
        when(was_anomaly.isNull(), "new")
        .when(was_anomaly == 0, "raised")
        .otherwise("cleared")
    )
    return (
        get_latest_scores(updates)
        .join(previous_scores, list(WINDOW_KEY), "left")
        .filter(col("is_anomaly") != coalesce(was_anomaly, lit(0)))
        .select(
            *WINDOW_KEY,
            change_type.alias("change"),
            "old_score",
            col("anomaly_score").alias("new_score"),
            "scored_at",
        )
    )
