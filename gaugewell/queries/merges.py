"""Queries that upsert score updates into the scores table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewell.functions.times import WEEK
from gaugewell.operators import merging
from gaugewell.queries.common import create_warehouse_with_scores
from gaugewell.sources.extract import AS_OF, open_table, read_table
from gaugewell.streaming import scores


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest update for each window into the scores table."""
    target = create_warehouse_with_scores(spark, data_dir).scores
    target.merge(
        merging.get_latest_scores(read_table(spark, data_dir, "score_updates"))
    )
    return target.read()


def upsert_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scores from a stream that contains duplicate and out-of-order updates."""
    warehouse = create_warehouse_with_scores(spark, data_dir, hourly=True)
    updates = open_table(spark, data_dir, "score_updates")
    warehouse.drain(scores.score_merge_job(updates, warehouse.scores))
    return warehouse.scores.read()


def anomaly_rate_hourly_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Update hourly anomaly rates as predictions change and return the last week's rates."""
    warehouse = create_warehouse_with_scores(spark, data_dir, hourly=True)
    hourly_rates = scores.hourly_rate_table(spark, warehouse.folder("hourly_rates"))
    scores.rebuild_hourly_rates(warehouse.scores, hourly_rates)
    updates = open_table(spark, data_dir, "score_updates")
    warehouse.drain(scores.hourly_rate_job(updates, warehouse.scores, hourly_rates))
    return scores.hourly_rates_since(warehouse.scores, hourly_rates, now - WEEK)


def upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows with multiple updates, where a naive merge would fail or insert duplicates."""
    target = read_table(spark, data_dir, "device_anomalies")
    return merging.find_merge_conflicts(
        target, read_table(spark, data_dir, "score_updates")
    )


def upsert_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the anomalies that merging the updates would add, raise or clear, for alerting."""
    target = read_table(spark, data_dir, "device_anomalies")
    return merging.find_prediction_changes(
        target, read_table(spark, data_dir, "score_updates")
    )
