"""Audits of source data quality and of data loss during ingestion."""

from pyspark.sql import DataFrame, SparkSession

from gaugewell.operators import lateness, quality, routing
from gaugewell.sources.extract import read_table


def unrouted_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MQTT topics whose messages are silently dropped because no enabled rule matches."""
    messages = read_table(spark, data_dir, "mqtt_messages")
    return routing.find_unrouted_topics(
        messages, read_table(spark, data_dir, "topic_rules")
    )


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's messages rejected, or accepted with a missing sensor set to zero."""
    return quality.summarize_sender_quality(read_table(spark, data_dir, "raw_topic"))


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that skew the raw topic's partitions (at least 0.1% of keyed messages)."""
    return quality.find_hot_keys(read_table(spark, data_dir, "raw_topic"))


def raw_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw topic partition's load and the share of its most frequent key."""
    return quality.summarize_partition_load(read_table(spark, data_dir, "raw_topic"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw payload fields and types over time to detect firmware-related schema drift."""
    return quality.profile_fields(read_table(spark, data_dir, "raw_topic"))


def ingest_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the device messages that pass each stage from the broker to silver, per hour."""
    return quality.compute_hourly_funnel(read_table(spark, data_dir, "mqtt_messages"))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours when a device's clock skew exceeded a minute, which causes late readings."""
    return quality.detect_clock_skew(read_table(spark, data_dir, "enriched_topic"))


def risk_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored risk scores against the risk formula, per source and day."""
    return quality.audit_risk_scores(read_table(spark, data_dir, "sensor_events"))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of bronze ingestion lag to help tune the watermark delay."""
    return lateness.compute_ingest_lag(read_table(spark, data_dir, "sensor_events"))
