"""Readers for a fleet data extract: a directory with one Parquet file or directory per table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewell import schemas
from gaugewell.sources.folders import FolderTable

# Default as-of time for queries over an extract. An extract is a static snapshot, so lookback
# windows relative to the wall clock would soon be empty.
AS_OF = datetime(2025, 3, 12, tzinfo=UTC)

TABLES = {
    "mqtt_messages": schemas.MQTT_MESSAGE,
    "topic_rules": schemas.TOPIC_RULE,
    "raw_topic": schemas.TOPIC_RECORD,
    "payload_corrections": schemas.CORRECTION,
    "enriched_topic": schemas.TOPIC_RECORD,
    "sensor_events": schemas.READING,
    "device_metrics": schemas.WINDOW_METRICS,
    "device_anomalies": schemas.SCORED_WINDOW,
    "score_updates": schemas.SCORED_WINDOW,
    "model_versions": schemas.MODEL_VERSION,
    "model_nodes": schemas.MODEL_NODE,
}


def open_table(spark: SparkSession, data_dir: str, table_name: str) -> FolderTable:
    """Open an extract table for batch or streaming reads."""
    return FolderTable(spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name])


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all rows of an extract table."""
    return open_table(spark, data_dir, table_name).read()
