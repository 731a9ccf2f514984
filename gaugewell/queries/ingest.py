"""Ingestion queries, from MQTT broker messages to the silver table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewell.functions.times import DAY, timestamp_or_now
from gaugewell.operators.frames import broadcast_if_small
from gaugewell.operators.readings import to_bronze
from gaugewell.operators.routing import SENSOR_TOPICS
from gaugewell.plans.replays import CorrectableEnricher
from gaugewell.queries.common import create_warehouse, open_silver
from gaugewell.schemas import DROPPED_READING, ENRICHED_EVENT, KEYED_RECORD, RECORD_KEY
from gaugewell.sources.extract import AS_OF, open_table, read_table
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.topics import RoutedFolder
from gaugewell.streaming import ingest, medallion


def bridge_mqtt_to_raw(
    spark: SparkSession, data_dir: str, topic_filter: str = SENSOR_TOPICS
) -> DataFrame:
    """Forward sensor messages to the raw topic, keyed by MQTT topic, with payloads unchanged."""
    warehouse = create_warehouse(spark)
    messages = open_table(spark, data_dir, "mqtt_messages")
    warehouse.drain(ingest.bridge_job(messages, warehouse.raw, topic_filter))
    return warehouse.raw.read().select(
        col("msg_offset").alias("message_id"),
        "msg_key",
        "msg_value",
        col("broker_ts").alias("received_at"),
    )


def route_mqtt_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the targets of all matching enabled rules and return the deliveries."""
    warehouse = create_warehouse(spark)
    targets = RoutedFolder(spark, warehouse.folder("routed"))
    rules = read_table(spark, data_dir, "topic_rules")
    warehouse.drain(
        ingest.router_job(open_table(spark, data_dir, "mqtt_messages"), rules, targets)
    )
    return targets.read().select(
        col("msg_offset").alias("message_id"),
        "target_topic",
        col("msg_key").cast("string").alias("topic"),
        "rule_id",
        "matching_rules",
    )


def enrich_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw payloads, publish the valid ones with a risk score and return those events."""
    warehouse = create_warehouse(spark)
    warehouse.drain(
        ingest.enricher_job(open_table(spark, data_dir, "raw_topic"), warehouse.outbox)
    )
    return to_bronze(warehouse.outbox.enriched.read()).select(
        *RECORD_KEY, *ENRICHED_EVENT.names
    )


def quarantine_raw_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records for replay and return them with their rejection reasons."""
    warehouse = create_warehouse(spark)
    warehouse.drain(
        ingest.enricher_job(open_table(spark, data_dir, "raw_topic"), warehouse.outbox)
    )
    return warehouse.outbox.quarantine.read().drop("msg_key")


def replay_quarantined_records(
    spark: SparkSession, data_dir: str, first_run_at: datetime = AS_OF - DAY
) -> DataFrame:
    """Replay submitted corrections in two runs and return each quarantined record's outcome."""
    warehouse = create_warehouse(spark)
    enricher = CorrectableEnricher(open_table(spark, data_dir, "raw_topic"), warehouse)
    enricher.drain()
    corrections = read_table(spark, data_dir, "payload_corrections")
    enricher.replay(
        corrections.filter(col("submitted_at") < timestamp_or_now(first_run_at))
    )
    enricher.replay(corrections)

    outcomes = enricher.fates().select(
        *RECORD_KEY, "status", "attempts", "correction_id", "reason"
    )
    replayed = broadcast_if_small(
        outcomes.filter(col("status") == "replayed").select(*RECORD_KEY)
    )
    published = warehouse.outbox.enriched.read().join(
        replayed, list(RECORD_KEY), "left_semi"
    )
    events = to_bronze(published).select(*RECORD_KEY, *ENRICHED_EVENT.names)
    return outcomes.join(events, list(RECORD_KEY), "left")


def publish_keyed_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched records keyed by device, so that each device maps to one partition."""
    warehouse = create_warehouse(spark)
    enriched = open_table(spark, data_dir, "enriched_topic")
    keyed = FolderTable(
        spark, warehouse.folder("keyed"), KEYED_RECORD, ("target_partition",)
    )
    warehouse.drain(ingest.keyed_publisher_job(enriched, keyed))
    return keyed.read().drop("broker_ts")


def ingest_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all enriched records, including malformed ones, into the typed bronze table."""
    warehouse = create_warehouse(spark)
    enriched = open_table(spark, data_dir, "enriched_topic")
    warehouse.drain(medallion.bronze_job(enriched, warehouse.bronze))
    return warehouse.bronze.read().select(
        *RECORD_KEY, *ENRICHED_EVENT.names, "event_time_ts"
    )


def clean_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bronze readings that pass the data quality checks to the silver table."""
    warehouse = create_warehouse(spark)
    bronze = open_table(spark, data_dir, "sensor_events")
    warehouse.drain(medallion.silver_job(bronze, warehouse.silver))
    return warehouse.silver.read()


def quarantine_silver_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze readings excluded from silver, recording every failed check."""
    warehouse = create_warehouse(spark)
    bronze = open_table(spark, data_dir, "sensor_events")
    quarantine = FolderTable(spark, warehouse.folder("dropped"), DROPPED_READING)
    warehouse.drain(medallion.dropped_readings_job(bronze, quarantine))
    return quarantine.read()


def dedup_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver readings so that retransmissions don't skew the window averages."""
    warehouse = create_warehouse(spark)
    deduplicated = medallion.distinct_readings_table(
        spark, warehouse.folder("distinct_readings")
    )
    warehouse.drain(
        medallion.deduplication_job(open_silver(spark, data_dir), deduplicated)
    )
    return deduplicated.read()
