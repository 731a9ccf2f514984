"""Ingestion jobs that move device messages from the MQTT broker to the enriched topic."""

import threading
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugewell.operators import routing
from gaugewell.operators.enrichment import INGEST_SOURCE, enrich_records
from gaugewell.schemas import REJECTED_RECORD, STRING, TOPIC_RECORD, build_schema
from gaugewell.sources.folders import FolderTable, TableView
from gaugewell.sources.protocols import Sink, Source
from gaugewell.streaming.job import StreamJob, StreamReport


@dataclass(frozen=True)
class EnricherOutput:
    """The enricher's outbox, holding enriched events and rejected records.

    Both are partitions of one table, so each payload is parsed once and a single commit writes
    every record in a batch to one of the two partitions exactly once.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> FolderTable:
        """The underlying table, partitioned by `outcome`."""
        schema = build_schema(REJECTED_RECORD, outcome=STRING)
        return FolderTable(self.spark, self.path, schema, partition_by=("outcome",))

    @property
    def enriched(self) -> TableView:
        """The enriched topic. Each record keeps the partition and offset of its raw record."""
        return self._side("enriched", TOPIC_RECORD.names)

    @property
    def quarantine(self) -> TableView:
        """The rejected records, unchanged, with their `reason`."""
        return self._side("rejected", REJECTED_RECORD.names)

    def _side(self, outcome: str, columns: list[str]) -> TableView:
        return TableView(
            self.table, lambda df: df.filter(df.outcome == outcome).select(columns)
        )


def bridge_job(
    messages: Source, raw: Sink, topic_filter: str = routing.SENSOR_TOPICS
) -> StreamJob:
    """Build a job that forwards MQTT messages matching `topic_filter` to the raw topic."""
    return StreamJob(
        "bridge", messages, raw, partial(routing.forward, topic_filter=topic_filter)
    )


def router_job(messages: Source, rules: DataFrame, sink: Sink) -> StreamJob:
    """Build a job that routes MQTT messages to all matching targets. Rules are read at each start."""
    return StreamJob("router", messages, sink, partial(routing.route, rules=rules))


def enricher_job(
    raw: Source, outbox: EnricherOutput, ingest_source: str = INGEST_SOURCE
) -> StreamJob:
    """Build a job that enriches valid raw records and quarantines invalid ones."""
    enrich = partial(enrich_records, ingest_source=ingest_source)
    return StreamJob("enricher", raw, outbox.table, enrich)


def keyed_publisher_job(
    enriched: Source, sink: Sink, partitions: int = routing.TOPIC_PARTITIONS
) -> StreamJob:
    """Build a job that publishes enriched records, keyed and partitioned by device."""
    add_keys = partial(routing.key_by_device, partitions=partitions)
    return StreamJob("keyed_publisher", enriched, sink, add_keys)


def run_enricher(
    raw: Source,
    outbox: EnricherOutput,
    enriched: Sink,
    checkpoint_dir: str,
    every: timedelta | None = None,
    stop_event: threading.Event | None = None,
) -> StreamReport:
    """Enrich `raw` into the outbox and relay the enriched records to the `enriched` topic.

    If `every` is None, drain the raw topic. Otherwise trigger at that interval until `stop_event`
    is set or either query fails. On return, every enriched record in the outbox has been published.
    """
    enricher = enricher_job(raw, outbox)
    relay = StreamJob("relay", outbox.enriched, enriched)
    enricher_checkpoint = f"{checkpoint_dir}/enricher"
    relay_checkpoint = f"{checkpoint_dir}/relay"
    if every is None:
        report = enricher.drain(enricher_checkpoint)
    else:
        stop_event = stop_event or threading.Event()
        enricher_query = enricher.start(enricher_checkpoint, every)
        relay_query = relay.start(relay_checkpoint, every)
        try:
            report = enricher.follow(
                enricher_query, lambda: stop_event.is_set() or not relay_query.isActive
            )
        finally:
            relay.follow(relay_query, should_stop=lambda: True)
    relay.drain(relay_checkpoint)
    return report
