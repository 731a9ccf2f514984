"""Kafka topics and their file-backed substitutes.

Both read and write records with the `TOPIC_RECORD` schema, so a job runs unchanged on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, left, lit, regexp_replace, sha2
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugewell.schemas import ROUTED_RECORD, STRING, TOPIC_RECORD, build_schema
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.protocols import WriterFactory

STARTING_OFFSETS = ("earliest", "latest")

# Map record column names to those used by Spark's Kafka source and sink.
_KAFKA_READ_COLUMNS = {
    "partition_no": "partition",
    "msg_offset": "offset",
    "broker_ts": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}
_KAFKA_WRITE_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "target_partition": "partition",
    "target_topic": "topic",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector.

    `options` are passed through to the connector: `kafka.bootstrap.servers`, security settings,
    `kafka.group.id`, and `minPartitions` to split a partition skewed by a hot key. They may
    contain secrets and are excluded from the repr. `start_at` only applies to a query with no
    checkpoint. If `name` is None, each record is written to its `target_topic`.
    Kafka writes are at-least-once, so a replayed batch produces duplicates.
    """

    spark: SparkSession
    name: str | None
    options: Mapping[str, str] = field(repr=False)
    start_at: str = "latest"

    def __post_init__(self) -> None:
        _validate_starting_offset(self.start_at)

    def stream(self) -> DataFrame:
        """Read the topic as a stream of records."""
        reader = self.spark.readStream.format("kafka").options(**self.options)
        kafka_df = reader.load(subscribe=self.name, startingOffsets=self.start_at)
        return kafka_df.select(
            *(
                col(kafka_name).alias(name)
                for name, kafka_name in _KAFKA_READ_COLUMNS.items()
            )
        )

    def start(self, df: DataFrame, writer_factory: WriterFactory) -> StreamingQuery:
        """Start a streaming query that writes `df` to Kafka."""
        write_columns = [name for name in df.columns if name in _KAFKA_WRITE_COLUMNS]
        kafka_df = df.select(write_columns).withColumnsRenamed(_KAFKA_WRITE_COLUMNS)
        writer = writer_factory(kafka_df).format("kafka").options(**self.options)
        if self.name is not None:
            writer = writer.option("topic", self.name)
        return writer.start()


@dataclass(frozen=True)
class FolderTopic(FolderTable):
    """A file-backed topic. `start_at` only applies to a query with no checkpoint."""

    schema: StructType = field(default_factory=lambda: TOPIC_RECORD)
    start_at: str = "earliest"

    def __post_init__(self) -> None:
        _validate_starting_offset(self.start_at)

    def stream_without_rows(self) -> DataFrame:
        """Return an empty stream that marks existing files as processed without opening them."""
        return self.stream().filter(col("_metadata.file_size") < 0)


@dataclass(frozen=True)
class RoutedFolder(FolderTable):
    """A table of routed records with one partition directory per `target_topic`."""

    schema: StructType = field(
        default_factory=lambda: build_schema(ROUTED_RECORD, target=STRING)
    )
    partition_by: tuple[str, ...] = ("target",)

    def start(self, df: DataFrame, writer_factory: WriterFactory) -> StreamingQuery:
        """Start a streaming append, using partition names that won't collide on any file system."""
        sanitized_topic = regexp_replace(
            left("target_topic", lit(100)), r"[^\w.-]", "_"
        )
        partition_value = concat_ws("-", sanitized_topic, sha2("target_topic", 256))
        return super().start(df.withColumn("target", partition_value), writer_factory)


def _validate_starting_offset(offset: str) -> None:
    if offset not in STARTING_OFFSETS:
        raise ValueError(f"start_at must be one of {STARTING_OFFSETS}, not {offset!r}")
