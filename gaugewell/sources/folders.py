"""Append-only Parquet tables for passing data between streaming jobs."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugewell.sources import files
from gaugewell.sources.protocols import WriterFactory


@dataclass(frozen=True)
class FolderTable:
    """A Parquet directory or single Parquet file with an explicit schema.

    Streaming writes use Spark's file sink. Readers only see the files committed to its metadata
    log, so neither a lost executor nor a replayed batch produces duplicates.
    `files_per_batch` limits streaming reads so that a backlog is split over several micro-batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read existing and newly added files as a stream."""
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if files.is_file(self.spark, self.path):
            # The file source only accepts directories and globs, so match a single file with a glob.
            parent, name = posixpath.split(self.path)
            return reader.parquet(posixpath.join(parent, f"{{{name}}}"))
        return reader.parquet(self.path)

    def start(self, df: DataFrame, writer_factory: WriterFactory) -> StreamingQuery:
        """Start a streaming append of `df`, selecting only the table's columns."""
        writer = writer_factory(df.select(self.schema.names)).format("parquet")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer.start(self.path)

    def append(self, df: DataFrame) -> None:
        """Append a batch DataFrame. The directory must not also be used as a streaming sink."""
        writer = df.select(self.schema.names).write.mode("append")
        writer.partitionBy(*self.partition_by).parquet(self.path)


@dataclass(frozen=True)
class TableView:
    """A read-only view that applies the filter or projection `pick` to a table."""

    table: FolderTable
    pick: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current contents of the view."""
        return self.pick(self.table.read())

    def stream(self) -> DataFrame:
        """Read the view as a stream of appended rows."""
        return self.pick(self.table.stream())
