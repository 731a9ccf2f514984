"""Storage-agnostic interfaces for the topics and tables that jobs use."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Creates a stream writer with its checkpoint location and trigger already configured.
WriterFactory = Callable[[DataFrame], DataStreamWriter]


class Source(Protocol):
    """A streaming source."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of appended rows."""


class Sink(Protocol):
    """A streaming sink."""

    def start(self, df: DataFrame, writer_factory: WriterFactory) -> StreamingQuery:
        """Start a streaming query that writes `df` to the sink."""


class KeyedTable(Protocol):
    """A table that supports upserts by key. Every write is atomic and creates the table if needed."""

    spark: SparkSession
    keys: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the rows in the hours covered by `df`; return no rows if the table doesn't exist."""

    def sql_name(self) -> str:
        """Return a SQL identifier that always resolves to the current table contents."""

    def append(self, df: DataFrame) -> None:
        """Append `df` without checking for existing keys."""

    def merge(self, df: DataFrame) -> None:
        """Upsert `df` into the table by key.

        Fails without modifying the table if multiple source rows match the same target row.
        """

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
