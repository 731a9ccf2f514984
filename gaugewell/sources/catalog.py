"""Tables registered in the session catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugewell.functions.logic import all_of
from gaugewell.functions.times import utc_date
from gaugewell.schemas import DAY_COLUMN
from gaugewell.sources.protocols import WriterFactory
from gaugewell.sources.time_span import TimeSpan


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table that implements `Source`, `Sink` and `KeyedTable`.

    Reads and appends work with any `table_format`. Updates require a format that supports
    MERGE INTO, such as Delta Lake or Iceberg. `dated_by` is the timestamp key column whose UTC
    date partitions the table.
    """

    spark: SparkSession
    name: str
    schema: StructType
    table_format: str
    keys: tuple[str, ...] = ()
    dated_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._stored().select(self.schema.names)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the rows in the hours covered by `df`, or all rows if `dated_by` is unset."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        if self.dated_by is None:
            return self.read()
        span = TimeSpan.of(df, self.dated_by)
        pruned_df = self._stored().filter(span.has_day(col(DAY_COLUMN)) & span.holds())
        return pruned_df.select(self.schema.names)

    def sql_name(self) -> str:
        """Return the table name for use in SQL."""
        return self.name

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        return self.spark.readStream.table(self.name)

    def start(self, df: DataFrame, writer_factory: WriterFactory) -> StreamingQuery:
        """Start a streaming append of `df`, conformed to the table schema."""
        writer = writer_factory(self._conform(df))
        return writer.toTable(
            self.name, self.table_format, partitionBy=self._partitioning()
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` without checking for existing keys."""
        writer = self._conform(df).write
        writer.saveAsTable(self.name, self.table_format, "append", self._partitioning())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` as a new version, or create it if it doesn't exist."""
        if self.exists():
            self._conform(df).writeTo(self.name).overwrite(lit(True))
        else:
            self.append(df)

    def merge(self, df: DataFrame) -> None:
        """Upsert `df` into the table by key."""
        if not self.keys:
            raise ValueError(f"table {self.name} has no keys to merge by")
        if not self.exists():
            self.append(df)
            return
        target = self.name.rpartition(".")[2]
        condition = all_of(
            col(f"{target}.{key}") == col(f"fresh.{key}") for key in self.keys
        )
        if self.dated_by is not None:
            condition &= TimeSpan.of(df, self.dated_by).has_day(
                col(f"{target}.{DAY_COLUMN}")
            )
        merge = self._conform(df).alias("fresh").mergeInto(self.name, condition)
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def _stored(self) -> DataFrame:
        # Streaming queries write from their own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _partitioning(self) -> str | None:
        return None if self.dated_by is None else DAY_COLUMN

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.dated_by is None:
            return df.select(self.schema.names).to(self.schema)
        data_schema = StructType(
            [field for field in self.schema if field.name != DAY_COLUMN]
        )
        return (
            df.select(data_schema.names)
            .to(data_schema)
            .withColumn(DAY_COLUMN, utc_date(self.dated_by))
        )
