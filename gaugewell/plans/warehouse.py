"""The tables, checkpoints and model registry of one environment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugewell import schemas
from gaugewell.functions.times import utc_date
from gaugewell.ml.registry import ModelRegistry
from gaugewell.schemas import DAY_COLUMN, WINDOW_KEY
from gaugewell.sources.catalog import CatalogTable
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.protocols import KeyedTable
from gaugewell.sources.topics import FolderTopic
from gaugewell.sources.versioned import VersionedTable
from gaugewell.streaming.ingest import EnricherOutput
from gaugewell.streaming.job import StreamJob, StreamReport


@dataclass(frozen=True)
class TableNames:
    """Names of the warehouse tables."""

    bronze: str = "bronze.sensor_events"
    silver: str = "silver.sensor_clean"
    gold: str = "gold.device_metrics"
    scores: str = "gold.device_anomalies"
    training_runs: str = "gold.training_runs"
    challenges: str = "gold.model_challenges"


@dataclass(frozen=True)
class Warehouse:
    """All state that jobs persist between runs, stored under the shared directory `root`.

    By default, tables are Parquet directories under `root`. With a `table_format`, such as "delta"
    or "iceberg", they are catalog tables instead, and their schemas must already exist. Set
    `hourly` if a stream merges into the Parquet tables, so that each micro-batch rewrites hourly
    rather than daily partitions.
    """

    spark: SparkSession
    root: str
    names: TableNames = TableNames()
    table_format: str | None = None
    hourly: bool = False

    @property
    def raw(self) -> FolderTopic:
        """File-based substitute for the raw topic in environments without Kafka."""
        return FolderTopic(self.spark, f"{self.root}/topics/raw")

    @property
    def outbox(self) -> EnricherOutput:
        """The enricher's events and rejected records."""
        return EnricherOutput(self.spark, f"{self.root}/topics/outbox")

    @property
    def bronze(self) -> FolderTable | CatalogTable:
        """All enriched records, parsed into typed columns."""
        return self._appended(self.names.bronze, schemas.BRONZE_READING)

    @property
    def silver(self) -> FolderTable | CatalogTable:
        """The cleaned sensor readings."""
        return self._appended(self.names.silver, schemas.READING)

    @property
    def gold(self) -> FolderTable | CatalogTable:
        """Finalized windows, partitioned by day, in a Parquet directory or keyed catalog table."""
        schema = schemas.DATED_WINDOW_METRICS
        if self.table_format is not None:
            return self._keyed(self.names.gold, schema, WINDOW_KEY, "window_end")
        return FolderTable(
            self.spark, self.folder(self.names.gold), schema, (DAY_COLUMN,)
        )

    @property
    def gold_repairs(self) -> KeyedTable:
        """Merge target for corrected windows: gold itself, or a separate table in Parquet mode."""
        if self.table_format is not None:
            return self.gold
        name = f"{self.names.gold}_repairs"
        return self._keyed(name, schemas.WINDOW_METRICS, WINDOW_KEY, "window_end")

    @property
    def scores(self) -> KeyedTable:
        """The latest score for each window."""
        return self._keyed(
            self.names.scores, schemas.SCORED_WINDOW, WINDOW_KEY, "window_end"
        )

    @property
    def training_runs(self) -> KeyedTable:
        """The parameters and results of each training run."""
        keys = ("model_name", "model_version")
        return self._keyed(self.names.training_runs, schemas.TRAINING_RUN, keys, None)

    @property
    def challenges(self) -> KeyedTable:
        """Champion/challenger evaluation results and promotion decisions."""
        keys = ("model_name", "challenger_version")
        return self._keyed(self.names.challenges, schemas.CHALLENGE, keys, None)

    @property
    def registry(self) -> ModelRegistry:
        """The model registry."""
        return ModelRegistry(self.spark, f"{self.root}/registry")

    def read_gold(self) -> DataFrame:
        """Read the finalized windows with all repairs applied."""
        if self.table_format is not None or not self.gold_repairs.exists():
            return self.gold.read()
        repairs_df = self.gold_repairs.read().withColumn(
            DAY_COLUMN, utc_date("window_end")
        )
        return repairs_df.unionByName(
            self.gold.read().join(repairs_df, list(WINDOW_KEY), "left_anti")
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def drain(self, job: StreamJob) -> StreamReport:
        """Run `job` over all available data, resuming from its checkpoint in this warehouse."""
        return job.drain(self.checkpoint(job.name))

    def folder(self, table_name: str) -> str:
        """Return the storage path for a table."""
        return f"{self.root}/tables/{table_name}"

    def _appended(self, name: str, schema: StructType) -> FolderTable | CatalogTable:
        if self.table_format is None:
            return FolderTable(self.spark, self.folder(name), schema)
        return CatalogTable(self.spark, name, schema, self.table_format)

    def _keyed(
        self,
        name: str,
        schema: StructType,
        keys: tuple[str, ...],
        partition_ts_col: str | None,
    ) -> KeyedTable:
        if self.table_format is None:
            path = self.folder(name)
            return VersionedTable(
                self.spark, path, schema, keys, partition_ts_col, self.hourly
            )
        return CatalogTable(
            self.spark, name, schema, self.table_format, keys, partition_ts_col
        )
