"""Atomic upserts on plain Parquet, for clusters without a table format that supports MERGE.

Each write goes to a new directory, partitioned by UTC day or hour. A numbered manifest then lists
the table's partition directories, and readers use the latest manifest. This gives readers snapshot
isolation, and a merge rewrites only the affected partitions::

    versions/7.json
    data/write=3f2a.../utc_day=2025-03-11/part-....parquet
    data/write=90c1.../utc_day=2025-03-12T07/part-....parquet

Nothing is ever deleted; `superseded` lists the directories that a retention policy may expire.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from gaugewell.functions.times import day_of, format_period
from gaugewell.schemas import DAY_COLUMN, STRING, build_schema
from gaugewell.sources import files
from gaugewell.sources.time_span import TimeSpan

_UNDATED_PARTITION = "undated"
# Each task writes one file per partition. Above this many partitions, it pays to shuffle first.
_PARTITION_COUNT_THRESHOLD = 14


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row in a merge."""


@dataclass(frozen=True)
class VersionedTable:
    """A file-backed `KeyedTable`. Concurrent writers are not supported.

    `dated_by` is the timestamp key column whose UTC date partitions the table. Enable `hourly`
    partitioning for tables with frequent small merges; it can be toggled at any time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    dated_by: str | None = None
    hourly: bool = False

    def __post_init__(self) -> None:
        if self.dated_by not in (None, *self.keys):
            raise ValueError(f"dated_by must be one of the keys {self.keys}")

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._has_version(1)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        return self._scan(self._folders()).drop(DAY_COLUMN)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the rows in the hours covered by `df`, or all rows if `dated_by` is unset."""
        _, current_dirs = self._current()
        if not current_dirs or self.dated_by is None:
            return self._scan(current_dirs).drop(DAY_COLUMN)
        span = TimeSpan.of(df, self.dated_by)
        return (
            self._scan(_find_overlapping_partitions(current_dirs, span.hours))
            .filter(span.holds())
            .drop(DAY_COLUMN)
        )

    def sql_name(self) -> str:
        """Create a catalog view with the day column and return its name. Later writes refresh it."""
        self._point_view(self._folders())
        return self._view_name()

    def append(self, df: DataFrame) -> None:
        """Append `df` without checking for existing keys."""
        version, current_dirs = self._current()
        self._publish(version + 1, current_dirs | self._write(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Overwriting it with its own contents compacts it."""
        version, _ = self._current()
        self._publish(version + 1, self._write(df, regroup=True))

    def merge(self, df: DataFrame) -> None:
        """Upsert `df` into the table by key.

        `df` is evaluated once and written directly to its final location. Its keys are read back
        from there, so Spark chooses between a broadcast and a shuffle join based on actual size.
        """
        version, current_dirs = self._current()
        new_dirs = self._write(df)
        if affected_dirs := _find_overlapping_partitions(
            current_dirs, set(map(_parse_partition_value, new_dirs))
        ):
            unmatched_df = _get_unmatched_rows(
                self._scan(affected_dirs), self._scan(new_dirs), self.keys
            )
            try:
                new_dirs |= self._write(
                    unmatched_df, regroup=len(new_dirs) > _PARTITION_COUNT_THRESHOLD
                )
            except SparkRuntimeException as error:
                if error.getCondition() != "USER_RAISED_EXCEPTION":
                    raise
                raise AmbiguousMergeError(
                    error.getMessageParameters()["errorMessage"]
                ) from None
        self._publish(version + 1, (current_dirs - affected_dirs) | new_dirs)

    def superseded(self) -> list[str]:
        """List data directories that the current version doesn't use. Don't call during a write."""
        _, current_dirs = self._current()
        write_dirs = files.list_names(self.spark, f"{self.path}/data")
        all_dirs = {
            directory
            for write_dir in write_dirs
            for directory in self._day_folders(write_dir)
        }
        return [
            f"{self.path}/data/{directory}"
            for directory in sorted(all_dirs - current_dirs)
        ]

    def _day(self) -> Column:
        if self.dated_by is None:
            return lit(_UNDATED_PARTITION)
        return coalesce(
            format_period(self.dated_by, self.hourly), lit(_UNDATED_PARTITION)
        )

    def _write(self, df: DataFrame, regroup: bool = False) -> set[str]:
        output_df = (
            df.select(self.schema.names)
            .to(self.schema)
            .withColumn(DAY_COLUMN, self._day())
        )
        # Rebalance only with AQE enabled; without it, a skewed partition would not be split.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if (regroup or self.hourly) and self.dated_by and aqe_enabled:
            output_df = output_df.hint("rebalance", DAY_COLUMN)
        write_dir = f"write={uuid.uuid4().hex}"
        output_df.write.partitionBy(DAY_COLUMN).parquet(f"{self.path}/data/{write_dir}")
        return self._day_folders(write_dir)

    def _day_folders(self, write_dir: str) -> set[str]:
        names = files.list_names(self.spark, f"{self.path}/data/{write_dir}")
        return {
            f"{write_dir}/{name}" for name in names if name.startswith(f"{DAY_COLUMN}=")
        }

    def _scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        schema = build_schema(self.schema, **{DAY_COLUMN: STRING})
        paths = [
            f"{self.path}/data/{directory}" for directory in sorted(partition_dirs)
        ]
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(build_schema(schema, write=STRING))
        return (
            reader.option("basePath", f"{self.path}/data").parquet(*paths).drop("write")
        )

    def _folders(self) -> set[str]:
        version, current_dirs = self._current()
        if version == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return current_dirs

    def _current(self) -> tuple[int, set[str]]:
        """Binary-search the contiguous versions; return the latest (0 if none) and its directories."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_version(n)
        )
        if version == 0:
            return 0, set()
        return version, set(
            json.loads(files.read_text(self.spark, self._version_file(version)))
        )

    def _publish(self, version: int, partition_dirs: set[str]) -> None:
        files.publish_text(
            self.spark, self._version_file(version), json.dumps(sorted(partition_dirs))
        )
        if self.spark.catalog.tableExists(self._view_name()):
            self._point_view(partition_dirs)

    def _point_view(self, partition_dirs: set[str]) -> None:
        schema = build_schema(self.schema, **{DAY_COLUMN: STRING})
        data_dir = f"{self.path}/data"
        if partition_dirs:
            source = f"parquet.`{data_dir}/{{{','.join(sorted(partition_dirs))}}}` WITH (basePath = {data_dir!r})"
            query = f"SELECT {', '.join(schema.names)} FROM {source}"
        else:
            query = f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view_name()} AS {query}")

    def _has_version(self, version: int) -> bool:
        return files.exists(self.spark, self._version_file(version))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _view_name(self) -> str:
        return f"default.table_{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}"


def _get_unmatched_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `target_df` with `source_df` on `keys`. Fails if a row has multiple matches."""
    match_count = col("_matches")
    key_counts_df = source_df.groupBy(*keys).agg(count("*").alias("_matches"))
    error_message = format_string(
        "%d source rows match the key %s", match_count, to_json(struct(*keys))
    )
    is_unmatched = when(match_count > 1, raise_error(error_message)).otherwise(
        match_count.isNull()
    )
    return target_df.join(key_counts_df, list(keys), "left").filter(is_unmatched)


def _find_overlapping_partitions(
    partition_dirs: set[str], periods: Set[str]
) -> set[str]:
    """Return the partition directories that overlap any of the given days or hours."""
    days = set(map(day_of, periods))
    dir_periods = ((path, _parse_partition_value(path)) for path in partition_dirs)
    return {
        path
        for path, period in dir_periods
        if period in periods or period in days or day_of(period) in periods
    }


def _parse_partition_value(partition_dir: str) -> str:
    return partition_dir.rpartition("=")[2]
