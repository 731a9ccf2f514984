"""Staging large rows to keep them out of shuffles while small per-row values are computed.

The rows are written once, bucketed by the task that produced them, which needs no shuffle or sort.
The computed values are then shuffled to match those buckets, and the rows are read in place.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from gaugewell.sources.shared import new_shared_path

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"

# A tag's low bits hold the zero-based row index within a task; the high bits hold the task id.
_ROW_BITS = 33
# Must be a power of two, so that each task's first tag aligns with the start of a list.
_LIST_LENGTH = 4096


@dataclass(frozen=True)
class StagedRows:
    """Staged `rows`, each with a unique `tag`, bucketed by `task` into `buckets` buckets."""

    rows: DataFrame
    buckets: int

    def joined(self, values_df: DataFrame) -> DataFrame:
        """Join the staged rows with `values_df`, which must contain every `tag` exactly once.

        Spark still shuffles a bucketed table if the join has additional keys. The tag is therefore
        used as an index into one of its task's value lists rather than as a join key.
        """
        value_cols = [name for name in values_df.columns if name != "tag"]
        index = (col("tag") % _LIST_LENGTH).cast("int")
        first_tag = col("first_tag")
        value_lists_df = (
            values_df.repartition(col("tag") - index)
            .groupBy((col("tag") - index).alias("first_tag"))
            .agg(sort_array(collect_list(struct("tag", *value_cols))).alias("values"))
            .select(
                _task_id_from_tag("first_tag"),
                first_tag,
                *(f"values.{name}" for name in value_cols),
            )
            .repartition(self.buckets, "task")
        )
        return (
            self.rows.join(value_lists_df.hint("shuffle_hash"), "task")
            .filter(col("tag").between(first_tag, first_tag + _LIST_LENGTH - 1))
            .withColumns({name: get(name, index) for name in value_cols})
            .drop("first_tag")
        )


def stage_rows(df: DataFrame, label: str, compression: str = "zstd") -> StagedRows:
    """Add a unique `tag` to each row and materialize the result in the shared directory.

    Only tables support bucketing, so the output is temporarily an external table in `default`.
    """
    spark = df.sparkSession
    table = f"spark_catalog.default.parked_{uuid.uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
        int(spark.conf.get(_MAX_BUCKETS_CONF)),
    )
    tagged_df = df.withColumn("tag", monotonically_increasing_id()).select(
        "*", _task_id_from_tag("tag")
    )
    writer = tagged_df.write.bucketBy(num_buckets, "task").option(
        "path", new_shared_path(spark, label)
    )
    # Each task writes one bucket, but Spark sorts its rows unless concurrent writers are enabled.
    original_max_writers = spark.conf.get(_MAX_FILE_WRITERS_CONF)
    spark.conf.set(_MAX_FILE_WRITERS_CONF, max(2, int(original_max_writers)))
    try:
        writer.saveAsTable(table, format="parquet", compression=compression)
        return StagedRows(spark.table(table), num_buckets)
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_CONF, original_max_writers)
        # Drops only the catalog entry. The files remain, and the DataFrame keeps its bucket spec.
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _task_id_from_tag(tag_col: str) -> Column:
    return shiftright(tag_col, _ROW_BITS).alias("task")
