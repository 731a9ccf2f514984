"""Globally ordered row numbers and prefix sums without a single-partition sort.

Rows are range-partitioned, and each partition is offset by the total of the preceding partitions.
Spark picks range boundaries by sampling, so the partitioned rows are materialized once; results do
not depend on the boundaries. Sampling scans the input a second time, so expensive inputs should be
materialized first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import WindowSpec

from gaugewell.llm.corpus import materialize


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    compression: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers as `output_col`, replacing that column if it exists."""
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop(output_col)
    )
    indexed = sorted_df.select(
        struct("*").alias("row"),
        spark_partition_id().alias("range"),
        monotonically_increasing_id().alias("serial"),
    )
    indexed = materialize(indexed, "ranges", compression)
    partition_stats = indexed.groupBy("range").agg(
        count("*").alias("rows"), F.min("serial").alias("first")
    )
    offset = _exclusive_prefix_sum("rows", Window.orderBy("range")) - col("first")
    # Safe to broadcast: there is at most one row per shuffle partition.
    partition_offsets = broadcast(
        partition_stats.select("range", offset.alias("shift"))
    )
    row_number = col("serial") + col("shift")
    return indexed.join(partition_offsets, "range").select(
        "row.*", row_number.alias(output_col)
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_before` for each value column: its sum over the preceding rows of the group.

    Rows are grouped on `by` and sorted ascending on `order_by`. A large group spans multiple
    partitions. Null is treated as a regular grouping key.
    """
    wrapped = df.select(
        struct("*").alias("row"),
        struct(lit(0), *by).alias("group"),
        struct(*order_by).alias("place"),
    )
    partitioned = wrapped.repartitionByRange("group", "place")
    indexed = materialize(
        partitioned.withColumn("range", spark_partition_id()), "ranges"
    )

    partition_totals = indexed.groupBy("group", "range").agg(
        *(F.sum(f"row.{c}").alias(c) for c in value_cols)
    )
    group_window = Window.partitionBy("group").orderBy("range")
    offset = struct(
        *(_exclusive_prefix_sum(c, group_window).alias(c) for c in value_cols)
    )
    partition_offsets = partition_totals.select("group", "range", offset.alias("start"))

    local_window = Window.partitionBy("group", "range").orderBy("place")
    sums = {
        f"{c}_before": col(f"start.{c}")
        + _exclusive_prefix_sum(f"row.{c}", local_window)
        for c in value_cols
    }
    return (
        indexed.join(partition_offsets, ["group", "range"])
        .withColumns(sums)
        .select("row.*", *sums)
    )


def _exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value_col).over(preceding_rows), lit(0))
