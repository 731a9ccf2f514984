"""Exact running totals over more distinct values than one task could sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugewell.operators.frames import with_bin
from gaugewell.sources.shared import truncate_lineage

# Blocks are hash-partitioned, so each partition needs several for the load to balance.
_BLOCKS_PER_PARTITION = 8
# Capped because the quantile sketch grows with the number of block boundaries.
_MAX_BLOCKS = 10_000


def running_totals(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum `sum_cols` per `by` group and finite `order_col` value, and add running totals.

    Adds two columns for each of `sum_cols`: `<col>_so_far`, the cumulative sum up to and including
    the current row, and `<col>_total`, the group total.

    The distinct values are range-bucketed into blocks of roughly equal size. Each block's
    cumulative sum is computed independently and offset by the sum of the preceding blocks. The
    boundaries are approximate, but they only balance the load and do not affect the result.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    bucketed = _with_range_bucket(
        truncate_lineage(df.groupBy(*by, order_col).agg(*sum_exprs)), order_col
    )
    block_totals = _with_cumulative_sums(
        bucketed.groupBy(*by, "block").agg(*sum_exprs), "block", sum_cols, by
    )
    offsets = block_totals.withColumns(
        {f"{c}_so_far": col(f"{c}_so_far") - col(c) for c in sum_cols}
    )
    block_window = Window.partitionBy(*by, "block").orderBy(order_col)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(block_window)
        for c in sum_cols
    }
    return (
        bucketed.join(offsets.drop(*sum_cols), [*by, "block"])
        .withColumns(running_sums)
        .drop("block")
    )


def _with_range_bucket(df: DataFrame, order_col: str) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(_BLOCKS_PER_PARTITION * num_partitions, _MAX_BLOCKS)
    boundaries = df.approxQuantile(
        order_col, [i / num_blocks for i in range(1, num_blocks)], 0.5 / num_blocks
    )
    return with_bin(df, "block", order_col, sorted(set(boundaries)))


def _with_cumulative_sums(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    window_spec = Window.partitionBy(*by).orderBy(order_col)
    frames = {
        "so_far": window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frames[suffix])
            for name in sum_cols
            for suffix in frames
        }
    )
