"""General-purpose DataFrame and query plan helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, inline, lit, struct
from pyspark.sql.types import StructType

from gaugewell.sources.shared import truncate_lineage

MAX_BROADCAST_ROWS = 1_000_000


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive expression as a column that downstream filters will not re-evaluate.

    Predicate pushdown inlines projected expressions into filters, but Spark does not push down
    filters on a generator's output.
    """
    return df.withColumn(output_col, explode(array(expr)))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it has at most `max_rows` rows.

    Assumes a few fixed-width columns. Larger tables use a shuffle join, where AQE handles skew.
    """
    materialized = truncate_lineage(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so no Python worker is needed."""
    structs = [
        struct(*(lit(row[name]) for name in schema.names)).cast(schema) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_bin(
    df: DataFrame, output_col: str, input_col: str, edges: Sequence[float]
) -> DataFrame:
    """Add a bin index: the number of `edges` (ascending, finite) strictly below `input_col`."""
    if not edges:
        return df.withColumn(output_col, lit(0))
    splits = [-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf]
    binned = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return binned.withColumn(output_col, col(output_col).cast("int"))
