"""Deterministic shuffling into shards of equal row count, using a keyed permutation of row numbers.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). A Feistel network permutes
the integers below a power of two, and cycle walking reapplies it until the result is a valid row
number. The shard and slot are computed directly from the permuted position.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from gaugewell.llm.ordering import with_row_number

_FEISTEL_STEPS = 8
# Each cycle-walking step lands in range with probability greater than 1/2.
_CYCLE_WALK_STEPS = 128
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within it.

    Shard row counts differ by at most one. The result depends on the seed and on each row's rank in
    `order`, not on the input partitioning. Nulls sort first, and tied rows get distinct positions
    in an undefined order. Existing `shard` or `slot` columns are overwritten, and all other columns
    pass through unchanged. Empty input produces an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df = with_row_number(df, "slot", order, compression="zstd")
    shuffled_df = numbered_df.withColumn(
        "slot", permute_index(col("slot"), numbered_df.count(), seed)
    )
    return shuffled_df.withColumns(
        {
            "shard": (col("slot") % num_shards).cast("int"),
            "slot": expr(f"slot div {num_shards}"),
        }
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Write the rows to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    Returns the written data, read back with the `shard` and `slot` columns.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        sharded_df = assign_shards(df, num_shards, seed, order)
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a seeded permutation of the range [0, `count`)."""
    bits = max(2, (count - 1).bit_length())

    def cycle_walk(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(_feistel(value, bits, seed))

    def check_in_range(value: Column) -> Column:
        return when(value < count, value).otherwise(raise_error("try another seed"))

    initial = _feistel(index.cast("long"), bits, seed)
    return aggregate(
        array_repeat(lit(0), _CYCLE_WALK_STEPS), initial, cycle_walk, check_in_range
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured.

    Otherwise, the row-numbering shuffle would stay on disk until garbage collection.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _feistel(value: Column, bits: int, seed: int) -> Column:
    """Permute `bits`-bit integers with a Feistel network, which is unbalanced if `bits` is odd."""
    low_bits = bits // 2
    high_bits = bits - low_bits

    def apply_round(state: Column, round_number: Column) -> Column:
        low = state.bitwiseAND((1 << low_bits) - 1)
        round_hash = xxhash64(lit(seed), round_number, low).bitwiseAND(
            (1 << high_bits) - 1
        )
        high = shiftright(state, low_bits).bitwiseXOR(round_hash)
        return shiftleft(low, high_bits).bitwiseOR(high)

    return aggregate(sequence(lit(1), lit(_FEISTEL_STEPS)), value, apply_round)
