"""Exact deduplication using an extendible hash index on shared storage.

See Fagin et al., "Extendible Hashing" (1979). The leading bits of a text's hash select a directory
slot, which points to the bucket for that key range. While a bucket exceeds its capacity, the
directory doubles and the bucket splits. Each task processes a range of buckets, chaining texts with
the same key and comparing their bytes, so a hash collision never merges different texts.

Splitting cannot separate duplicates of one text. A bucket skewed by duplicates gets overflow pages
that are spread across tasks, and only one text per page and chain position is compared again.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gaugewell.llm.corpus import (
    KEY,
    WHITE_SPACE,
    filter_kept_rows,
    select_keyed_texts,
    materialize,
    write_and_reload,
)
from gaugewell.operators.frames import broadcast_if_small
from gaugewell.sources.shared import new_shared_path

MAX_BUCKET_BYTES = 256 << 20

_MIN_BUCKET_BYTES = 32 << 10
# Per-row overhead, excluding the text.
_ROW_BYTES = 64
# Bucket sizes vary, so assign several to each task to balance the load.
_BUCKETS_PER_TASK = 4
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    key_bits: int = 63,
) -> DataFrame:
    """Group documents whose texts are equal after collapsing each whitespace run to one space.

    Returns one row per input row with `doc_id`, `keep_id` (the group's minimum ID), `group_size`,
    `kept`, `text_sha256` (of the normalized text) and the document key. The index is written to
    `index_path`, which must not exist and defaults to a new path in the shared directory. The other
    arguments only affect the index layout.

    Null text is treated as empty, and texts are compared in full regardless of length. Exactly one
    row per group is kept, even if that row is duplicated. A row with a null ID is kept only if all
    IDs in its group are null. Empty input produces an empty result.
    """
    index_path = index_path or new_shared_path(docs.sparkSession, "hash-index")
    texts = select_keyed_texts(docs).withColumn(
        "text", regexp_replace("text", _IRREGULAR_SPACE, " ")
    )
    texts = texts.withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    directory, depth = _build_hash_directory(
        texts, num_partitions, max_bucket_bytes, key_bits
    )
    directory = broadcast_if_small(
        write_and_reload(directory, f"{index_path}/directory")
    )
    bucketed = texts.withColumn("slot", _slot(depth, key_bits)).join(directory, "slot")
    entries = _merge_groups_across_pages(
        write_and_reload(
            _build_chained_index(bucketed, num_partitions), f"{index_path}/buckets"
        )
    )

    is_kept = col("heads_page") & col("doc_id").eqNullSafe(col("keep_id"))
    flagged = entries.withColumn("kept", is_kept)
    return flagged.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", *KEY
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _build_hash_directory(
    texts: DataFrame, num_partitions: int, max_bucket_bytes: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Return the hash directory and its global depth.

    Each used `slot` maps to a `bucket`, its partition ID (`owner`) and its page count (`pages`).
    """
    key_bytes = F.sum(octet_length("text").cast("long") + _ROW_BYTES).alias("load")
    key_sizes = materialize(texts.groupBy("key").agg(key_bytes), "key-loads")
    total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 1
    capacity = min(
        max_bucket_bytes,
        max(_MIN_BUCKET_BYTES, total_bytes // (num_partitions * _BUCKETS_PER_TASK)),
    )

    # Start at this depth, since a smaller directory would have to double up to it anyway.
    depth = min(key_bits, max(0, math.ceil(math.log2(total_bytes / capacity))))
    # Cap each key's contribution so that hot keys overflow instead of repeatedly doubling the directory.
    needs_split = (F.sum(least("load", lit(capacity // 4))) > capacity).alias(
        "overfull"
    )
    directory = None
    while True:
        slotted_keys = key_sizes.withColumn("slot", _slot(depth, key_bits))
        buckets = slotted_keys.groupBy("slot").agg(
            F.sum("load").alias("load"), needs_split
        )
        buckets = materialize(buckets, "bucket-loads")
        final_buckets = buckets.filter(~col("overfull")).select(
            "slot",
            # The leading 1 bit encodes the bucket's local depth.
            (col("slot") + (1 << depth)).alias("bucket"),
            shiftright(col("slot") * num_partitions, depth).alias("owner"),
            ceil(col("load") / capacity).alias("pages"),
        )
        directory = (
            final_buckets
            if directory is None
            else _double_directory(directory).unionByName(final_buckets)
        )
        buckets_to_split = buckets.filter("overfull")
        if buckets_to_split.isEmpty():
            return directory, depth
        key_sizes = slotted_keys.join(buckets_to_split, "slot", "left_semi")
        depth += 1


def _slot(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth)


def _double_directory(directory: DataFrame) -> DataFrame:
    """Increase the directory depth by one bit, pointing both child slots at the parent's bucket."""
    child_slots = array(col("slot") * 2, col("slot") * 2 + 1)
    return directory.withColumn("slot", explode(child_slots))


def _build_chained_index(bucketed: DataFrame, num_partitions: int) -> DataFrame:
    """Build index entries with each row's hash chain position (`link`) and per-page duplicate group."""
    paged = bucketed.withColumn("page", pmod(xxhash64("doc_id"), "pages"))
    partition_id = ((col("owner") + col("page")) % num_partitions).cast("int")
    partitioned = paged.withColumn("owner", partition_id).repartitionById(
        num_partitions, "owner"
    )
    dedup_window = Window.partitionBy("key", "owner", "page", "text").orderBy(*KEY)
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped = partitioned.withColumns(
        {
            "heads_page": row_number().over(dedup_window) == 1,
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": count("*").over(group_window),
        }
    )
    chain_window = Window.partitionBy("key", "owner", "page").orderBy("text")
    has_overflow = col("pages") > 1
    return grouped.select(
        *("bucket", "page", "key", dense_rank().over(chain_window).alias("link")),
        *("doc_id", *KEY, "heads_page", "keep_id", "group_size"),
        sha2("text", 256).alias("text_sha256"),
        has_overflow.alias("overflows"),
        when(has_overflow & col("heads_page"), col("text")).alias("head_text"),
    )


def _merge_groups_across_pages(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups that have the same text on different pages of a bucket."""
    overflow_entries = entries.filter("overflows")
    representatives = overflow_entries.filter("heads_page")
    groups = representatives.groupBy("key", "head_text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    join_keys = ["key", "page", "link"]
    group_lookup = (
        representatives.select(*join_keys, "head_text")
        .join(groups, ["key", "head_text"])
        .drop("head_text")
    )
    merged = overflow_entries.drop("keep_id", "group_size").join(
        group_lookup, join_keys
    )
    return entries.filter(~col("overflows")).unionByName(merged)
