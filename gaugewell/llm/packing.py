"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). The search uses only piece
lengths. Pieces are assigned round-robin, longest first, to bounded-size pools, so every pool has
the same length distribution as the corpus. Each pool is then packed by bin completion. Token IDs
are staged in the shared directory during the search, so each text is tokenized once. Only the token
IDs of pieces shorter than a full sequence are shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from gaugewell.llm.arrays import (
    from_binary,
    counts_to_offsets,
    segment_ids,
    ranges,
    split_batches,
    to_binary,
)
from gaugewell.llm.bin_completion import pack_sizes
from gaugewell.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    limit_arrow_batch_size,
    select_keyed_texts,
)
from gaugewell.llm.ordering import with_row_number
from gaugewell.llm.parking import stage_rows
from gaugewell.llm.tokenizing import ID_TYPE, Encoder

POOL_PIECES = 4096
SEARCH_STEPS_PER_PIECE = 250

_ORIGIN_COLUMNS = ["doc_id", *KEY, "piece", "start"]
_ORIGIN_SCHEMA = f"doc_id long, {KEY_SCHEMA}, piece int, start long"


def tokenize_and_split(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens; the first may be shorter.

    Returns `doc_id`, the document key, `piece`, `start`, `length` and `ids`, serialized as bytes in
    the smallest dtype that fits the encoder's token IDs.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_index, piece_index = segment_ids(piece_counts), ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            end = (
                token_counts[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            doc_columns = {
                name: batch[name].take(doc_index) for name in ("doc_id", *KEY)
            }
            span_columns = {
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": end - start,
            }
            token_bytes = to_binary(
                token_ids.astype(_smallest_id_dtype(encoder)),
                counts_to_offsets(end - start),
            )
            yield pa.record_batch(doc_columns | span_columns | {"ids": token_bytes})

    schema = f"{_ORIGIN_SCHEMA}, length long, ids binary"
    return select_keyed_texts(limit_arrow_batch_size(docs)).mapInArrow(
        tokenize_batches, schema
    )


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE,
) -> DataFrame:
    """Pack all document pieces into sequences of at most `capacity` tokens.

    Returns one row per `sequence_id` with its `ids` as bytes and its ordered `pieces`. Each piece has
    a `doc_id`, document key, `piece` index, `start` in the document and `offset` in the sequence. If
    a pool exhausts its search budget, the best packing so far is used, so every piece is placed.

    Null or empty text yields only the end token, and long texts are split without losing tokens.
    Rows with null IDs are packed too, and duplicate rows are packed once per occurrence. Length ties
    are broken by document key, so results are deterministic. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces = stage_rows(tokenize_and_split(docs, encoder, capacity), "pieces")
    is_short = col("length") < capacity
    num_pools = max(1, -(-pieces.rows.filter(is_short).count() // pool_pieces))

    # A sequence's ID is the row number of its first piece.
    lengths = pieces.rows.select("tag", "length", *KEY, "piece")
    numbered = with_row_number(lengths, "sequence_id", [desc("length"), *KEY, "piece"])
    singletons = numbered.select(
        "tag", "length", "sequence_id", lit(0).cast("long").alias("offset")
    )

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.drop_columns("pool"), capacity, steps_per_piece)

    pooled = singletons.filter(is_short).withColumn(
        "pool", col("sequence_id") % num_pools
    )
    # The rows are small but the search is expensive, so AQE must not coalesce these partitions.
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    packed = (
        pooled.repartition(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, singletons.schema)
    )

    placements = pieces.joined(
        singletons.filter(~is_short).unionByName(packed).drop("length")
    )
    full_sequences = placements.filter(~is_short).select(
        "sequence_id", array(_part_struct()).alias("parts")
    )
    return _concat_sequence_parts(
        full_sequences.unionByName(
            _collect_sequence_parts(placements.filter(is_short))
        ),
        encoder,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `sequences` into one row per piece, with the `length` and `ids_crc32` of its packed IDs."""

    def with_length_and_checksum(piece: Column, index: Column) -> Column:
        end = coalesce(get("pieces", index + 1)["offset"], expr("length(ids) div 4"))
        token_bytes = substring(
            "ids", 4 * piece["offset"] + 1, 4 * (end - piece["offset"])
        )
        length = (F.length(token_bytes) / 4).cast("long")
        return piece.withField("length", length).withField(
            "ids_crc32", crc32(token_bytes)
        )

    pieces = sequences.select(
        "sequence_id", inline(transform("pieces", with_length_and_checksum))
    )
    return pieces.select(
        *_ORIGIN_COLUMNS, "length", "ids_crc32", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE,
) -> DataFrame:
    """Pack documents with `pack_sequences` and return one row per piece (see `explode_pieces`)."""
    return explode_pieces(
        pack_sequences(docs, encoder, capacity, pool_pieces, steps_per_piece)
    )


def assemble_sequences(
    docs: DataFrame, placements: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Rebuild the sequences and their piece `offsets` from the output of `pack_documents`."""
    join_keys = [*KEY, "piece"]
    piece_tokens = (
        tokenize_and_split(docs, encoder, capacity)
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    sequences = _concat_sequence_parts(
        _collect_sequence_parts(placements.join(piece_tokens, join_keys)), encoder
    )
    return sequences.select("sequence_id", "ids", col("pieces.offset").alias("offsets"))


def _smallest_id_dtype(encoder: Encoder) -> str:
    return np.min_scalar_type(encoder.greatest_id).newbyteorder("<").str


def _part_struct() -> Column:
    return struct("offset", struct(*_ORIGIN_COLUMNS, "offset").alias("piece"), "ids")


def _collect_sequence_parts(placements: DataFrame) -> DataFrame:
    """Collect the `parts` of each `sequence_id`, sorted by offset."""
    # Map-side aggregation would not help, since a sequence's pieces are scattered across partitions.
    grouped = placements.repartition("sequence_id").groupBy("sequence_id")
    return grouped.agg(sort_array(collect_list(_part_struct())).alias("parts"))


def _concat_sequence_parts(sequence_parts: DataFrame, encoder: Encoder) -> DataFrame:
    """Concatenate the token IDs in each sequence's `parts` and upcast them to `ID_TYPE`."""
    storage_dtype = _smallest_id_dtype(encoder)

    def concat_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, piece_offsets = from_binary(
                batch["ids"].flatten(), storage_dtype
            )
            sequence_offsets = piece_offsets[
                counts_to_offsets(batch["ids"].value_lengths().to_numpy())
            ]
            yield batch.set_column(
                1, "ids", to_binary(token_ids.astype(ID_TYPE), sequence_offsets)
            )

    parts = sequence_parts.select(
        "sequence_id", "parts.ids", col("parts.piece").alias("pieces")
    )
    schema = f"sequence_id long, ids binary, pieces array<struct<{_ORIGIN_SCHEMA}, offset long>>"
    return parts.mapInArrow(concat_token_ids, schema)


def _pack_pool(pool: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one pool, assigning each piece a `sequence_id` and `offset`."""
    pool = pool.sort_by("sequence_id")
    bins = pack_sizes(
        pool["length"].to_pylist(), capacity, steps_per_piece * pool.num_rows
    )
    piece_counts = np.array([len(items) for items in bins])
    sizes = np.concatenate(bins)
    # Pieces are sorted by descending length, so the nth piece maps to the nth largest bin item.
    pool = pool.take(np.argsort(np.argsort(-sizes, kind="stable")))
    bin_starts = np.repeat(counts_to_offsets(piece_counts)[:-1], piece_counts)
    offsets = counts_to_offsets(sizes)[:-1]
    placements = {
        "sequence_id": pool["sequence_id"].take(bin_starts),
        "offset": offsets - offsets[bin_starts],
    }
    return pa.table({name: pool[name] for name in pool.column_names} | placements)
