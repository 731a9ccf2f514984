"""Test bin completion against exhaustive search, and packed sequences against tokenizer output."""

import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from gaugewell.llm import queries
from gaugewell.llm.bin_completion import best_fit, bin_count_lower_bound, pack_sizes
from gaugewell.llm.packing import assemble_sequences, pack_documents, pack_sequences
from tests.comparing import to_pandas, to_sorted_tuples
from tests.llm.corpora import documents, random_text, token_ids


def min_bin_count(sizes, capacity):
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted([*bins[:i], load + size, *bins[i + 1 :]]))
            for bins in states
            for i, load in enumerate([*bins, 0])
            if load + size <= capacity
        }
    return min(map(len, states))


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 15), max_size=11)
)
def test_bin_completion_minimizes_bin_count(sizes):
    bins = pack_sizes(sizes, 30, effort=10**6)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == min_bin_count(sizes, 30)


def test_bin_completion_beats_best_fit_and_falls_back_when_budget_is_exhausted():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(best_fit(sizes, 100)) == len(pack_sizes(sizes, 100, effort=5)) == 110
    assert len(pack_sizes(sizes, 100, effort=10**5)) == 90


def test_sequences_contain_all_document_pieces(spark, encoder):
    rng = random.Random(1)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "same id"),
    ]
    rows += [
        (4, " a" * 31),
        (5, " a" * 32),
        (6, " a" * 63),
        (7, random_text(rng, 3000)),
    ]
    rows += [(10 + n, random_text(rng, rng.randrange(25))) for n in range(150)]
    docs = documents(spark, rows)
    packed_df = pack_documents(docs, encoder, 32, pool_pieces=50)
    sequences = dict(
        to_sorted_tuples(
            assemble_sequences(docs, packed_df, encoder, 32), "sequence_id", "ids"
        )
    )

    actual, seq_lengths = Counter(), Counter()
    for row in (
        to_pandas(packed_df)
        .fillna(-1)
        .sort_values(["sequence_id", "offset"])
        .itertuples()
    ):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        assert zlib.crc32(ids) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, ids] += 1
    assert (
        max(seq_lengths.values()) <= 32
        and len(seq_lengths) <= seq_lengths.total() / 32 + 6
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(token_ids(text), "<u4")
        for piece, end in enumerate(range(len(ids), 0, -32)[::-1]):
            start = max(end - 32, 0)
            expected[doc_id or -1, piece, start, ids[start:end].tobytes()] += 1
    assert actual == expected
    repacked_df = pack_documents(
        documents(spark, rows[::-1], partitions=1), encoder, 32, pool_pieces=50
    )
    assert to_sorted_tuples(repacked_df) == to_sorted_tuples(packed_df)


def test_query_computes_piece_stats_from_assembled_sequences(spark, monkeypatch):
    # Simulate corruption by dropping the last token ID from every sequence.
    def pack_truncated(*args):
        return pack_sequences(*args).withColumn(
            "ids", expr("substr(ids, 1, length(ids) - 4)")
        )

    monkeypatch.setattr(queries, "pack_sequences", pack_truncated)
    pieces = queries.pack_and_describe(
        documents(spark, [(1, "the longer of two texts"), (2, "short")])
    )
    remaining_ids = {
        1: token_ids("the longer of two texts"),
        2: token_ids("short")[:-1],
    }
    expected = [
        (n, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for n, ids in remaining_ids.items()
    ]
    assert to_sorted_tuples(pieces, "doc_id", "length", "ids_crc32") == expected


def test_token_ids_are_shuffled_only_to_group_short_pieces(spark, encoder, capsys):
    docs = documents(spark, [(n, " a" * 7 * n) for n in range(12)])
    pack_sequences(docs, encoder, 32).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    id_shuffles = [
        partitioning for columns, partitioning in shuffles if " ids#" in columns
    ]
    assert len(id_shuffles) == 1 and id_shuffles[0].startswith(
        "hashpartitioning(sequence_id#"
    )


def test_edge_case_and_duplicate_rows_are_packed_deterministically(spark, encoder):
    rows = [
        (None, " a" * 8),
        (3, " a" * 12),
        (1, None),
        (2, ""),
        (3, " a" * 12),
        (4, " a" * 7),
    ]
    packed_df = pack_documents(documents(spark, rows), encoder, 8)
    assert to_sorted_tuples(
        packed_df, "sequence_id", "offset", "doc_id", "piece", "length"
    ) == [
        (0, 0, 3, 1, 8),
        (1, 0, 3, 1, 8),
        (2, 0, 4, 0, 8),
        (3, 0, None, 1, 8),
        (4, 0, 3, 0, 5),
        (4, 5, 1, 0, 1),
        (4, 6, 2, 0, 1),
        (4, 7, None, 0, 1),
        (5, 0, 3, 0, 5),
    ]


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(documents(spark, []), encoder, 32).isEmpty()


def test_query_uses_no_more_sequences_than_best_fit(spark, data_dir):
    pieces = to_pandas(queries.sequence_packing(spark, data_dir))
    seq_lengths = pieces.groupby("sequence_id").length.sum()
    assert seq_lengths.max() <= 1024 and len(seq_lengths) <= len(
        best_fit(pieces.length, 1024)
    )
