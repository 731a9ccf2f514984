"""Test the Jaccard join and its prefix tree against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugewell.llm import queries, queries_sql
from gaugewell.llm.arrays import counts_to_offsets
from gaugewell.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from gaugewell.llm.prefix_tree import SetBatch, find_similar_sets
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import documents, random_text, run_sql, split_words

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links", "kept"]
EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one"),
        (5, "ONE"),
        (6, "one two"),
        (7, " one\ttwo "),
    ],
    *[(8, "É"), (9, "é"), (10, "a b c d e f"), (10, "a b c d e f"), (10, "same id")],
    *[
        (None, "One Two"),
        (None, "no id"),
        (11, "x " * 500),
        (12, "x x x x x"),
        (13, "one\0"),
    ],
]


def brute_force(rows, shingle_size, threshold):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingles = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j and len(a & b) >= threshold * len(a | b) > 0
        ]
        for i, a in enumerate(shingles)
    ]
    roots = {}
    for root in range(len(rows)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return [
        (rows[i][0], len(shingles[i]), rows[r][0], len(neighbors[i]), i == r)
        for i, r in roots.items()
    ]


def make_near_duplicates(seed):
    """Generate near-duplicate documents by replacing, deleting or inserting a few words.

    Variants are also derived from other variants, which creates transitive similarity chains.
    """
    rng = random.Random(seed)
    footer = random_text(rng, 40)
    texts = []
    for cluster_size in [90, 12, 12, 5, 5, 2, 2, 1, 1, 1, 1]:
        cluster = [
            f"{random_text(rng, rng.choice([3, 30, 90]), vocabulary=60)} {footer}".split()
        ]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster[:1] + cluster[-2:]))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words))
                replacement = random_text(rng, rng.randrange(2), vocabulary=3)
                words[pos : pos + rng.randrange(3)] = replacement.split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "words, threshold, block_nodes", [(3, "0.9", 8), (5, "0.8", 256), (1, "0.5", 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, words, threshold, block_nodes
):
    rows = EDGE_CASE_DOCS + make_near_duplicates(words)
    result_df = find_near_duplicates(
        documents(spark, rows), words, float(threshold), block_nodes
    )
    assert_rows_equal(
        result_df.select(COLUMNS), brute_force(rows, words, Fraction(threshold))
    )


def test_components_are_exact_when_already_connected_pairs_are_skipped(spark):
    rows = EDGE_CASE_DOCS + make_near_duplicates(9)
    result_df = find_near_duplicates(
        documents(spark, rows), 3, 0.9, block_nodes=6, count_links=False
    )
    expected = [
        (*fields, is_kept)
        for *fields, _, is_kept in brute_force(rows, 3, Fraction("0.9"))
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


def test_dedup_keeps_one_row_per_component_with_inclusive_threshold(spark):
    long_doc = [f"w{n}" for n in range(50_004)]
    short_doc = [f"s{n}" for n in range(104)]
    rows = [
        (20, long_doc),
        (21, long_doc[:40_004]),
        (22, short_doc),
        (23, short_doc[:83]),
    ]
    docs = documents(
        spark, EDGE_CASE_DOCS + [(doc_id, " ".join(words)) for doc_id, words in rows]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        rows := to_sorted_tuples(deduped_df)
    ) <= set(to_sorted_tuples(docs))
    ids = sorted(row[0] or 0 for row in rows)
    assert ids == [0, 1, 2, 3, 4, 6, 8, 9, 10, 10, 11, 13, 20, 22, 23]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.JACCARD_JOIN_SQL)
    assert_rows_equal(queries.jaccard_join(spark, data_dir), expected)


BLOCKS = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(BLOCKS, BLOCKS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_prefix_tree_matches_brute_force_weighted_jaccard(indexed, probes, threshold):
    weights = np.array([1, 4, 1, 2, 9, 1, 1, 3])

    def sum_weights(elements):
        return int(weights[list(elements)].sum())

    def make_batch(sets):
        elements = np.concatenate([sorted(shared) for shared, _ in sets])
        sizes = np.array(
            [sum_weights(shared) + unique_weight for shared, unique_weight in sets]
        )
        return SetBatch(
            elements, counts_to_offsets([len(shared) for shared, _ in sets]), sizes
        )

    actual = find_similar_sets(
        make_batch(indexed), make_batch(probes), weights, threshold
    )
    assert sorted((i, j) for i, matches in actual for j in matches) == [
        (i, j)
        for i, (a, unique_a) in enumerate(indexed)
        for j, (b, unique_b) in enumerate(probes)
        if Fraction(sum_weights(a & b), sum_weights(a | b) + unique_a + unique_b)
        >= threshold
    ]
