"""Tests for top-k vector search against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import explode

from gaugewell.llm import queries, queries_sql, vector_search
from gaugewell.llm.vector_search import quantize_embeddings, top_k_search
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import run_sql, with_conflicting_columns

INT64_MAX = 2**63 - 1


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidate_rows
            if n != query_id
        ]
        top_k = sorted(
            (-max(-INT64_MAX, min(INT64_MAX, score)), n) for score, n in scores
        )[:k]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("tile_bytes", [4000, vector_search.TILE_BYTES])
def test_search_is_exact_on_clustered_data_with_duplicates(spark, tile_bytes):
    rng = random.Random(6)
    centroids = [[rng.randint(-900, 900) for _ in range(4)] for _ in range(8)]
    points = [
        [x + rng.randint(-9, 9) for x in rng.choice(centroids)] for _ in range(900)
    ]
    rows = [(n, vector if n % 3 else centroids[0]) for n, vector in enumerate(points)]
    query_rows = rows[::7] + [(-1, [0, 0, 0, 0])]
    input_dfs = vectors(spark, query_rows), vectors(spark, rows)
    result_df = top_k_search(
        *input_dfs, 5, ring_rows=40, group_rows=16, tile_bytes=tile_bytes
    )
    assert_rows_equal(result_df, list(brute_force(query_rows, rows, 5)))


def test_single_cluster_queries_can_prune_most_cells(spark, monkeypatch):
    bounds, original_needs = [], vector_search._needs

    def needs_spy(*args):
        bounds.append(original_needs(*args))
        return bounds[-1]

    monkeypatch.setattr(vector_search, "_needs", needs_spy)
    rng = random.Random(1)
    rows = [
        (n, [999 * (n % 8 == d) + rng.randrange(9) for d in range(8)])
        for n in range(8000)
    ]
    top_k_search(vectors(spark, rows[::400]), vectors(spark, rows), 5)
    distances = [
        distance for (distance,) in to_sorted_tuples(bounds[0], "least_distance")
    ]
    assert sum(distance > 100 for distance in distances) > 2 / 3 * len(distances)


def test_unclustered_vectors_are_shuffled_once_per_tile_regardless_of_ring_count(
    spark, monkeypatch
):
    captured_dfs = []
    original_by_tile = vector_search._by_tile

    def by_tile_spy(df, *args):
        captured_dfs.append(df)
        return original_by_tile(df, *args)

    monkeypatch.setattr(vector_search, "_by_tile", by_tile_spy)
    rng = random.Random(2)
    rows = [(n, [rng.randint(-2, 2) for _ in range(6)]) for n in range(1100)]
    result_df = top_k_search(
        vectors(spark, rows), vectors(spark, rows), 3, ring_rows=10, group_rows=10
    )
    assert_rows_equal(result_df, list(brute_force(rows, rows, 3)))

    queries_df, candidates_df = captured_dfs
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert queries_df.select(explode("queries")).count() == num_partitions * len(rows)
    assert candidates_df.select(explode("candidates")).count() <= len(rows)


@pytest.mark.parametrize("k", [2, 10])
def test_search_handles_edge_case_vectors(spark, k):
    valid_rows = [(1, [3, 4]), (2, [5]), (3, [])]
    valid_rows += [(4, [2**60, 1]), (5, [-(2**60), 1]), (6, [1, 2**55 + 1])]
    rows = valid_rows + [
        (1, [3, 4]),
        (1, [2, 9]),
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
    ]
    result_df = top_k_search(vectors(spark, rows), vectors(spark, rows), k)
    assert_rows_equal(result_df, list(brute_force(valid_rows, valid_rows, k)))


@pytest.mark.parametrize("asking, rows", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_candidates_return_no_rows(spark, asking, rows):
    assert (
        to_sorted_tuples(top_k_search(vectors(spark, asking), vectors(spark, rows), 5))
        == []
    )


def test_quantization_rounds_down_and_drops_invalid_embeddings(spark):
    invalid_embeddings = [None, [0.0, None], [float("nan")], [float("-inf")]]
    rows = [(0, [0.5, -0.001]), *enumerate(invalid_embeddings, 1)]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert to_sorted_tuples(quantize_embeddings(embeddings_df, 256)) == [(0, [128, -1])]


def test_vector_search_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.VECTOR_SEARCH_SQL)
    assert_rows_equal(queries.vector_search(spark, data_dir), expected)
