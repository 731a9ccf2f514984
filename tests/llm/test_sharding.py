"""Test that shard assignment is a permutation determined only by the input rows and the seed."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gaugewell.llm import queries
from gaugewell.llm.sharding import assign_shards, permute_index, write_shards
from tests.comparing import to_pandas, to_sorted_tuples
from tests.llm.corpora import documents


@pytest.mark.parametrize("count", [1, 2, 3, 64, 65, 1000])
def test_permute_index_is_bijective(spark, count):
    permuted = to_pandas(
        spark.range(count).select(permute_index(col("id"), count, 7).alias("place"))
    )
    assert sorted(permuted.place) == list(range(count))


def test_permutation_is_uncorrelated_with_input_and_other_seeds(spark):
    seed_cols = [
        permute_index(col("id"), 5000, seed).alias(f"seed{seed}") for seed in (0, 1)
    ]
    permuted = to_pandas(spark.range(5000).select("id", *seed_cols))
    permuted["neighbour"] = np.roll(permuted.seed0, 1)
    assert np.abs(permuted.corr() - np.eye(4)).max(axis=None) < 0.05


def test_shard_assignment_is_independent_of_partitioning(spark):
    rows = [(n * n - 50, "text") for n in range(200)]
    baseline_df = assign_shards(documents(spark, rows, partitions=1), 7)
    assert to_sorted_tuples(baseline_df) == to_sorted_tuples(
        assign_shards(documents(spark, rows[::-1], partitions=4), 7)
    )


def test_edge_case_rows_get_contiguous_slots_and_preserve_columns(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "long " * 100_000),
    ]
    docs = documents(spark, rows)
    sharded_df = assign_shards(docs, 3)
    assert to_sorted_tuples(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        docs.drop("shard", "slot")
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "text") for n in range(90)]), str(tmp_path / "out"), 3
    )
    for shard in range(3):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_query_returns_size_checksum_and_slot_for_every_document(spark, data_dir):
    manifest = (
        to_pandas(queries.sharding(spark, data_dir)).set_index("doc_id").sort_index()
    )
    docs = to_pandas(queries.read_table(spark, data_dir, "documents")).sort_values(
        "doc_id"
    )
    assert list(manifest["size"]) == [len(text.encode()) + 8 for text in docs.text]
    assert list(manifest.text_crc32) == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    assert sorted(manifest.slot * queries.SHARDS + manifest.shard) == list(
        range(len(docs))
    )


@pytest.mark.parametrize("count", [0, 60])
def test_query_writes_full_documents_and_returns_matching_manifest(
    spark, tmp_path, count
):
    rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        *((n, f"tëxt {n}") for n in range(57)),
    ]
    docs = documents(spark, rows[:count]).drop("shard", "slot")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    manifest_df = queries.sharding(spark, str(tmp_path))
    assert manifest_df.count() == count
    if count:
        (output_dir,) = {
            path.partition("/shard=")[0] for path in manifest_df.inputFiles()
        }
        shards_df = spark.read.parquet(output_dir)
        assert to_sorted_tuples(shards_df, *docs.columns) == to_sorted_tuples(
            docs, *docs.columns
        )
        texts = {
            (row.shard, row.slot): (row.text or "").encode()
            for row in shards_df.collect()
        }
        actual = {
            (row.shard, row.slot): (row.size, row.text_crc32)
            for row in manifest_df.collect()
        }
        assert actual == {
            key: (len(text) + 8, zlib.crc32(text)) for key, text in texts.items()
        }
