"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugewell.llm import queries, queries_sql
from gaugewell.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import ARROW_BATCH_BYTES, documents, random_text, run_sql

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
LONG_TEXT = random_text(random.Random(0), 100_000)
EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\n"),
        (5, "a b"),
        (6, "a \r\n\vb"),
        (7, "a b "),
    ],
    *[(8, "A b"), (9, "a\u00a0b"), (10, "twice"), (10, "twice"), (10, "same id")],
    *[
        (None, "a\fb"),
        (None, "no id"),
        (None, "no id"),
        (11, LONG_TEXT),
        (12, LONG_TEXT),
        (13, LONG_TEXT + "x"),
    ],
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("key_bits", [63, 2])
def test_groups_are_exact_despite_hash_collisions(spark, key_bits):
    rows = EDGE_CASE_DOCS + [
        (100 + n, f"text {n % 70 if n % 3 else 'hot'}") for n in range(300)
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows), max_bucket_bytes=2000, key_bits=key_bits
    )
    assert_rows_equal(result_df.select(COLUMNS), list(brute_force(rows)))


def test_bucket_splits_and_overflow_pages_limit_page_size(spark, tmp_path):
    rows = [(n, f"text {n if n % 3 else 'hot'}") for n in range(3000)]
    result_df = find_exact_duplicates(
        documents(spark, rows), str(tmp_path / "index"), max_bucket_bytes=1750
    )
    assert_rows_equal(result_df.select(COLUMNS), list(brute_force(rows)))

    directory_df = spark.read.parquet(str(tmp_path / "index/directory"))
    assert (
        len(
            {
                bucket.bit_length()
                for (bucket,) in to_sorted_tuples(directory_df, "bucket")
            }
        )
        > 1
    )
    pages_df = (
        spark.read.parquet(str(tmp_path / "index/buckets"))
        .groupBy("bucket", "page")
        .count()
    )
    assert pages_df.agg(F.max("count")).first()[0] < 50


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        rows := to_sorted_tuples(deduped_df)
    ) <= set(to_sorted_tuples(docs))
    expected = [
        doc_id for doc_id, _, _, is_kept, _ in brute_force(EDGE_CASE_DOCS) if is_kept
    ]
    assert sorted(str(row[0]) for row in rows) == sorted(map(str, expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.EXACT_DEDUP_SQL)
    assert_rows_equal(queries.exact_dedup(spark, data_dir), expected)


def test_does_not_modify_arrow_batch_config(spark):
    session = spark.newSession()
    assert find_exact_duplicates(documents(session, [(1, "a"), (2, "a")])).count() == 2
    assert session.conf.get(ARROW_BATCH_BYTES, None) is None
