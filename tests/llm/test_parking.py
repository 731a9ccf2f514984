"""Test that staged rows join back to their computed values regardless of task and bucket counts."""

import pytest
from pyspark.sql.functions import col, expr, when

from gaugewell.llm.parking import stage_rows
from tests.comparing import to_sorted_tuples

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize(
    "count, tasks, buckets",
    [(0, 2, 3), (2, 5, 3), (8192, 1, 7), (9000, 2, 1), (45000, 5, 2)],
)
def test_join_matches_each_staged_row_to_its_values(spark, count, tasks, buckets):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", buckets)
    staged = stage_rows(session.range(0, count, 1, tasks), "numbers")
    half = when(col("id") % 2 == 0, expr("id div 2")).alias("half")
    values_df = staged.rows.repartition(3).select(
        "tag", half, (-col("id")).alias("negative")
    )
    actual = to_sorted_tuples(staged.joined(values_df), "id", "half", "negative")
    assert sorted(actual) == [(n, None if n % 2 else n // 2, -n) for n in range(count)]


def test_staging_leaves_catalog_and_config_unchanged(spark):
    session = spark.newSession()
    session.conf.set(MAX_FILE_WRITERS_KEY, "0")
    tables_before = session.sql("SHOW TABLES").collect()
    staged = stage_rows(session.range(0, 100, 1, 3), "numbers")
    assert (
        session.sql("SHOW TABLES").collect() == tables_before
        and session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    )
    assert staged.rows.count() == 100 and len(staged.rows.inputFiles()) == 3
