"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from gaugewell.ml.training_set import build_labelled_windows
from gaugewell.operators import enrichment, incidents, readings, routing, runs, windows
from gaugewell.plans.views import publish_views
from gaugewell.queries import dashboard
from gaugewell.schemas import READING, SCORED_WINDOW, SENSORS, WINDOW_KEY
from gaugewell.sources.catalog import CatalogTable
from gaugewell.sources.extract import read_table
from tests.comparing import to_sorted_tuples
from tests.rows import MINUTES_PER_DAY, at, reading, table, window


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def count_shuffled_rows(df):
    """Execute `df` and return the row count written by each shuffle in the final plan, last first."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return counts


def test_ingestion_avoids_shuffles_and_python_udfs_and_parses_json_once_per_hop(
    spark, data_dir, plan
):
    forwarded = routing.forward(read_table(spark, data_dir, "mqtt_messages"))
    events = enrichment.enrich_records(forwarded).filter("outcome = 'enriched'")
    plan_text = plan(readings.clean_readings(readings.to_bronze(events)))
    assert set(parse_operators(plan_text)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }
    assert "StringStartsWith(topic,sensors/)" in plan_text
    assert plan_text.count("from_json(") - plan_text.count("THEN cast(from_json(") == 2


def test_routing_does_not_shuffle(spark, data_dir, plan):
    messages, rules = (
        read_table(spark, data_dir, n) for n in ("mqtt_messages", "topic_rules")
    )
    assert "Exchange" not in parse_operators(plan(routing.route(messages, rules)))


def test_sliding_metrics_use_partial_aggregation_and_single_shuffle(
    spark, data_dir, plan
):
    clean_df = readings.clean_readings(read_table(spark, data_dir, "sensor_events"))
    plan_text = plan(windows.compute_sliding_metrics(clean_df))
    operators = [
        name
        for name in parse_operators(plan_text)
        if name.endswith(("Aggregate", "Exchange"))
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]
    assert "LessThanOrEqual(temperature,200.0)" in plan_text
    assert "ingest_source" not in plan_text


@pytest.mark.parametrize(
    "query", [dashboard.top_risky_devices_24h, dashboard.recent_anomalies_24h]
)
def test_top_n_queries_push_down_filters_and_avoid_global_sort(
    spark, data_dir, plan, query
):
    plan_text = plan(query(spark, data_dir))
    assert "GreaterThanOrEqual(window_end" in plan_text
    assert "TakeOrderedAndProject" in parse_operators(plan_text)
    assert "Sort" not in parse_operators(plan_text)


def test_views_prune_partitions_before_lookback_period(spark, warehouse, plan):
    warehouse.scores.append(table(spark, SCORED_WINDOW, [window()]))
    publish_views(warehouse.scores, at(0))
    assert re.search(
        r"PartitionFilters: \[.*utc_day", plan(spark.table("temp_vs_anomaly"))
    )


def test_training_prunes_partitions_before_lookback_period(spark, warehouse, plan):
    rows = [
        window("too old", -7 * MINUTES_PER_DAY - 6),
        window("oldest", -7 * MINUTES_PER_DAY - 5),
    ]
    warehouse.gold.append(table(spark, warehouse.gold.schema, rows))
    labelled = build_labelled_windows(warehouse.gold.read(), at(0))
    assert re.search(r"PartitionFilters: \[.*utc_day#\d+ >= 2025-03-02", plan(labelled))
    assert to_sorted_tuples(labelled, "device_id") == [("oldest",)]


def test_clock_reset_scans_only_one_extra_catalog_partition(spark, plan):
    scores = CatalogTable(
        spark, "filed_scores", SCORED_WINDOW, "parquet", WINDOW_KEY, "window_end"
    )
    scores.append(
        table(
            spark,
            SCORED_WINDOW,
            [window(minute=day * MINUTES_PER_DAY) for day in range(3)],
        )
    )
    batch = [
        window(window_end=at(0).replace(year=2000)),
        window(minute=2 * MINUTES_PER_DAY),
    ]
    pruned_df = scores.read_near(table(spark, SCORED_WINDOW, batch))
    assert re.search(
        r"PartitionFilters: \[.*IN \(2000-03-09,2025-03-11\)", plan(pruned_df)
    )
    assert to_sorted_tuples(pruned_df, "window_start") == [(at(2 * MINUTES_PER_DAY),)]


def test_healthy_sensor_readings_are_shuffled_once(spark):
    rows = [
        reading(minute=n / 4, vibration=0.0 if 230 <= n < 250 else 1.0 + n)
        for n in range(960)
    ]
    stuck_runs = incidents.detect_stuck_sensors(table(spark, READING, rows))
    assert len(rows) <= sum(count_shuffled_rows(stuck_runs)) < 1.1 * len(rows)
    assert to_sorted_tuples(stuck_runs, "run_start", "instants") == [(at(57.5), 20)]


def test_stuck_sensor_detection_avoids_sorting_full_device_history(spark, monkeypatch):
    max_group_sizes = []
    original_merge = runs._merge_within_lanes

    def merge_spy(df, *args):
        max_group_sizes.append(
            df.groupBy("device_id", "lane").count().agg(F.max("count")).first()[0]
        )
        return original_merge(df, *args)

    monkeypatch.setattr(runs, "_merge_within_lanes", merge_spy)
    two_days_df = spark.range(48 * 360).select(
        lit("pump").alias("device_id"),
        timestamp_seconds(col("id") * 10).alias("event_time_ts"),
        *(floor(col("id") / 20).cast("double").alias(sensor) for sensor in SENSORS),
    )
    assert incidents.detect_stuck_sensors(two_days_df).count() == 48 * 18
    # The first pass groups timestamps by hour; the second groups the two boundary runs of every hour.
    assert max_group_sizes == [360, 2 * 48]
