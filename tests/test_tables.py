"""Tests for folder-backed and catalog keyed tables, and Kafka topics."""

from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import UnsupportedOperationException

from gaugewell.operators.merging import find_merge_conflicts, find_prediction_changes
from gaugewell.schemas import KEYED_RECORD, SCORED_WINDOW, TOPIC_RECORD, WINDOW_KEY
from gaugewell.sources import files
from gaugewell.sources.catalog import CatalogTable
from gaugewell.sources.shared import get_shared_folder
from gaugewell.sources.topics import KafkaTopic
from gaugewell.sources.versioned import AmbiguousMergeError
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import MINUTES_PER_DAY, at, table, window


@pytest.fixture
def scored(spark):
    return lambda *rows: table(spark, SCORED_WINDOW, rows)


def test_merge_replaces_matched_rows_and_inserts_unmatched(warehouse, scored):
    unchanged_rows = [window("Pump"), window("pump", 1), window(None)]
    upsert_rows = [
        window(risk_max_5m=None, scored_at=at(-1)),
        window("fan", MINUTES_PER_DAY),
        window(None),
    ]
    warehouse.scores.merge(scored(window(), *unchanged_rows))
    warehouse.scores.merge(scored(*upsert_rows))
    assert_rows_equal(warehouse.scores.read(), scored(*unchanged_rows, *upsert_rows))


def test_merge_rewrites_only_affected_daily_partitions(warehouse, scored):
    scores = warehouse.scores
    scores.replace(scored(window(), window(minute=MINUTES_PER_DAY)))
    snapshot_df = scores.read()
    scores.merge(scored(window(minute=MINUTES_PER_DAY, is_anomaly=1)))

    (unchanged_file,) = set(snapshot_df.inputFiles()) & set(scores.read().inputFiles())
    (superseded_path,) = scores.superseded()
    assert "2025-03-09" in unchanged_file and superseded_path.endswith("2025-03-10")
    assert to_sorted_tuples(snapshot_df, "is_anomaly") == [(0,), (0,)]
    assert scores.read_near(scored(window("fan"))).inputFiles() == [unchanged_file]


def test_merge_rewrites_only_affected_hourly_partitions(warehouse, scored):
    scores = replace(warehouse, hourly=True).scores
    scores.replace(scored(window(), window(minute=60), window(minute=120)))
    files_before = set(scores.read().inputFiles())
    scores.merge(scored(window(minute=60, is_anomaly=1)))
    (rewritten_file,) = files_before - set(scores.read().inputFiles())
    assert "2025-03-09T01" in rewritten_file
    assert len(scores.read_near(scored(window("fan"))).inputFiles()) == 1


def test_daily_and_hourly_writers_can_alternate(warehouse, scored):
    for i, hourly in enumerate([False, True, False]):
        rows = [window(scored_at=at(i)), window("fan", 60 * i)]
        replace(warehouse, hourly=hourly).scores.merge(scored(*rows))
    fan_rows = [window("fan", 60 * i) for i in range(3)]
    assert_rows_equal(
        warehouse.scores.read(), scored(window(scored_at=at(2)), *fan_rows)
    )


def test_duplicate_source_keys_fail_merge_only_when_matched(warehouse, scored):
    scores = warehouse.scores
    scores.merge(scored(window()))
    with pytest.raises(AmbiguousMergeError, match="2 source rows"):
        scores.merge(scored(window(is_anomaly=1), window(is_anomaly=1), window("mill")))
    scores.merge(scored(window("fan"), window("fan")))
    assert_rows_equal(scores.read(), scored(window(), window("fan"), window("fan")))


def test_multi_day_merge_rejects_duplicate_keys_and_leaves_one_file_per_day(
    warehouse, scored
):
    def make_daily_windows(device):
        return [window(device, day * MINUTES_PER_DAY) for day in range(30)]

    scores = warehouse.scores
    scores.replace(
        scored(
            *make_daily_windows("pump"),
            *make_daily_windows("fan"),
            *make_daily_windows("mill")
        ).repartition(3)
    )
    with pytest.raises(AmbiguousMergeError, match="pump"):
        scores.merge(scored(*make_daily_windows("pump"), window("pump")).coalesce(1))
    assert len(scores.read().inputFiles()) == 30


def test_failed_merge_commit_leaves_table_unchanged(warehouse, scored, monkeypatch):
    warehouse.scores.merge(scored(window()))
    monkeypatch.setattr(files, "publish_text", MagicMock(side_effect=OSError))
    with pytest.raises(OSError):
        warehouse.scores.merge(scored(window(is_anomaly=1)))
    assert_rows_equal(warehouse.scores.read(), scored(window()))


def test_empty_merge_creates_table(warehouse, scored):
    with pytest.raises(FileNotFoundError):
        warehouse.scores.read()
    warehouse.scores.merge(scored())
    assert warehouse.scores.exists()
    assert_rows_equal(warehouse.scores.read(), scored())


def test_published_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_merge_preview_reports_prediction_changes_and_conflicts(scored):
    target_df = scored(window("up"), window("down", is_anomaly=1), window("same"))
    anomalies = [
        window(device, is_anomaly=1, scored_at=at(1)) for device in ("up", "new", "new")
    ]
    updates_df = scored(*anomalies, *map(window, ["up", "down", "same", "calm"]))
    assert_rows_equal(
        find_prediction_changes(target_df, updates_df).select("device_id", "change"),
        [("up", "raised"), ("down", "cleared"), ("new", "new")],
    )
    assert_rows_equal(
        find_merge_conflicts(target_df, updates_df).drop("window_start", "window_end"),
        [("up", 2, 2, True, "merge_fails"), ("new", 2, 1, False, "duplicate_insert")],
    )


def test_catalog_table_is_created_on_first_merge_and_delegates_later_merges_to_format(
    spark, scored
):
    scores = CatalogTable(
        spark, "first_merge", SCORED_WINDOW, "parquet", WINDOW_KEY, "window_end"
    )
    scores.merge(scored(window(), window(minute=MINUTES_PER_DAY)))
    assert_rows_equal(scores.read_near(scored(window("fan"))), scored(window()))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        scores.merge(scored(window()))


def test_cluster_requires_configured_shared_folder():
    cluster_spark = MagicMock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def test_kafka_source_uses_topic_record_schema(spark):
    session = MagicMock()
    reader = session.readStream.format.return_value.options
    reader.return_value.load.return_value = spark.createDataFrame(
        [],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    # Dummy password, not a real credential.
    options = {"kafka.ssl.key.password": "not-a-real-password"}
    topic = KafkaTopic(session, "raw", options)

    assert topic.stream().schema == TOPIC_RECORD
    reader.assert_called_once_with(**options)
    reader.return_value.load.assert_called_once_with(
        subscribe="raw", startingOffsets="latest"
    )
    assert "not-a-real-password" not in repr(topic)


def test_kafka_sink_writes_only_supported_columns(spark):
    open_writer = MagicMock()
    KafkaTopic(spark, "keyed", {}).start(table(spark, KEYED_RECORD, []), open_writer)
    assert open_writer.call_args.args[0].columns == ["key", "value", "partition"]
    writer = open_writer.return_value.format.return_value.options.return_value
    writer.option.assert_called_once_with("topic", "keyed")
