"""Tests for the multi-step pipelines and the CLI commands that run them."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from gaugewell.cli import main
from gaugewell.ml.training_set import MissingLabelError
from gaugewell.ml.tuning import ParamGrid
from gaugewell.plans import flows
from gaugewell.plans.training import TrainingSettings
from gaugewell.plans.views import publish_views
from gaugewell.plans.warehouse import TableNames
from gaugewell.queries import common_sql, dashboard, training
from gaugewell.schemas import (
    MODEL_NODE,
    MODEL_VERSION,
    MQTT_MESSAGE,
    SCORED_WINDOW,
    TOPIC_RECORD,
    WINDOW_METRICS,
)
from gaugewell.sources.extract import AS_OF
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.topics import FolderTopic
from tests.comparing import (
    assert_rows_equal,
    to_pandas,
    roc_auc,
    run_sql,
    to_sorted_tuples,
)
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    messages,
    payload,
    records,
    stump,
    table,
    version,
    window,
)

# The full parameter grid is tested separately; these tests cover the surrounding pipeline steps.
SINGLE_CANDIDATE_SETTINGS = TrainingSettings(
    env="prod", grid=ParamGrid(tree_counts=(10,), depths=(4,), folds=2)
)


def enriched_events(start_minute):
    """Generate an hour of readings for one low-vibration and one high-vibration device."""
    rng = random.Random(start_minute)
    samples = [
        (minute, device, rng.uniform(0, 2) + baseline)
        for minute in range(start_minute, start_minute + 60)
        for device, baseline in [("calm", 0), ("shaking", 7.5)]
    ]
    payloads = (
        payload(
            minute,
            "event_time",
            device_id=device,
            vibration=vibration,
            risk_score=vibration / 10,
        )
        for minute, device, vibration in samples
    )
    return records(payloads, first_offset=start_minute)


def assert_scores_predict_risk(scores):
    scores_pdf = to_pandas(scores).dropna(subset="risk_max_5m")
    assert (scores_pdf.is_anomaly == (scores_pdf.anomaly_score > 0.5)).all()
    assert roc_auc(scores_pdf.risk_max_5m > 0.7, scores_pdf.anomaly_score) >= 0.95


def test_scheduled_job_scores_every_closed_window(spark, data_dir):
    scores = training.scheduled_job_run(
        spark, data_dir, settings=SINGLE_CANDIDATE_SETTINGS
    )
    clean_sql = f"(FROM {common_sql.TYPED_RECORDS} WHERE {common_sql.IS_CLEAN})"
    scorable_sql = (
        f"FROM {common_sql.closed_windows(clean_sql)} WHERE {common_sql.IS_SCORABLE}"
    )
    assert_rows_equal(
        scores.select(WINDOW_METRICS.names), run_sql(data_dir, scorable_sql)
    )
    assert_scores_predict_risk(scores)


def test_train_and_score_upserts_new_scores(spark, data_dir):
    scores = training.train_and_score(
        spark, data_dir, settings=SINGLE_CANDIDATE_SETTINGS
    )
    new_scores = scores.where(scores.scored_at == AS_OF)
    scorable_sql = f"FROM device_metrics WHERE {common_sql.IS_SCORABLE}"
    unchanged_sql = f"FROM device_anomalies ANTI JOIN ({scorable_sql}) USING ({common_sql.WINDOW_KEY})"
    assert_rows_equal(
        new_scores.select(WINDOW_METRICS.names), run_sql(data_dir, scorable_sql)
    )
    assert_rows_equal(
        scores.where(scores.scored_at != AS_OF), run_sql(data_dir, unchanged_sql)
    )
    assert_scores_predict_risk(new_scores)


def test_rescoring_last_day_preserves_other_scores(spark, data_dir):
    scores = training.rescore_recent_windows(
        spark, data_dir, settings=SINGLE_CANDIDATE_SETTINGS
    )
    is_recent = f"window_end >= {common_sql.NOW} - INTERVAL 24 HOURS"
    rescored_sql = f"FROM device_metrics WHERE {common_sql.IS_SCORABLE} AND {is_recent}"
    unchanged_sql = f"FROM device_anomalies ANTI JOIN ({rescored_sql}) USING ({common_sql.WINDOW_KEY})"
    new_scores = scores.where(scores.scored_at == AS_OF)
    assert_rows_equal(
        new_scores.select(WINDOW_METRICS.names), run_sql(data_dir, rescored_sql)
    )
    assert_rows_equal(
        scores.where(scores.scored_at != AS_OF), run_sql(data_dir, unchanged_sql)
    )


def test_training_run_is_logged_with_next_model_version(spark, data_dir):
    run_log = training.training_run_log(
        spark, data_dir, settings=SINGLE_CANDIDATE_SETTINGS
    )
    expected_sql = f"""
        SELECT (SELECT max(model_version::BIGINT) + 1 FROM model_versions
                WHERE model_name = 'anomaly_prod') AS model_version,
               count() FILTER (label = 0) AS label_0_count,
               count() FILTER (label = 1) AS label_1_count
        FROM {common_sql.TRAINING_ROWS}
    """
    expected = run_sql(data_dir, expected_sql)
    assert_rows_equal(
        run_log.where("auc >= 0.95 AND env = 'prod'").select(expected.column_names),
        expected,
    )


def test_mqtt_to_dashboard_end_to_end(spark, data_dir):
    hourly_rates = dashboard.mqtt_to_dashboard(
        spark, data_dir, settings=SINGLE_CANDIDATE_SETTINGS
    )
    validated_sql = common_sql.validate_records(common_sql.FORWARDED_RECORDS)
    clean_sql = f"(FROM {validated_sql} WHERE reason IS NULL AND {common_sql.IS_CLEAN})"
    expected_sql = f"""
        SELECT date_trunc('hour', window_end) AS hour_ts, count() AS total_windows,
               count() FILTER (risk_max_5m > 0.7) AS risky_windows
        FROM {common_sql.closed_windows(clean_sql)}
        WHERE {common_sql.IS_SCORABLE} AND window_end >= {common_sql.NOW} - INTERVAL 7 DAYS
        GROUP BY ALL
    """
    assert_rows_equal(
        hourly_rates.drop("anomaly_count", "anomaly_rate"),
        run_sql(data_dir, expected_sql),
    )
    rates_pdf = to_pandas(hourly_rates)
    assert (
        rates_pdf.anomaly_count - rates_pdf.risky_windows
    ).abs().sum() <= 0.1 * rates_pdf.total_windows.sum()


def test_second_run_is_incremental_and_promotes_new_champion(spark, warehouse):
    topic = FolderTopic(spark, warehouse.folder("enriched"))
    settings = replace(SINGLE_CANDIDATE_SETTINGS, score_window_days=1)
    for start_minute in (0, 2 * MINUTES_PER_DAY):
        topic.append(table(spark, TOPIC_RECORD, enriched_events(start_minute)))
        reports = flows.run_scheduled_job(
            topic, warehouse, settings, at(start_minute + 60)
        )
        assert reports["bronze"].input_rows == reports["gold"].input_rows == 120

    versions = to_sorted_tuples(
        warehouse.registry.versions.read(), "model_version", "aliases"
    )
    assert versions == [("1", []), ("2", ["champion"])]
    assert to_sorted_tuples(warehouse.training_runs.read(), "model_version") == [
        (1,),
        (2,),
    ]
    for window_end, scored_at in to_sorted_tuples(
        warehouse.scores.read(), "window_end", "scored_at"
    ):
        assert scored_at == (
            at(60) if window_end < at(MINUTES_PER_DAY) else at(2 * MINUTES_PER_DAY + 60)
        )


def test_scoring_task_scores_new_windows_without_training(spark, warehouse):
    champion = version(1, "champion", model_name=SINGLE_CANDIDATE_SETTINGS.model_name)
    nodes = table(spark, MODEL_NODE, stump(feature_no=2, threshold=5.0))
    warehouse.registry.adopt(table(spark, MODEL_VERSION, [champion]), nodes)
    for minute, vibration in [(0, 1.0), (10, 9.0)]:
        closed_window = window(minute=minute, vib_avg_5m=vibration)
        warehouse.gold.append(table(spark, warehouse.gold.schema, [closed_window]))
        options = [
            "--env",
            "prod",
            "--now",
            at(minute).isoformat(),
            "--tasks",
            "scoring",
        ]
        main(["job", "unused", "--root", warehouse.root, *options])
    assert to_sorted_tuples(warehouse.scores.read(), "scored_at", "is_anomaly") == [
        (at(0), 0),
        (at(10), 1),
    ]
    assert not warehouse.training_runs.exists()


def test_task_failure_skips_downstream_tasks(spark, warehouse):
    with pytest.raises(flows.TaskFailedError) as exc_info:
        flows.run_scheduled_job(
            FolderTopic(spark, warehouse.folder("absent")), warehouse
        )
    assert exc_info.value.task == "bronze"
    assert exc_info.value.skipped == ["silver", "gold", "training"]


def test_catalog_tables_support_streaming_and_persistent_views_use_current_time(
    spark, warehouse
):
    spark.sql("CREATE SCHEMA plant")
    names = TableNames("plant.typed", "plant.clean", "plant.windows", "plant.scores")
    catalog = replace(warehouse, names=names, table_format="parquet")
    warehouse.raw.append(
        table(spark, TOPIC_RECORD, records([payload(0), "{", payload(15)]))
    )
    flows.raw_to_gold(warehouse.raw, catalog)
    assert to_sorted_tuples(catalog.gold.read(), "window_end") == [
        (at(end),) for end in range(1, 6)
    ]

    def make_anomaly_df(device, hours_ago):
        end = datetime.now(UTC) - timedelta(hours=hours_ago)
        return table(
            spark, SCORED_WINDOW, [window(device, is_anomaly=1, window_end=end)]
        )

    catalog.scores.merge(make_anomaly_df("yesterday", 25))
    assert "plant.recent_anomalies_24h" in publish_views(catalog.scores, schema="plant")
    catalog.scores.append(make_anomaly_df("today", 23))
    assert to_sorted_tuples(spark.table("plant.recent_anomalies_24h"), "device_id") == [
        ("today",)
    ]


def test_folder_table_views_reflect_merges_from_other_sessions(spark, warehouse):
    warehouse.scores.merge(table(spark, SCORED_WINDOW, []))
    publish_views(warehouse.scores, at(0))
    assert spark.table("temp_vs_anomaly").isEmpty()
    job_warehouse = replace(warehouse, spark=spark.newSession())
    for hourly, row in [(False, window()), (True, window("fan", MINUTES_PER_DAY))]:
        replace(job_warehouse, hourly=hourly).scores.merge(
            table(job_warehouse.spark, SCORED_WINDOW, [row])
        )
    assert to_sorted_tuples(spark.table("temp_vs_anomaly"), "device_id") == [
        ("fan",),
        ("pump",),
    ]


def test_job_command_consumes_enrich_command_output(spark, warehouse, tmp_path):
    warehouse.raw.append(table(spark, TOPIC_RECORD, records([payload(0), payload(15)])))
    enriched_path = str(tmp_path / "enriched")
    main(["enrich", warehouse.raw.path, enriched_path, "--root", warehouse.root])
    with pytest.raises(flows.TaskFailedError) as exc_info:
        main(
            ["job", enriched_path, "--root", warehouse.root, "--gold-table", "windows"]
        )
    assert isinstance(exc_info.value.__cause__, MissingLabelError)
    assert replace(warehouse, names=TableNames(gold="windows")).gold.read().count() == 5


def test_flow_command_applies_topic_filter(spark, warehouse, tmp_path):
    broker = FolderTable(spark, str(tmp_path / "broker"), MQTT_MESSAGE)
    broker.append(
        table(spark, MQTT_MESSAGE, messages(["sensors/a", "lab/a"], payload().encode()))
    )
    with pytest.raises(
        flows.TaskFailedError, match="task training failed; skipped: views"
    ):
        main(["flow", broker.path, "--root", warehouse.root, "--topic-filter", "lab/+"])
    assert to_sorted_tuples(warehouse.bronze.read(), "msg_offset") == [(1,)]


def test_report_and_query_commands_print_or_save_results(
    spark, warehouse, data_dir, tmp_path, capsys
):
    warehouse.scores.append(table(spark, SCORED_WINDOW, [window("kiln", is_anomaly=1)]))
    main(
        [
            "report",
            "top_risky_devices_24h",
            "--root",
            warehouse.root,
            "--now",
            "2025-03-10",
        ]
    )
    assert "kiln" in capsys.readouterr().out
    main(["query", "label_distribution", data_dir, "--out", str(tmp_path / "labels")])
    assert spark.read.parquet(str(tmp_path / "labels")).count() == 4
