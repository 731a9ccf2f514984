"""Streaming jobs produce the same tables regardless of micro-batch boundaries or batch replays."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from gaugewell.ml.forest import Forest
from gaugewell.operators import incidents, runs
from gaugewell.operators.readings import to_bronze
from gaugewell.operators.windows import tumbling_metrics
from gaugewell.plans.replays import CorrectableEnricher
from gaugewell.schemas import (
    CORRECTION,
    MODEL_NODE,
    MQTT_MESSAGE,
    READING,
    SCORED_WINDOW,
    TOPIC_RECORD,
    TOPIC_RULE,
)
from gaugewell.session import state_sized_to_machine
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.topics import FolderTopic, RoutedFolder
from gaugewell.streaming import devices, ingest, medallion, scores
from gaugewell.streaming.job import EachBatch
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import (
    MINUTES_PER_DAY,
    INF,
    NAN,
    at,
    messages,
    payload,
    reading,
    records,
    stump,
    table,
    window,
)


@pytest.fixture
def run_with_replay(spark, warehouse):
    """Run a job once per batch, then replay the last batch to simulate a crash before commit."""

    def run(job, *batches):
        for rows in batches:
            job.source.append(table(spark, job.source.schema, rows).coalesce(1))
            warehouse.drain(job)
        commits_dir = Path(warehouse.checkpoint(job.name), "commits")
        for commit_or_checksum in commits_dir.glob(f"*{len(batches) - 1}*"):
            commit_or_checksum.unlink()
        assert warehouse.drain(job).batches == 1

    return run


def test_enricher_outputs_each_record_exactly_once(warehouse, run_with_replay):
    job = ingest.enricher_job(warehouse.raw, warehouse.outbox)
    run_with_replay(
        job, records([payload(), None]), records(["{", payload()], first_offset=2)
    )
    assert to_sorted_tuples(warehouse.outbox.enriched.read(), "msg_offset") == [
        (0,),
        (3,),
    ]
    assert to_sorted_tuples(warehouse.outbox.quarantine.read(), "msg_offset") == [
        (1,),
        (2,),
    ]


def test_enricher_publishes_pending_events_on_shutdown(spark, warehouse, tmp_path):
    warehouse.raw.append(
        table(spark, TOPIC_RECORD, records([payload(), "{", payload(1)]))
    )
    enriched_topic = FolderTopic(spark, str(tmp_path / "enriched"))
    stop_event = threading.Event()
    args = (
        warehouse.raw,
        warehouse.outbox,
        enriched_topic,
        str(tmp_path),
        timedelta(hours=1),
        stop_event,
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(ingest.run_enricher, *args)
        while not (future.done() or (tmp_path / "enricher/offsets/0").exists()):
            time.sleep(0.05)
        stop_event.set()
        assert future.result().input_rows == 3
    assert to_sorted_tuples(enriched_topic.read(), "msg_offset") == [(0,), (2,)]
    assert not spark.streams.active


def test_enricher_stops_on_publish_failure(spark, warehouse, tmp_path):
    def fail_publish(batch, batch_id):
        raise OSError("the topic is gone")

    warehouse.raw.append(table(spark, TOPIC_RECORD, records([payload()])))
    with pytest.raises(StreamingQueryException, match="the topic is gone"):
        ingest.run_enricher(
            warehouse.raw,
            warehouse.outbox,
            EachBatch(fail_publish),
            str(tmp_path),
            timedelta(seconds=1),
        )
    assert not spark.streams.active


def test_router_writes_one_folder_per_target_and_preserves_topic_names(
    spark, warehouse, run_with_replay
):
    topics = ["", "001", "泵/a=b", "a/b", "a_b", "x" * 300, "x" * 301]
    rule = {"rule_id": 1, "topic_filter": "#", "enabled": True}
    rules = table(
        spark, TOPIC_RULE, (rule | {"target_topic": topic} for topic in topics)
    )
    broker = FolderTable(spark, warehouse.folder("broker"), MQTT_MESSAGE)
    targets = RoutedFolder(spark, warehouse.folder("targets"))
    run_with_replay(ingest.router_job(broker, rules, targets), messages(["sensors/a"]))
    assert_rows_equal(
        targets.read().select("target_topic", "msg_value"), [(t, b"{}") for t in topics]
    )
    assert len(list(Path(targets.path).glob("target=*"))) == len(topics)


def test_start_position_applies_only_to_first_run(spark, warehouse):
    topic = FolderTopic(spark, warehouse.folder("topic"), start_at="latest")
    for offset in range(2):
        topic.append(table(spark, TOPIC_RECORD, records([payload()], offset)))
        warehouse.drain(medallion.bronze_job(topic, warehouse.bronze))
    assert to_sorted_tuples(warehouse.bronze.read(), "msg_offset") == [(1,)]


def test_local_session_defaults_to_one_state_partition_per_core(spark, request):
    conf_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(partial(spark.conf.set, conf_key, spark.conf.get(conf_key)))
    spark.conf.unset(conf_key)
    with state_sized_to_machine(spark):
        assert spark.conf.get(conf_key) == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get(conf_key, None) is None


def test_late_readings_update_tumbling_windows(spark, warehouse, run_with_replay):
    first_batch = [
        reading(minute=0, temperature=10.0),
        reading(minute=1),
        reading(minute=MINUTES_PER_DAY),
    ]
    second_batch = [
        reading(minute=4.9, temperature=90.0, risk_score=None),
        reading(minute=MINUTES_PER_DAY, vibration=INF, risk_score=0.9),
        reading(minute=5),
    ]
    metrics = medallion.tumbling_table(spark, warehouse.folder("tumbling"))
    run_with_replay(
        medallion.tumbling_job(warehouse.silver, metrics), first_batch, second_batch
    )
    expected_df = tumbling_metrics(table(spark, READING, first_batch + second_batch))
    assert_rows_equal(metrics.read().drop("batch_id"), expected_df)


def test_deduplicates_readings_across_restarts(spark, warehouse, run_with_replay):
    nan_reading = reading(vibration=NAN, risk_score=None)
    deduplicated_table = medallion.distinct_readings_table(
        spark, warehouse.folder("distinct")
    )
    run_with_replay(
        medallion.deduplication_job(warehouse.silver, deduplicated_table),
        [nan_reading, nan_reading, reading(minute=9 * MINUTES_PER_DAY)],
        [
            nan_reading
            | {"ingest_ts": at(9 * MINUTES_PER_DAY), "event_time": "respelled"},
            reading(),
        ],
    )
    assert_rows_equal(
        deduplicated_table.read().select("event_time_ts", "vibration"),
        [(at(0), NAN), (at(0), 1.0), (at(9 * MINUTES_PER_DAY), 1.0)],
    )


def test_late_reading_does_not_overwrite_latest_reading(
    spark, warehouse, run_with_replay
):
    state = devices.device_state_table(spark, warehouse.folder("state"))
    run_with_replay(
        devices.latest_state_job(warehouse.silver, state),
        [reading(minute=5), reading("fan", vibration=INF), reading("mill")],
        [
            reading(minute=4, vibration=9.0, ingest_ts=at(9)),
            reading("fan", vibration=NAN),
        ],
    )
    assert_rows_equal(
        state.read().select("device_id", "vibration", "readings"),
        [("pump", 1.0, 2), ("fan", NAN, 2), ("mill", 1.0, 1)],
    )


def test_open_alert_survives_restart(spark, warehouse, run_with_replay):
    def make_readings(device, *risk_scores, start_minute):
        return [
            reading(device, n, risk_score=risk)
            for n, risk in enumerate(risk_scores, start_minute)
        ]

    tables = devices.AlertTables(spark, warehouse.folder("risk"))
    run_with_replay(
        devices.risk_alert_job(warehouse.silver, tables),
        make_readings("pump", 0.1, 0.8, 0.9, start_minute=0)
        + make_readings("fan", 1.0, start_minute=0),
        make_readings("pump", 0.9, 0.75, 0.7, 0.8, start_minute=2),
    )
    assert_rows_equal(
        tables.standing(),
        [
            ("pump", at(1), at(4), 3, 0.9),
            ("pump", at(5), None, 1, 0.8),
            ("fan", at(0), None, 1, 1),
        ],
    )


def test_late_readings_within_horizon_produce_same_alerts(
    spark, warehouse, run_with_replay
):
    rng, batches = random.Random(9), [[], [], []]
    for _ in range(400):
        minute = rng.randrange(120)
        risk = rng.choice([0.1, 0.8, 0.9])
        row = reading(rng.choice("abc"), minute, risk_score=risk)
        batches[(minute + rng.randrange(30)) // 50].append(row)
    max_risk_df = incidents.max_risk_per_timestamp(
        table(spark, READING, sum(batches, []))
    )
    batches[-1].append(reading("a", 0.5, risk_score=1.0))

    tables = devices.AlertTables(spark, warehouse.folder("risk"))
    job = devices.risk_alert_job(
        warehouse.silver, tables, horizon=timedelta(minutes=30)
    )
    run_with_replay(job, *batches)
    assert_rows_equal(
        tables.standing(),
        incidents.runs_to_alerts(incidents.merge_risk_runs(max_risk_df)),
    )
    assert not tables.alerts.read().filter("withdrawn").isEmpty()
    assert to_sorted_tuples(tables.too_late.read(), "device_id", "run_start") == [
        ("a", at(0.5))
    ]
    assert tables.recent.read().count() <= 3 * 32


def test_backlog_is_merged_into_runs_once_for_alerts_and_state(
    spark, warehouse, monkeypatch
):
    row_counts = []

    def merge_runs_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return runs.merge_runs(df, *args, **kwargs)

    monkeypatch.setattr(incidents, "merge_runs", merge_runs_spy)
    backlog = [
        reading(minute=n, risk_score=0.9 if 100 <= n < 300 else 0.1)
        for n in range(MINUTES_PER_DAY)
    ]
    warehouse.silver.append(table(spark, warehouse.silver.schema, backlog))
    tables = devices.AlertTables(spark, warehouse.folder("risk"))
    warehouse.drain(devices.risk_alert_job(warehouse.silver, tables))
    assert_rows_equal(tables.standing(), [("pump", at(100), at(300), 200, 0.9)])
    assert MINUTES_PER_DAY <= sum(row_counts) < 1.1 * MINUTES_PER_DAY


def test_alerts_and_state_handle_nulls_late_readings_and_empty_batches(
    spark, warehouse, run_with_replay
):
    def make_readings(device, risk_by_minute):
        return [
            reading(device, minute, risk_score=risk)
            for minute, risk in risk_by_minute.items()
        ]

    tables = devices.AlertTables(spark, warehouse.folder("risk"))
    pump_rows = make_readings(
        "pump", {0: 0.8, 1: 0.1, 2: 0.9, 3: 0.1, 50: 0.8, 70: 0.9, 130: 0.8, 190: 0.8}
    )
    run_with_replay(
        devices.risk_alert_job(warehouse.silver, tables),
        2 * pump_rows
        + make_readings("", {0: 0.1, 90: 0.2, 200: 0.9})
        + make_readings(None, {0: 0.9, 90: 0.8}),
        make_readings("pump", {50: 1.0, 70: 1.0, 130: 0.95, 140: None, 150: 0.2})
        + make_readings("", {180: 0.8}),
        make_readings("fan", {0: None}),
        [],
    )
    assert_rows_equal(
        tables.alerts.read(),
        [
            ("pump", at(0), at(1), 1, 0.8, False),
            ("pump", at(2), at(3), 1, 0.9, False),
            ("pump", at(50), at(150), 3, 0.95, False),
            ("pump", at(190), None, 1, 0.8, False),
            ("", at(180), None, 2, 0.9, False),
            ("", at(200), None, 1, 0.9, True),
            (None, at(0), None, 2, 0.9, False),
        ],
    )
    assert_rows_equal(
        tables.too_late.read(), [("pump", at(n), at(n), 1, 1.0) for n in (50, 70)]
    )
    assert_rows_equal(
        tables.recent.read().drop("batch_id"),
        [
            ("pump", at(50), at(70), 2, 0.9, True),
            ("pump", at(130), at(130), 1, 0.95, False),
            ("pump", at(150), at(150), 1, 0.2, False),
            ("pump", at(190), at(190), 1, 0.8, False),
            ("", at(0), at(90), 2, 0.2, True),
            ("", at(180), at(180), 1, 0.8, False),
            ("", at(200), at(200), 1, 0.9, False),
        ],
    )


def test_corrected_record_is_published_once_after_interrupted_replay(spark, warehouse):
    warehouse.raw.append(
        table(spark, TOPIC_RECORD, records([payload(), "{", "{", None]))
    )
    enricher = CorrectableEnricher(warehouse.raw, warehouse)
    enricher.drain()
    corrected = [payload(device_id=device) for device in ("first", "second")]
    submissions = [
        (0, corrected[0]),
        (1, "[]"),
        (1, corrected[0]),
        (1, corrected[1]),
        (2, "{}"),
        (9, corrected[0]),
    ]
    rows = [
        records([text], offset)[0]
        | {"correction_id": correction_id, "submitted_at": at(0)}
        for correction_id, (offset, text) in enumerate(submissions)
    ]
    corrections = table(spark, CORRECTION, rows)
    with patch.object(CorrectableEnricher, "drain", side_effect=OSError), pytest.raises(
        OSError
    ):
        enricher.replay(corrections)
    enricher.replay(corrections)

    published_df = to_bronze(warehouse.outbox.enriched.read())
    assert to_sorted_tuples(published_df, "msg_offset", "device_id") == [
        (0, "pump"),
        (1, "first"),
    ]
    assert_rows_equal(
        enricher.fates().select("msg_offset", "status", "attempts", "correction_id"),
        [
            (1, "replayed", 2, 2),
            (2, "still_rejected", 1, 4),
            (3, "uncorrected", 0, None),
        ],
    )
    assert_rows_equal(
        enricher.quarantine().select("msg_value", "reason"),
        [(b"{", "missing_required"), (None, "null_payload")],
    )


def test_upsert_keeps_latest_score_and_updates_hourly_rate(
    spark, warehouse, run_with_replay
):
    existing_rows = [
        window(device, scored_at=at(10)) for device in ("older", "tied", "overturned")
    ]
    warehouse.scores.append(
        table(spark, SCORED_WINDOW, [*existing_rows, window(minute=MINUTES_PER_DAY)])
    )
    hourly_table = scores.hourly_rate_table(spark, warehouse.folder("hourly"))
    scores.rebuild_hourly_rates(warehouse.scores, hourly_table)

    def make_anomaly(device, scored_minute):
        return window(device, is_anomaly=1, scored_at=at(scored_minute))

    updates = FolderTable(spark, warehouse.folder("updates"), SCORED_WINDOW)
    run_with_replay(
        scores.hourly_rate_job(updates, warehouse.scores, hourly_table),
        [
            make_anomaly("older", 9),
            make_anomaly("overturned", 11),
            make_anomaly("new", 12),
        ],
        [
            make_anomaly("tied", 10),
            window("overturned", scored_at=at(12)),
            window("new"),
        ],
    )
    anomalies = warehouse.scores.read().filter("is_anomaly = 1")
    assert to_sorted_tuples(anomalies, "device_id") == [("new",), ("tied",)]
    assert_rows_equal(
        hourly_table.read(), [(at(0), 4, 2, 0.5), (at(MINUTES_PER_DAY), 1, 0, 0.0)]
    )


def test_lookback_starting_mid_hour_counts_partial_hour(spark, warehouse):
    rows = [
        window(minute=0, is_anomaly=1),
        window(minute=1),
        window(minute=60, is_anomaly=1),
    ]
    warehouse.scores.append(table(spark, SCORED_WINDOW, rows))
    hourly_table = scores.hourly_rate_table(spark, warehouse.folder("hourly"))
    scores.rebuild_hourly_rates(warehouse.scores, hourly_table)
    rates = scores.hourly_rates_since(warehouse.scores, hourly_table, since=at(6))
    assert_rows_equal(rates, [(at(0), 1, 0, 0.0), (at(60), 1, 1, 1.0)])


def test_scores_only_unscored_windows(spark, warehouse, run_with_replay):
    warehouse.scores.append(
        table(spark, SCORED_WINDOW, [window("old", anomaly_score=0.3)])
    )
    forest = Forest.load(table(spark, MODEL_NODE, stump(feature_no=0, threshold=50.0)))
    run_with_replay(
        scores.new_window_scoring_job(
            warehouse.gold, forest, warehouse.scores, now=at(7)
        ),
        [
            window("old"),
            window("hot", temp_avg_5m=60.0),
            window("single", temp_std_5m=None),
        ],
    )
    assert_rows_equal(
        warehouse.scores.read().select("device_id", "anomaly_score", "scored_at"),
        [("old", 0.3, at(0)), ("hot", 0.9, at(7))],
    )
