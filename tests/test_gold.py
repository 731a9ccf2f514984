"""Tests for batch and streaming window metrics and late data handling."""

import random
import statistics
from collections import defaultdict

import pytest

from gaugewell.cli import main
from gaugewell.operators import lateness, windows
from gaugewell.plans import gold_upkeep
from gaugewell.schemas import DAY_COLUMN, READING, WINDOW_KEY, WINDOW_METRICS
from gaugewell.sources.versioned import VersionedTable
from gaugewell.streaming.medallion import gold_job
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import INF, NAN, at, reading, table


@pytest.fixture(scope="module")
def runs():
    """Generate three scheduled runs with duplicates, null/NaN/inf and readings up to 45 minutes late."""
    rng = random.Random(3)

    def make_random_reading(ingest_minute):
        return reading(
            rng.choice(["pump", "Pump", ""]),
            ingest_minute - rng.randrange(90) / 2,
            temperature=rng.uniform(-50, 200),
            vibration=rng.choice([1.0, 2.5] * 9 + [NAN, INF]),
            risk_score=rng.choice([None, 0.2, 0.9]),
            ingest_ts=at(ingest_minute + rng.random()),
        )

    batches = [
        [make_random_reading(ingest_minute) for _ in range(40)]
        for ingest_minute in (10, 20, 50)
    ]
    return [batch + batch[:3] for batch in batches]


@pytest.fixture
def history(spark, runs):
    return table(spark, READING, (row for run in runs for row in run))


def test_sliding_metrics_match_python_reference(history, runs):
    rows_by_window = defaultdict(list)
    for row in (row for run in runs for row in run):
        for start in range(-60, 60):
            if at(start) <= row["event_time_ts"] < at(start + 5):
                rows_by_window[row["device_id"], start].append(row)

    def aggregate_window(device, start, rows):
        temperatures = [row["temperature"] for row in rows]
        temp_std = statistics.stdev(temperatures) if len(rows) > 1 else None
        vib_avg = sum(row["vibration"] for row in rows) / len(rows)
        risk_max = max(
            (row["risk_score"] for row in rows if row["risk_score"]), default=None
        )
        metrics = (statistics.fmean(temperatures), temp_std, vib_avg, 100.0, risk_max)
        return (device, *metrics, at(start), at(start + 5), len(rows))

    expected = [aggregate_window(*key, rows) for key, rows in rows_by_window.items()]
    assert_rows_equal(windows.compute_sliding_metrics(history), expected)


def test_batch_replay_matches_incremental_stream(spark, warehouse, history, runs):
    for run in runs:
        warehouse.silver.append(table(spark, READING, run))
        report = warehouse.drain(gold_job(warehouse.silver, warehouse.gold))
        assert report.input_rows == len(run)
    assert report.dropped_late > 0
    assert_rows_equal(
        warehouse.gold.read().drop(DAY_COLUMN),
        lateness.compute_scheduled_metrics(history),
    )


def test_stream_drops_pre_epoch_windows_as_late(spark, warehouse):
    pre_epoch_reading = reading("reset", event_time_ts=at(0).replace(year=1969))
    warehouse.silver.append(table(spark, READING, [pre_epoch_reading, reading()]))
    assert warehouse.drain(gold_job(warehouse.silver, warehouse.gold)).dropped_late == 5


def test_rollups_average_only_finite_values(spark):
    rows = [
        reading(minute=0, vibration=NAN, risk_score=None),
        reading(minute=60, risk_score=0.8),
    ]
    rollups = windows.compute_rollups(table(spark, READING, rows))
    assert_rows_equal(
        rollups.select("grain", "readings", "risky_readings", "vib_avg", "risk_max"),
        [("hour", 1, 0, None, None), ("hour", 1, 1, 1.0, 0.8), ("day", 2, 1, 1.0, 0.8)],
    )


def test_repair_matches_backfill_for_closed_windows(spark, tmp_path, history, runs):
    gold = VersionedTable(
        spark, str(tmp_path), WINDOW_METRICS, WINDOW_KEY, "window_end"
    )
    gold_upkeep.backfill(history, gold)
    backfilled = gold.read()
    gold_upkeep.replay(history, gold)
    corrections = gold_upkeep.repair(history, gold)

    assert set(to_sorted_tuples(corrections, "action")) == {("insert",), ("update",)}
    watermark = max(row["event_time_ts"] for row in runs[-1]) - windows.ALLOWED_LATENESS
    assert_rows_equal(
        gold.read(), backfilled.filter(backfilled.window_end <= watermark)
    )


def test_repair_command_recovers_only_readings_dropped_since_given_time(
    spark, warehouse
):
    late_rows = [
        reading("earlier", 0, ingest_ts=at(40)),
        reading(temperature=60.0, ingest_ts=at(50)),
    ]
    for run in [
        [reading(), reading("fan", 1, ingest_ts=at(0)), reading("mill", 30)],
        late_rows,
    ]:
        warehouse.silver.append(table(spark, READING, run))
        warehouse.drain(gold_job(warehouse.silver, warehouse.gold))
    main(["repair", "--root", warehouse.root, "--since", at(45).isoformat()])
    window_counts = warehouse.read_gold().groupBy("device_id", "temp_avg_5m").count()
    assert_rows_equal(window_counts, [("pump", 50.0, 5), ("fan", 40.0, 5)])


def test_late_reading_is_dropped_from_windows_ending_at_or_before_watermark(spark):
    # The first run's max event time is minute 30, so the second run's watermark is minute 20.
    second_run = [
        reading(str(minute), minute, ingest_ts=at(40)) for minute in (15, 16, 19.9, 20)
    ]
    readings = table(spark, READING, [reading("first", 30), *second_run])
    assert_rows_equal(
        lateness.count_late_readings(readings).drop("readings"),
        [
            ("first", 0, 0, 0),
            ("15", 0, 1, 5),
            ("16", 1, 0, 4),
            ("19.9", 1, 0, 1),
            ("20", 0, 0, 0),
        ],
    )
    assert_rows_equal(
        lateness.sweep_allowed_lateness(readings, minutes=[0, 10, 15]),
        [(0, 5, 0, 4, 20), (10, 5, 2, 1, 10), (15, 5, 0, 0, 0)],
    )
