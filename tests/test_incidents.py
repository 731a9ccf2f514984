"""Tests for incident detection, checked against a sequential scan of each device's history."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from gaugewell.operators import incidents
from gaugewell.schemas import READING, SCORED_WINDOW
from tests.comparing import assert_rows_equal
from tests.rows import MINUTES_PER_DAY, INF, NAN, at, reading, table, window

DEVICES = ("pump", "pump ", "")
STEP_WEIGHTS = {0: 8, 1 / 64: 80, 0.25: 20, 1: 8, 10: 4, 10.25: 4, MINUTES_PER_DAY: 1}


@pytest.fixture(scope="module")
def rows():
    """Generate runs of constant values, with gaps from a second to a day and conflicting duplicates."""
    rng, readings = random.Random(5), []
    for device in DEVICES:
        minute, values = 0, {}
        for _ in range(500):
            minute += rng.choices(list(STEP_WEIGHTS), STEP_WEIGHTS.values())[0]
            if rng.random() < 0.2:
                values = {
                    "vibration": rng.choice([1.0, 1.0, 2.0, 3.0, NAN, INF]),
                    "risk_score": rng.choice([None, 0.2, 0.7, 0.8, 0.9]),
                }
            readings.append(reading(device, minute, **values))
    rng.shuffle(readings)
    return readings


def instants(rows, device, column):
    """Return a device's non-null values of `column`, grouped and sorted by event time."""
    values_by_time = defaultdict(list)
    for row in rows:
        if row["device_id"] == device and row[column] is not None:
            values_by_time[row["event_time_ts"]].append(row[column])
    return sorted(values_by_time.items())


def test_outages_match_python_reference(spark, rows):
    now, expected = at(3 * MINUTES_PER_DAY), []
    for device in DEVICES:
        times = [time for time, _ in instants(rows, device, "vibration") if time <= now]
        for last_seen, next_seen in pairwise([*times, None]):
            if (gap := (next_seen or now) - last_seen) > timedelta(minutes=10):
                expected.append((device, last_seen, next_seen, gap.total_seconds()))
    assert_rows_equal(
        incidents.detect_outages(table(spark, READING, rows), now), expected
    )


def test_stuck_runs_match_python_reference(spark, rows):
    def get_unique_finite_value(instant):
        _, values = instant
        return values[0] if len(set(values)) == 1 and math.isfinite(values[0]) else None

    expected = []
    for device in DEVICES:
        for value, run in groupby(
            instants(rows, device, "vibration"), get_unique_finite_value
        ):
            times = [time for time, _ in run]
            if value is not None and len(times) >= 4:
                expected.append(
                    (device, times[0], times[-1], len(times), 40.0, value, 100.0)
                )
    assert len(expected) > 30
    assert_rows_equal(
        incidents.detect_stuck_sensors(table(spark, READING, rows), min_instants=4),
        expected,
    )


@pytest.mark.parametrize("min_instants", [1, 2, 3])
def test_stuck_runs_handle_null_nan_and_conflicting_readings(spark, min_instants):
    values = [
        (50, 1.0),
        (51, 1.0),
        (52, 2.0),
        (53, 1.0),
        (54, None),
        (55, 1.0),
        (55, None),
    ]
    values += [
        (56, 1.0),
        (57, 1.0),
        (57, 2.0),
        (58, NAN),
        (59, 0.0),
        (60, -0.0),
        (MINUTES_PER_DAY, 0.0),
    ]
    devices = ("pump", None)
    rows = [
        reading(device, n, vibration=value) for device in devices for n, value in values
    ]
    rows += [reading("fan", event_time_ts=None), reading("fan", 0)]
    runs = [
        (50, 51, 2, 1),
        (52, 52, 1, 2),
        (53, 53, 1, 1),
        (55, 56, 2, 1),
        (59, MINUTES_PER_DAY, 3, 0),
    ]
    runs = [(device, *run) for device in devices for run in runs] + [
        ("fan", 0, 0, 2, 1)
    ]
    expected = [
        (device, at(start), at(end), count, 40.0, float(value), 100.0)
        for device, start, end, count, value in runs
        if count >= min_instants
    ]
    if min_instants == 1:
        expected += [
            (d, at(n), at(n), 1, 40.0, None, 100.0)
            for d in devices
            for n in (54, 57, 58)
        ]
    assert_rows_equal(
        incidents.detect_stuck_sensors(table(spark, READING, 2 * rows), min_instants),
        expected,
    )


def test_empty_input_returns_no_stuck_runs(spark):
    assert incidents.detect_stuck_sensors(table(spark, READING, [])).isEmpty()


def test_risk_alerts_match_python_reference(spark, rows):
    expected = []
    for device in DEVICES:
        risks = [
            (time, max(values)) for time, values in instants(rows, device, "risk_score")
        ]
        runs = [
            list(run) for _, run in groupby(risks, lambda instant: instant[1] > 0.7)
        ]
        for run, next_run in pairwise([*runs, [(None, None)]]):
            if (peak := max(risk for _, risk in run)) > 0.7:
                expected.append((device, run[0][0], next_run[0][0], len(run), peak))
    runs = incidents.merge_risk_runs(
        incidents.max_risk_per_timestamp(table(spark, READING, rows))
    )
    assert_rows_equal(incidents.runs_to_alerts(runs), expected)


def test_overlapping_or_adjacent_windows_merge_into_one_episode_across_midnight(spark):
    rows = [
        window(minute=-6, is_anomaly=1, anomaly_score=0.6, risk_max_5m=None),
        window(minute=-4, anomaly_score=1.0),
        window(minute=-3, is_anomaly=1, anomaly_score=0.9),
        window(minute=2, is_anomaly=1, anomaly_score=0.7),
        window(minute=8, is_anomaly=1, anomaly_score=0.8, risk_max_5m=None),
    ]
    assert_rows_equal(
        incidents.merge_anomaly_episodes(table(spark, SCORED_WINDOW, rows)),
        [
            ("pump", at(-6), at(7), 3, 0.9, 0.1, None),
            ("pump", at(8), at(13), 1, 0.8, None, 1),
        ],
    )
