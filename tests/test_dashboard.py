"""Tests for report edge cases: lookback windows, ties, ordering and non-finite values."""

from datetime import timedelta

from gaugewell.operators import dashboard, root_cause
from gaugewell.schemas import METRICS, SCORED_WINDOW
from tests.comparing import assert_rows_equal, to_pandas
from tests.rows import MINUTES_PER_DAY, INF, at, table, window


def anomalous_window(device, minute=0, **overrides):
    return window(device, minute, is_anomaly=1, **overrides)


def test_lookback_has_inclusive_start_and_no_upper_bound(spark):
    rows = [
        anomalous_window("future", MINUTES_PER_DAY),
        anomalous_window("first", -65),
        window("same", -60),
        window("old", -66),
    ]
    report = dashboard.hourly_anomaly_rate(timedelta(hours=1))
    hourly_rates = to_pandas(report.of(table(spark, SCORED_WINDOW, rows), now=at(0)))
    assert list(hourly_rates.itertuples(index=False)) == [
        (at(-60), 2, 1, 0.5),
        (at(MINUTES_PER_DAY), 1, 1, 1.0),
    ]


def test_top_n_reports_are_sorted_and_break_ties_by_device_id(spark):
    rows = [
        window("never flagged", 9, anomaly_score=1.0),
        *(anomalous_window(device, anomaly_score=0.8) for device in ("b", "a", "B")),
        anomalous_window("z", 1, anomaly_score=0.9),
    ]
    scores_df = table(spark, SCORED_WINDOW, rows)
    for report in (
        dashboard.top_risky_devices(limit=3),
        dashboard.latest_anomalies(limit=3),
    ):
        assert list(to_pandas(report.of(scores_df, now=at(0))).device_id) == [
            "z",
            "B",
            "a",
        ]


def test_heatmap_floors_negative_temperatures_and_puts_max_score_in_top_bin(spark):
    rows = [window(temp_avg_5m=-3.0, anomaly_score=score) for score in (0.95, 1.0)]
    heatmap_df = root_cause.temperature_heatmap(
        table(spark, SCORED_WINDOW, rows), now=at(0)
    )
    assert_rows_equal(heatmap_df, [(-10, 9, 2, 0, 1)])


def test_correlations_skip_infinite_values_and_are_null_for_constant_metrics(spark):
    pairs = [(1.0, 0.6), (2.0, 0.4), (3.0, 0.2), (INF, 0.9)]
    rows = [
        window(vib_avg_5m=vibration, anomaly_score=score) for vibration, score in pairs
    ]
    correlations_df = root_cause.score_correlations(
        table(spark, SCORED_WINDOW, rows), now=at(0)
    )
    constant_metric_rows = [
        (metric, 4, None) for metric in METRICS if metric != "vib_avg_5m"
    ]
    assert_rows_equal(
        correlations_df.drop("window_date"),
        [("vib_avg_5m", 3, -1.0), *constant_metric_rows],
    )
