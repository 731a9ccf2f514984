"""Tests comparing sketch-based and sampled estimates with exact results."""

import math

import pandas as pd
import pytest

from gaugewell.operators import fleet, root_cause
from gaugewell.queries.common_sql import CLEAN_READINGS, NOW
from gaugewell.queries.dashboard import scatter_sample
from gaugewell.queries.devices import active_devices_hourly, sensor_quantiles
from gaugewell.queries.quality import ingest_lag_quantiles
from gaugewell.schemas import READING, SCORED_WINDOW, SENSORS
from tests.comparing import assert_rows_equal, to_pandas, run_sql, to_sorted_tuples
from tests.rows import MINUTES_PER_DAY, INF, NAN, at, reading, table, window


@pytest.fixture(scope="module")
def readings(data_dir):
    return to_pandas(run_sql(data_dir, f"FROM {CLEAN_READINGS}"))


def assert_quantile(values, estimate, quantile, error):
    """Assert that `estimate` is one of `values` and within the allowed rank error of `quantile`."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_sensor_quantiles(spark, data_dir, readings):
    unpivoted = readings.melt("device_id", SENSORS, "sensor").loc[
        lambda df: df.value.abs() < INF
    ]
    values_by_group = dict(iter(unpivoted.groupby(["device_id", "sensor"]).value))
    for row in to_pandas(sensor_quantiles(spark, data_dir)).itertuples():
        values = values_by_group.pop((row.device_id, row.sensor))
        assert (row.readings, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_quantile(values, estimate, quantile, error=0.01)
    assert not values_by_group


def test_ingest_lag_quantiles(spark, data_dir):
    lag_sql = """
        SELECT ingest_ts::DATE AS day, (epoch_us(ingest_ts) - epoch_us(event_time_ts)) / 1e6 AS lag
        FROM sensor_events WHERE event_time_ts IS NOT NULL
    """
    lags_by_day = dict(iter(to_pandas(run_sql(data_dir, lag_sql)).groupby("day").lag))
    for row in to_pandas(ingest_lag_quantiles(spark, data_dir)).itertuples():
        lags = lags_by_day.pop(row.ingest_date)
        assert (row.readings, row.max_lag) == (len(lags), lags.max())
        assert row.over_10_minutes == (lags > 600).sum()
        for estimate, quantile in [(row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)]:
            assert_quantile(lags, estimate, quantile, error=0.001)
    assert not lags_by_day


def test_active_devices(spark, data_dir, readings):
    hours = readings.event_time_ts.dt.floor("h")
    estimates = to_pandas(active_devices_hourly(spark, data_dir))
    assert len(estimates) == hours.nunique()
    for row in estimates.itertuples():
        assert row.readings == (hours == row.hour_ts).sum()
        for estimate, lookback_hours in [(row.devices, 0), (row.devices_24h, 23)]:
            in_window = hours.between(
                row.hour_ts - pd.Timedelta(hours=lookback_hours), row.hour_ts
            )
            assert estimate == pytest.approx(
                readings.device_id[in_window].nunique(), rel=0.05, abs=2
            )


def test_blank_ids_count_as_devices_and_quantiles_skip_non_finite_values(spark):
    rows = [
        reading("", 0, vibration=NAN),
        reading(" ", MINUTES_PER_DAY - 1, pressure=INF),
        reading(" ", MINUTES_PER_DAY),
    ]
    readings_df = table(spark, READING, rows)
    assert_rows_equal(
        fleet.estimate_active_devices(readings_df),
        [
            (at(0), 1, 1, 1),
            (at(MINUTES_PER_DAY - 60), 1, 1, 2),
            (at(MINUTES_PER_DAY), 1, 1, 1),
        ],
    )
    quantiles_df = fleet.compute_sensor_quantiles(readings_df).where(
        "sensor <> 'temperature'"
    )
    assert_rows_equal(
        quantiles_df.select("device_id", "sensor", "readings"),
        [("", "pressure", 1), (" ", "pressure", 1), (" ", "vibration", 2)],
    )


def test_sample_is_representative_per_day_and_anomaly_flag(spark, data_dir):
    def group_by_stratum(df):
        return dict(
            iter(df.groupby([df.ts.dt.tz_convert("UTC").dt.date, "is_anomaly"]))
        )

    week_sql = f"SELECT *, window_end AS ts FROM device_anomalies WHERE ts >= {NOW} - INTERVAL 7 DAYS"
    population = group_by_stratum(to_pandas(run_sql(data_dir, week_sql)))
    sample = to_pandas(scatter_sample(spark, data_dir))
    assert not sample.duplicated(["device_id", "ts"]).any()
    for stratum, stratum_sample in group_by_stratum(sample).items():
        scores = population.pop(stratum).anomaly_score
        assert len(stratum_sample) == min(len(scores), 200)
        assert stratum_sample.weight.sum() == pytest.approx(len(scores))
        error = abs(stratum_sample.anomaly_score.mean() - scores.mean())
        assert error <= 5 * scores.std(ddof=0) / math.sqrt(len(stratum_sample)) + 1e-12
    assert not population


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = [window(f"pump-{i}") for i in range(2000)]
    samples = [
        to_sorted_tuples(root_cause.stratified_sample(scores_df, at(0), per_stratum=10))
        for scores_df in (
            table(spark, SCORED_WINDOW, rows),
            table(spark, SCORED_WINDOW, rows[::-1]),
        )
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 10
