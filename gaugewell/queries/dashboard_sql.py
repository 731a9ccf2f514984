"""DuckDB reference queries for `dashboard`."""

from gaugewell.queries.common_sql import (
    MERGED_SCORES,
    METRICS,
    NOW,
    WINDOW_KEY,
    hourly_rates,
)


def _filter_last_hours(scores: str, hours: int, now: str = NOW) -> str:
    return f"(FROM {scores} WHERE window_end >= {now} - INTERVAL {hours} HOURS)"


def _top_risky_devices(scores: str, now: str = NOW) -> str:
    return f"""(
        FROM (
            SELECT device_id, window_count: count(), anomaly_windows: sum(is_anomaly)::BIGINT,
                   avg_anomaly_score: mean(anomaly_score), max_anomaly_score: max(anomaly_score),
                   avg_temp: mean(temp_avg_5m), avg_vibration: mean(vib_avg_5m),
                   max_risk_score: max(risk_max_5m)
            FROM {_filter_last_hours(scores, 24, now)} GROUP BY ALL
        ) WHERE anomaly_windows > 0
        QUALIFY row_number() OVER (ORDER BY avg_anomaly_score DESC, device_id) <= 50
    )"""


def _latest_anomalies(scores: str, now: str = NOW) -> str:
    return f"""(
        SELECT {WINDOW_KEY}, {METRICS}, anomaly_score, is_anomaly, scored_at
        FROM {_filter_last_hours(scores, 24, now)} WHERE is_anomaly = 1
        QUALIFY row_number() OVER (ORDER BY window_end DESC, device_id) <= 500
    )"""


def _sensors_vs_score(scores: str, now: str = NOW) -> str:
    return f"""(
        SELECT device_id, ts: window_end, COLUMNS('_(avg|max)_5m$'), anomaly_score, is_anomaly
        FROM {_filter_last_hours(scores, 168, now)}
    )"""


def _merged_before(cutoff: str) -> str:
    return f"""(
        FROM (SELECT *, 0 AS stage FROM device_anomalies
              UNION ALL SELECT *, 1 FROM score_updates WHERE scored_at < {cutoff})
        QUALIFY row_number() OVER (
            PARTITION BY {WINDOW_KEY} ORDER BY stage DESC, scored_at DESC) = 1
    )"""


HOURLY_RATES = f"SELECT * FROM {hourly_rates('device_anomalies')}"
TOP_RISKY_DEVICES = f"SELECT * FROM {_top_risky_devices('device_anomalies')}"
LATEST_ANOMALIES = f"SELECT * FROM {_latest_anomalies('device_anomalies')}"
SENSORS_VS_SCORE = f"SELECT * FROM {_sensors_vs_score('device_anomalies')}"

VIEW_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, '{stage}' AS stage, count() AS row_count,
               coalesce(sum({anomaly_col}), 0)::BIGINT AS anomaly_windows
        FROM {build_query(scores)}"""
    for name, build_query, anomaly_col in (
        ("anomaly_rate_hourly", hourly_rates, "anomaly_count"),
        ("top_risky_devices_24h", _top_risky_devices, "anomaly_windows"),
        ("recent_anomalies_24h", _latest_anomalies, "is_anomaly"),
        ("temp_vs_anomaly", _sensors_vs_score, "is_anomaly"),
    )
    for stage, scores in (("before", "device_anomalies"), ("after", MERGED_SCORES))
)

_REFRESH_TIMES = [f"({NOW} - INTERVAL {minutes} MINUTES)" for minutes in (45, 25, 5)]

ROWS_AT_EACH_REFRESH = " UNION ALL ".join(
    f"""SELECT {now} AS refreshed_at, '{name}' AS view_name, device_id::VARCHAR AS device_id,
               ts::TIMESTAMPTZ AS ts, score, anomalies::BIGINT AS anomalies
        FROM (SELECT {columns} FROM {build_query(_merged_before(cutoff), now)})
             AS shown(device_id, ts, score, anomalies)"""
    for name, build_query, columns in (
        (
            "anomaly_rate_hourly",
            hourly_rates,
            "NULL, hour_ts, anomaly_rate, anomaly_count",
        ),
        (
            "top_risky_devices_24h",
            _top_risky_devices,
            "device_id, NULL, avg_anomaly_score, anomaly_windows",
        ),
        (
            "recent_anomalies_24h",
            _latest_anomalies,
            "device_id, window_end, anomaly_score, is_anomaly",
        ),
        (
            "temp_vs_anomaly",
            _sensors_vs_score,
            "device_id, ts, anomaly_score, is_anomaly",
        ),
    )
    for now, cutoff in zip(_REFRESH_TIMES, [*_REFRESH_TIMES[:-1], "'infinity'"])
)

HEATMAP = f"""
SELECT (floor(temp_avg_5m / 10) * 10)::INT AS temp_from,
       least(floor(anomaly_score * 10), 9)::INT AS score_bin, count() AS windows,
       sum(is_anomaly)::BIGINT AS anomaly_windows, count(DISTINCT device_id) AS devices
FROM {_filter_last_hours("device_anomalies", 168)} GROUP BY ALL
"""

CORRELATIONS = f"""
SELECT window_end::DATE AS window_date, metric, count() FILTER (isfinite(value)) AS windows,
       nullif(corr(value, anomaly_score) FILTER (isfinite(value)), 'nan'::DOUBLE) AS correlation
FROM {_filter_last_hours("device_anomalies", 168)} UNPIVOT INCLUDE NULLS (value FOR metric IN ({METRICS}))
GROUP BY ALL
"""
