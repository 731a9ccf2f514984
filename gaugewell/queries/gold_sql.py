"""DuckDB SQL equivalents of the `gold` queries."""

from gaugewell.queries.common_sql import (
    CLEAN_READINGS,
    IS_CLEAN,
    METRIC_AGGREGATES,
    validate_records,
    closed_windows,
    closed_windows_across_runs,
    assign_windows,
    with_watermark,
)

_RUN_BUCKET = "time_bucket(INTERVAL 10 MINUTES, ingest_ts)"
_SCHEDULED_READINGS = with_watermark(CLEAN_READINGS, _RUN_BUCKET)

CLOSED_WINDOWS = f"SELECT * FROM {closed_windows(CLEAN_READINGS)}"

_CLEAN_PAYLOADS = (
    f"(FROM {validate_records('raw_topic')} WHERE reason IS NULL AND {IS_CLEAN})"
)
CLOSED_WINDOWS_OF_PAYLOADS = f"SELECT * FROM {closed_windows(_CLEAN_PAYLOADS)}"

TUMBLING_WINDOWS = f"""
SELECT device_id, {METRIC_AGGREGATES},
       time_bucket(INTERVAL 5 MINUTES, event_time_ts) AS window_start,
       window_start + INTERVAL 5 MINUTES AS window_end, count() AS readings
FROM {CLEAN_READINGS} GROUP BY device_id, window_start
"""

ALL_WINDOWS = f"""
SELECT device_id, {METRIC_AGGREGATES}, window_start, window_end, count() AS readings
FROM {assign_windows(CLEAN_READINGS)} GROUP BY ALL
"""

SCHEDULED_WINDOWS = (
    f"SELECT * FROM {closed_windows_across_runs(CLEAN_READINGS, _RUN_BUCKET)}"
)

LATE_CORRECTIONS = f"""
SELECT device_id, {METRIC_AGGREGATES}, window_start, window_end, count() AS readings,
       count() FILTER (window_end <= cutoff) AS late_readings,
       if(late_readings = readings, 'insert', 'update') AS action
FROM {assign_windows(_SCHEDULED_READINGS)}
GROUP BY device_id, window_start, window_end HAVING late_readings > 0
"""

_MISSED_WINDOWS = """len(list_filter(
    [1, 2, 3, 4, 5], lambda n: date_trunc('minute', event_time_ts) + to_minutes(n) <= cutoff
)) AS missed"""
_LATE_READING_AGGREGATES = """
    count() AS readings, count() FILTER (missed BETWEEN 1 AND 4) AS partly_lost,
    count() FILTER (missed = 5) AS wholly_lost, sum(missed)::BIGINT AS missed_windows
"""

LATE_READING_COUNTS = f"""
SELECT device_id, {_LATE_READING_AGGREGATES}
FROM (SELECT device_id, {_MISSED_WINDOWS} FROM {_SCHEDULED_READINGS}) GROUP BY ALL
"""

ALLOWED_LATENESS_SWEEP = f"""
WITH tried AS (
    SELECT allowed_minutes, event_time_ts, cutoff + to_minutes(10 - allowed_minutes) AS cutoff
    FROM {_SCHEDULED_READINGS}, unnest([0, 5, 10, 20, 30, 60, 360, 1440]) sweep(allowed_minutes)
)
SELECT allowed_minutes, {_LATE_READING_AGGREGATES} FROM (SELECT allowed_minutes, {_MISSED_WINDOWS} FROM tried) GROUP BY ALL
"""
