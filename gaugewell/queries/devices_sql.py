"""DuckDB reference queries for `devices`."""

from gaugewell.queries.common_sql import CLEAN_READINGS, NOW

ROLLUPS = f"""
SELECT device_id, grain, date_trunc(grain, event_time_ts) AS period_start, count() AS readings,
       count() FILTER (risk_score > 0.7) AS risky_readings,
       min(temperature) AS temp_min, mean(temperature) AS temp_avg, max(temperature) AS temp_max,
       mean(vibration) FILTER (isfinite(vibration)) AS vib_avg,
       mean(pressure) FILTER (isfinite(pressure)) AS pressure_avg, max(risk_score) AS risk_max
FROM {CLEAN_READINGS}, (VALUES ('hour'), ('day')) grains(grain) GROUP BY ALL
"""

LATEST_READINGS = f"""
SELECT device_id, event_time_ts, ingest_ts, temperature, vibration, pressure, risk_score,
       count() OVER (PARTITION BY device_id) AS readings
FROM {CLEAN_READINGS}
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY event_time_ts DESC, ingest_ts DESC, temperature DESC,
                                    vibration DESC, pressure DESC, risk_score DESC NULLS LAST
) = 1
"""

RISK_ALERTS = f"""
WITH instants AS (
    SELECT device_id, event_time_ts AS time, max(risk_score) AS risk
    FROM {CLEAN_READINGS} WHERE risk_score IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, lead(time) OVER in_order AS next_time,
           count() FILTER (risk <= 0.7) OVER in_order AS calm_so_far
    FROM instants WINDOW in_order AS (PARTITION BY device_id ORDER BY time)
)
SELECT device_id, min(time) AS raised_at, last(next_time ORDER BY time) AS cleared_at,
       count() AS instants, max(risk) AS peak_risk
FROM numbered WHERE risk > 0.7 GROUP BY device_id, calm_so_far
"""

OUTAGES = f"""
WITH gaps AS (
    SELECT *, lead(last_seen) OVER (PARTITION BY device_id ORDER BY last_seen) AS back_at
    FROM (SELECT DISTINCT device_id, event_time_ts AS last_seen FROM {CLEAN_READINGS})
    WHERE last_seen <= {NOW}
)
SELECT *, (epoch_us(coalesce(back_at, {NOW})) - epoch_us(last_seen)) / 1e6 AS silent_seconds
FROM gaps WHERE silent_seconds > 600
"""

STUCK_RUNS = f"""
WITH instants AS (
    SELECT device_id, event_time_ts AS time, min([temperature, vibration, pressure]) AS sensors,
           count(DISTINCT [temperature, vibration, pressure]) = 1
               AND bool_and(isfinite(vibration) AND isfinite(pressure)) AS steady
    FROM {CLEAN_READINGS} GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY time)
            - row_number() OVER (PARTITION BY device_id, sensors, steady ORDER BY time) AS run
    FROM instants
)
SELECT device_id, min(time) AS run_start, max(time) AS run_end, count() AS instants,
       sensors[1] AS temperature, sensors[2] AS vibration, sensors[3] AS pressure
FROM numbered WHERE steady GROUP BY device_id, sensors, run HAVING count() >= 10
"""

EPISODES = """
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY device_id ORDER BY window_start) AS end_before
    FROM device_anomalies WHERE is_anomaly = 1
), numbered AS (
    SELECT *, count() FILTER (window_start > end_before)
              OVER (PARTITION BY device_id ORDER BY window_start) AS episode
    FROM marked
)
SELECT device_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count() AS windows, max(anomaly_score) AS peak_score, max(risk_max_5m) AS peak_risk,
       date_diff('minute', first(end_before ORDER BY window_start), episode_start)
           AS minutes_since_previous
FROM numbered GROUP BY device_id, episode
"""

LINKED_GROUPS = """
WITH RECURSIVE anomalous AS (
    SELECT device_id, window_start FROM device_anomalies WHERE is_anomaly = 1
), onsets AS (
    FROM anomalous own WHERE NOT EXISTS (
        FROM anomalous other WHERE other.device_id = own.device_id
        AND date_diff('minute', other.window_start, own.window_start) BETWEEN 1 AND 5
    )
), pairs AS (
    SELECT own.device_id, other.device_id AS partner
    FROM onsets own JOIN onsets other USING (window_start)
    WHERE own.device_id <> other.device_id GROUP BY ALL HAVING count() >= 2
), reach AS (
    FROM pairs
    UNION
    SELECT reach.device_id, pairs.partner FROM reach JOIN pairs ON reach.partner = pairs.device_id
)
SELECT device_id, min(partner) AS group_id, count() AS group_size, links
FROM reach JOIN (SELECT device_id, count() AS links FROM pairs GROUP BY ALL) USING (device_id)
GROUP BY ALL
"""

VIBRATION_TRENDS = f"""
WITH levels AS (
    SELECT device_id, event_time_ts::DATE AS day, quantile_disc(vibration, 0.5) AS level
    FROM {CLEAN_READINGS}
    WHERE isfinite(vibration) AND event_time_ts >= {NOW} - INTERVAL 168 HOURS
      AND event_time_ts < {NOW}
    GROUP BY ALL
), slopes AS (
    SELECT device_id, quantile_disc((b.level - a.level) / (b.day - a.day), 0.5) AS slope
    FROM levels a JOIN levels b USING (device_id) WHERE a.day < b.day GROUP BY ALL
)
SELECT device_id, count() AS days, max(day) AS last_date, arg_max(level, day) AS last_level, slope,
       CASE WHEN last_level >= 7 THEN 0 WHEN slope > 0 THEN (7 - last_level) / slope END
           AS days_to_limit
FROM levels JOIN slopes USING (device_id) GROUP BY device_id, slope HAVING count() >= 3
"""
