"""DuckDB SQL equivalents of the `quality` queries."""

from gaugewell.queries.common_sql import (
    FORWARDED_RECORDS,
    IS_CLEAN,
    RULE_MATCHES,
    TYPED_RECORDS,
    validate_records,
    json_fields,
    with_json,
)

UNROUTED_TOPICS = f"""
SELECT topic, count() AS messages, count(DISTINCT client_id) AS clients,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM mqtt_messages ANTI JOIN {RULE_MATCHES} USING (message_id) GROUP BY ALL
"""

SENDER_QUALITY = f"""
SELECT msg_key, count() AS messages, count(reason) AS rejected, rejected / messages AS reject_rate,
       count() FILTER (reason IS NULL AND 'temperature' NOT IN names) AS no_temperature,
       count() FILTER (reason IS NULL AND 'vibration' NOT IN names) AS no_vibration,
       count() FILTER (reason IS NULL AND 'pressure' NOT IN names) AS no_pressure
FROM {validate_records("raw_topic")} GROUP BY msg_key
"""

HOT_KEYS = """
SELECT msg_key, count() AS messages, (SELECT count(msg_key) FROM raw_topic) AS total_messages
FROM raw_topic WHERE msg_key IS NOT NULL
GROUP BY msg_key HAVING count() * 1000 >= (SELECT count(msg_key) FROM raw_topic)
"""

PARTITION_LOAD = """
SELECT partition_no, count() AS records,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys,
       first(msg_key ORDER BY of_key DESC, msg_key DESC) AS top_key,
       nullif(max(of_key), 0) / count() AS top_key_share
FROM (SELECT *, count(msg_key) OVER (PARTITION BY partition_no, msg_key) AS of_key FROM raw_topic)
GROUP BY ALL
"""

FIELD_PROFILE = f"""
SELECT *, (field_name IN ('device_id', 'ts') AND json_type = 'string')
    OR (field_name IN ('temperature', 'vibration', 'pressure') AND json_type = 'number') AS expected
FROM (
    SELECT key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(type) END AS json_type,
           count() AS records, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
    FROM {json_fields(with_json("raw_topic"))} GROUP BY ALL
)
"""

HOURLY_FUNNEL = f"""
SELECT date_trunc('hour', received_at) AS hour_ts, count() AS received,
       count(msg_offset) AS forwarded,
       count(msg_offset) FILTER (reason IS NULL) AS accepted,
       count(event_time_ts) FILTER (reason IS NULL) AS timed,
       count() FILTER (reason IS NULL AND {IS_CLEAN}) AS clean, clean / received AS yield_rate
FROM mqtt_messages LEFT JOIN {validate_records(FORWARDED_RECORDS)} ON message_id = msg_offset
GROUP BY hour_ts
"""

CLOCK_SKEW = f"""
WITH timed AS (
    SELECT device_id, broker_ts, date_trunc('hour', broker_ts) AS hour_ts,
           (epoch_us(event_time_ts) - epoch_us(broker_ts)) / 1e6 AS ahead,
           if(ahead > 60, 'ahead', if(ahead < -30 * 86400, 'reset', 'behind')) AS fault
    FROM {TYPED_RECORDS} WHERE device_id IS NOT NULL AND event_time_ts IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY device_id, hour_ts, fault ORDER BY floor(ahead / 60) DESC) = 1 AS quickest
    FROM timed
)
SELECT device_id, hour_ts, fault, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       count() AS readings, max(ahead) AS offset_seconds
FROM ranked GROUP BY ALL
HAVING fault <> 'behind' OR max(ahead) < -60 AND count() FILTER (quickest) >= 3
   AND epoch(max(broker_ts) FILTER (quickest) - min(broker_ts) FILTER (quickest))
       > 2 * (max(ahead) - min(ahead) FILTER (quickest))
"""

RISK_AUDIT = """
SELECT ingest_ts::DATE AS ingest_date, ingest_source, count() AS readings,
       count() - count(risk_score) AS missing, count() FILTER (error > 1e-9) AS wrong,
       count() FILTER (error > 1e-9 AND (risk_score > 0.7) <> (formula > 0.7)) AS label_flips,
       max(error) FILTER (error > 1e-9) AS max_error
FROM (
    SELECT *, least(1, greatest(temperature - 80, 0) / 40 + vibration / 10) AS formula,
           abs(risk_score - formula) AS error
    FROM sensor_events WHERE isfinite(temperature) AND isfinite(vibration)
) GROUP BY ALL
"""
