"""DuckDB SQL equivalents of the `ingest` queries."""

from gaugewell.queries.common_sql import (
    CLEAN_READINGS,
    IS_CLEAN,
    RULE_MATCHES,
    TYPED_RECORDS,
    validate_records,
)

FORWARDED_MESSAGES = """
SELECT message_id, encode(topic) AS msg_key, payload AS msg_value, received_at
FROM mqtt_messages WHERE split_part(topic, '/', 1) = 'sensors'
"""

ROUTED_MESSAGES = f"""
SELECT message_id, target_topic, topic, min(rule_id) AS rule_id, count() AS matching_rules
FROM {RULE_MATCHES} GROUP BY ALL
"""

ENRICHED_EVENTS = f"""
SELECT partition_no, msg_offset, device_id, event_time, temperature, vibration, pressure,
       risk_score, 'eks-iot-processor' AS ingest_source
FROM {validate_records("raw_topic")} WHERE reason IS NULL
"""

REJECTED_RECORDS = f"""
SELECT partition_no, msg_offset, broker_ts, msg_value, reason
FROM {validate_records("raw_topic")} WHERE reason IS NOT NULL
"""

_CORRECTIONS_AS_RECORDS = """(
    SELECT 0 AS partition_no, correction_id AS msg_offset, submitted_at AS broker_ts, msg_value
    FROM payload_corrections
)"""

QUARANTINED_RECORD_OUTCOMES = f"""
WITH judged AS {validate_records(_CORRECTIONS_AS_RECORDS)}, numbered AS (
    SELECT sent.partition_no, sent.msg_offset, correction_id, reason, row_number() OVER (
        PARTITION BY sent.partition_no, sent.msg_offset ORDER BY submitted_at, correction_id
    ) AS turn
    FROM payload_corrections sent JOIN judged ON judged.msg_offset = correction_id
), tried AS (
    FROM numbered QUALIFY turn = coalesce(
        min(turn) FILTER (reason IS NULL) OVER (PARTITION BY partition_no, msg_offset),
        max(turn) OVER (PARTITION BY partition_no, msg_offset))
), events AS (
    SELECT msg_offset AS correction_id, device_id, event_time, temperature, vibration, pressure,
           risk_score, 'eks-iot-processor' AS ingest_source
    FROM judged WHERE reason IS NULL
)
SELECT partition_no, msg_offset,
       if(turn IS NULL, 'uncorrected', if(tried.reason IS NULL, 'replayed', 'still_rejected'))
           AS status,
       coalesce(turn, 0) AS attempts, correction_id,
       if(turn IS NULL, rejected.reason, tried.reason) AS reason, events.* EXCLUDE (correction_id)
FROM ({REJECTED_RECORDS}) rejected
LEFT JOIN tried USING (partition_no, msg_offset) LEFT JOIN events USING (correction_id)
"""

BRONZE_ROWS = f"SELECT * EXCLUDE (broker_ts) FROM {TYPED_RECORDS}"

SILVER_ROWS = f"SELECT * FROM {CLEAN_READINGS}"

DROPPED_READINGS = f"""
SELECT *, concat_ws(',',
    if(event_time_ts IS NULL, 'time', NULL),
    if(temperature BETWEEN -50 AND 200, NULL, 'temperature'),
    if(vibration >= 0, NULL, 'vibration'),
    if(pressure >= 0, NULL, 'pressure'),
    if(device_id IS NULL, 'device', NULL)) AS failed_checks
FROM sensor_events WHERE {IS_CLEAN} IS NOT TRUE
"""

DISTINCT_READINGS = f"""
SELECT DISTINCT device_id, event_time_ts, temperature, vibration, pressure, risk_score
FROM {CLEAN_READINGS}
"""
