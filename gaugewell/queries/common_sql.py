"""Subqueries shared by the DuckDB reference queries.

The queries require the extract's tables to be registered as views and the time zone to be UTC.
They favour simplicity over scalability, so that they provide an independent check on the library.
"""

NOW = "TIMESTAMPTZ '2025-03-12 00:00:00+00'"
WINDOW_KEY = "device_id, window_start, window_end"
FEATURES = "temp_avg_5m, temp_std_5m, vib_avg_5m, pressure_avg_5m"
METRICS = f"{FEATURES}, risk_max_5m"

FORWARDED_RECORDS = """(
    SELECT 0 AS partition_no, message_id AS msg_offset, received_at AS broker_ts,
           payload AS msg_value
    FROM mqtt_messages WHERE split_part(topic, '/', 1) = 'sensors'
)"""

IS_CLEAN = """(device_id IS NOT NULL AND event_time_ts IS NOT NULL
    AND temperature BETWEEN -50 AND 200 AND vibration >= 0 AND pressure >= 0)"""
CLEAN_READINGS = f"(FROM sensor_events WHERE {IS_CLEAN})"

METRIC_AGGREGATES = """
    mean(temperature) AS temp_avg_5m, stddev_samp(temperature) AS temp_std_5m,
    mean(vibration) AS vib_avg_5m, mean(pressure) AS pressure_avg_5m, max(risk_score) AS risk_max_5m
"""

# Compare as strings: DuckDB evaluates isnan using Parquet statistics, which don't record NaN.
IS_SCORABLE = " AND ".join(
    f"{name}::VARCHAR NOT LIKE '%nan'" for name in FEATURES.split(", ")
)

LABELLED_WINDOWS = f"""(
    SELECT {WINDOW_KEY}, {METRICS}, (risk_max_5m > 0.7)::INT AS label FROM device_metrics
    WHERE isfinite(COLUMNS('_5m$'))
)"""
TRAINING_ROWS = (
    f"(FROM {LABELLED_WINDOWS} WHERE window_end >= {NOW} - INTERVAL 168 HOURS)"
)

LATEST_UPDATES = f"""(
    FROM score_updates
    QUALIFY row_number() OVER (PARTITION BY {WINDOW_KEY} ORDER BY scored_at DESC) = 1
)"""
MERGED_SCORES = f"""(
    FROM {LATEST_UPDATES}
    UNION ALL BY NAME FROM device_anomalies ANTI JOIN score_updates USING ({WINDOW_KEY})
)"""


def assign_windows(readings: str) -> str:
    """Build a subquery that expands each reading into five rows, one per sliding window."""
    return f"""(
        SELECT reading.*, date_trunc('minute', event_time_ts) - to_minutes(back) AS window_start,
               window_start + INTERVAL 5 MINUTES AS window_end
        FROM {readings} reading, range(5) steps(back)
    )"""


def closed_windows(readings: str) -> str:
    """Build a subquery for the metrics of windows finalized by one batch of clean `readings`."""
    return f"""(
        WITH arrived AS {readings}
        SELECT device_id, {METRIC_AGGREGATES}, window_start, window_end FROM {assign_windows("arrived")}
        WHERE window_end <= (SELECT max(event_time_ts) FROM arrived) - INTERVAL 10 MINUTES
        GROUP BY ALL
    )"""


def with_watermark(readings: str, run_expr: str) -> str:
    """Add `cutoff` to clean `readings`: the watermark from earlier runs, ordered by `run_expr`."""
    return f"""(
        SELECT *, max(event_time_ts) OVER (
            ORDER BY {run_expr} RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) - INTERVAL 10 MINUTES AS cutoff
        FROM {readings}
    )"""


def closed_windows_across_runs(readings: str, run_expr: str) -> str:
    """Like `closed_windows`, but across multiple runs, where the watermark can drop late data."""
    return f"""(
        WITH arrived AS {with_watermark(readings, run_expr)}
        SELECT device_id, {METRIC_AGGREGATES}, window_start, window_end FROM {assign_windows("arrived")}
        WHERE window_end <= (SELECT max(event_time_ts) FROM arrived) - INTERVAL 10 MINUTES
          AND (cutoff IS NULL OR window_end > cutoff)
        GROUP BY ALL
    )"""


def hourly_rates(scores: str, now: str = NOW) -> str:
    """Build a subquery for the hourly anomaly rate over the last week."""
    return f"""(
        SELECT time_bucket(INTERVAL 1 HOUR, window_end) AS hour_ts, count() AS total_windows,
               sum(is_anomaly)::BIGINT AS anomaly_count, mean(is_anomaly) AS anomaly_rate
        FROM {scores} WHERE window_end >= {now} - INTERVAL 168 HOURS GROUP BY ALL
    )"""


def parse_iso_timestamp(text: str) -> str:
    """Build an expression that parses ISO-8601 `text` to a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMPTZ), NULL)"


def with_json(records: str) -> str:
    """Add `body` to `records`: the decoded value if it is one strict JSON object, else null."""
    return rf"""(
        SELECT *, try(decode(msg_value)) AS text,
               regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
               if(json_valid(text) AND regexp_matches(skeleton, '^\s*\{{')
                  AND NOT regexp_matches(skeleton, ',\s*[\]}}]'), text, NULL) AS body
        FROM {records}
    )"""


def json_fields(parsed_records: str) -> str:
    """Explode each non-null `body` into one row per top-level key, keeping the last duplicate."""
    return f"""(
        SELECT partition_no, msg_offset, broker_ts, field.key, field.type,
               field.value ->> '$' AS content
        FROM {parsed_records}, json_each(body) field
        QUALIFY field.id = max(field.id) OVER (PARTITION BY partition_no, msg_offset, field.key)
    )"""


def validate_records(records: str) -> str:
    """Add the parsed event fields and a rejection `reason` (null if valid) to raw `records`."""
    digits_pattern = r"\d(_?\d)*"
    number_pattern = rf"\s*[+-]?(({digits_pattern}(\.({digits_pattern})?)?|\.{digits_pattern})(e[+-]?{digits_pattern})?|inf(inity)?|nan)\s*"
    sensor_exprs = ", ".join(
        f"if(bool_or(key = '{name}'), max(number) FILTER (key = '{name}'), 0) AS {name}"
        for name in ("temperature", "vibration", "pressure")
    )
    return rf"""(
        WITH parsed AS {with_json(records)},
        fields AS (
            SELECT *,
                CASE
                    WHEN type = 'BOOLEAN' THEN (content = 'true')::DOUBLE
                    WHEN regexp_full_match(content, '{number_pattern}', 'i')
                    THEN regexp_replace(content, '[\s_]', '', 'g')::DOUBLE
                END AS number,
                if(type = 'VARCHAR', content <> '',
                   content NOT IN ('[]', '{{}}') AND number IS DISTINCT FROM 0) AS filled
            FROM {json_fields("parsed")}
        ),
        events AS (
            SELECT partition_no, msg_offset, list(key) AS names, {sensor_exprs},
                   max(content) FILTER (key = 'device_id' AND filled) AS device_id,
                   max(content) FILTER (key = 'ts' AND filled) AS event_time
            FROM fields GROUP BY partition_no, msg_offset
        )
        SELECT *, {parse_iso_timestamp("event_time")} AS event_time_ts,
            least(1, if(isnan(temperature), 0, greatest(temperature - 80, 0)) / 40 + vibration / 10)
                AS risk_score,
            CASE
                WHEN msg_value IS NULL THEN 'null_payload'
                WHEN text IS NULL THEN 'invalid_utf8'
                WHEN body IS NULL THEN 'invalid_json'
                WHEN device_id IS NULL OR event_time IS NULL THEN 'missing_required'
                WHEN temperature IS NULL THEN 'bad_temperature'
                WHEN vibration IS NULL THEN 'bad_vibration'
                WHEN pressure IS NULL THEN 'bad_pressure'
            END AS reason
        FROM parsed LEFT JOIN events USING (partition_no, msg_offset)
    )"""


_NUMBER_FIELDS = ", ".join(
    f"""if(json_type(body -> '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           OR (body ->> '{name}') IN ('NaN', 'Infinity', '-Infinity'),
           try_cast(body ->> '{name}' AS DOUBLE), NULL) AS {name}"""
    for name in ("temperature", "vibration", "pressure", "risk_score")
)
TYPED_RECORDS = f"""(
    SELECT partition_no, msg_offset, broker_ts, body ->> 'device_id' AS device_id,
           body ->> 'event_time' AS event_time, {_NUMBER_FIELDS},
           body ->> 'ingest_source' AS ingest_source, {parse_iso_timestamp("event_time")} AS event_time_ts
    FROM {with_json("enriched_topic")}
)"""

RULE_MATCHES = """(
    SELECT message_id, topic, rule_id, target_topic
    FROM (SELECT *, split(topic, '/') AS levels FROM mqtt_messages),
         (SELECT *, split(topic_filter, '/') AS wanted FROM topic_rules WHERE enabled)
    WHERE if(wanted[-1] = '#', len(levels) >= len(wanted) - 1, len(levels) = len(wanted))
      AND list_bool_and(list_transform(wanted, lambda w, n: w IN ('+', '#') OR w = levels[n]))
      AND NOT (wanted[1] IN ('+', '#') AND starts_with(topic, '$'))
)"""
