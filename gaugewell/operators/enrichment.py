"""Validation and enrichment of raw device payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    struct,
    to_json,
    when,
)

from gaugewell.functions.json_values import (
    as_number,
    as_text,
    is_blank,
    json_type,
    extract_raw_fields,
)
from gaugewell.functions.logic import any_of
from gaugewell.functions.risk import risk_score
from gaugewell.operators.frames import evaluate_once
from gaugewell.operators.json_objects import field_value, has_field, with_json_fields
from gaugewell.schemas import ENRICHED_EVENT, SENSORS

# Downstream consumers use this label to identify enriched events.
INGEST_SOURCE = "eks-iot-processor"

_TEXT_FIELDS = ("device_id", "ts")


def validate_payloads(
    records: DataFrame, ingest_source: str = INGEST_SOURCE
) -> DataFrame:
    """Parse `msg_value` into event columns and add a rejection `reason`, null for valid records.

    A payload must be a single JSON object with non-blank `device_id` and `ts`. Sensor values may be
    numbers, booleans or numeric strings. A missing sensor defaults to 0 and is flagged in
    `no_temperature`, `no_vibration` or `no_pressure`. The timestamp is passed through as an
    unvalidated string. Malformed payloads never fail the job.
    """
    parsed = with_json_fields(records, "msg_value").select(
        *records.columns,
        *(field_value(name).alias(name) for name in (*_TEXT_FIELDS, *SENSORS)),
        *((~has_field(sensor)).alias(f"no_{sensor}") for sensor in SENSORS),
    )
    converted = parsed.withColumns(
        {sensor: _sensor_value(sensor) for sensor in SENSORS}
    )
    has_non_string = any_of(
        ~json_type(col(name)).isin("string", "null") for name in _TEXT_FIELDS
    )
    raw_fields = when(
        has_non_string,
        extract_raw_fields(col("msg_value").cast("string"), _TEXT_FIELDS),
    )
    validated = evaluate_once(
        converted.withColumn("verbatim", raw_fields), "reason", _rejection_reason()
    )
    event_cols = {
        "device_id": as_text(coalesce("verbatim.device_id", "device_id")),
        "event_time": as_text(coalesce("verbatim.ts", "ts")),
        "risk_score": risk_score(col("temperature"), col("vibration")),
        "ingest_source": lit(ingest_source),
    }
    return validated.withColumns(event_cols).drop("ts", "verbatim")


def enrich_records(records: DataFrame, ingest_source: str = INGEST_SOURCE) -> DataFrame:
    """Return one output record per raw record, labelled with its `outcome`.

    Valid records become JSON events with a null key ("enriched"). Invalid records keep their
    original key and value so they can be replayed, and include a `reason` ("rejected").
    """
    is_valid = col("reason").isNull()
    event_json = to_json(struct(*ENRICHED_EVENT.names)).cast("binary")
    return validate_payloads(records, ingest_source).select(
        "partition_no",
        "msg_offset",
        "broker_ts",
        when(~is_valid, col("msg_key")).alias("msg_key"),
        when(is_valid, event_json).otherwise(col("msg_value")).alias("msg_value"),
        "reason",
        when(is_valid, "enriched").otherwise("rejected").alias("outcome"),
    )


def _sensor_value(sensor: str) -> Column:
    return when(col(f"no_{sensor}"), 0.0).otherwise(as_number(col(sensor)))


def _rejection_reason() -> Column:
    payload = col("msg_value")
    parse_error = (
        when(payload.isNull(), "null_payload")
        .when(~is_valid_utf8(payload.cast("string")), "invalid_utf8")
        .otherwise("invalid_json")
    )
    # The missing-sensor flag is null only if the payload did not parse as a JSON object.
    reason = when(col("no_temperature").isNull(), parse_error)
    reason = reason.when(
        is_blank(col("device_id")) | is_blank(col("ts")), "missing_required"
    )
    for sensor in SENSORS:
        reason = reason.when(col(sensor).isNull(), f"bad_{sensor}")
    return reason
