"""Data quality reports on incoming messages and their pass rates through the pipeline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    max_by,
    octet_length,
    posexplode_outer,
    size,
    struct,
    when,
)

from gaugewell.functions.json_values import as_text, json_type
from gaugewell.functions.logic import all_of
from gaugewell.functions.mqtt import topic_matches
from gaugewell.functions.numbers import is_finite, total
from gaugewell.functions.risk import RISK_THRESHOLD, risk_score
from gaugewell.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    parse_iso_time,
    seconds_between,
    utc_date,
)
from gaugewell.operators.enrichment import validate_payloads
from gaugewell.operators.json_objects import with_json_fields, with_json_object
from gaugewell.operators.readings import sanity_checks
from gaugewell.operators.routing import SENSOR_TOPICS
from gaugewell.schemas import SENSORS, STRING, build_schema

_DATED_EVENT = build_schema(device_id=STRING, event_time=STRING)
# Minimum readings with a consistent lag to attribute it to clock skew rather than network delay.
_MIN_STEADY_READINGS = 3


def summarize_sender_quality(records: DataFrame) -> DataFrame:
    """Count rejected records, and accepted records with a missing sensor, per message key."""
    is_accepted = isnull("reason")
    missing_sensor_cols = [f"no_{sensor}" for sensor in SENSORS]
    return (
        validate_payloads(records)
        .groupBy("msg_key")
        .agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            (count("reason") / count("*")).alias("reject_rate"),
            *(
                count_if(is_accepted & col(name)).alias(name)
                for name in missing_sensor_cols
            ),
        )
    )


def find_hot_keys(records: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return keys that account for at least 1 / `one_in` of keyed records, with exact counts."""
    keyed = records.filter(isnotnull("msg_key"))
    counts = keyed.groupBy("msg_key").agg(count("*").alias("messages"))
    with_total = counts.withColumn(
        "total_messages", counts.select(F.sum("messages")).scalar()
    )
    return with_total.filter(col("messages") * one_in >= col("total_messages"))


def summarize_partition_load(records: DataFrame) -> DataFrame:
    """Return the record count, byte count and most frequent key of each topic partition.

    Each partition has one consumer, so the largest partition limits throughput. If its
    `top_key_share` is high, adding partitions won't help. Ties resolve to the greater key, and
    null keys are never reported as the top key.
    """
    key_stats = records.groupBy("partition_no", "msg_key").agg(
        count("*").alias("records"),
        total(octet_length("msg_value")).alias("value_bytes"),
    )
    top_key = F.max(when(isnotnull("msg_key"), struct("records", "msg_key")))
    return key_stats.groupBy("partition_no").agg(
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        count("msg_key").alias("distinct_keys"),
        top_key["msg_key"].alias("top_key"),
        (top_key["records"] / F.sum("records")).alias("top_key_share"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type, with first and last seen times."""
    names = col("field_names")
    fields = (
        with_json_fields(records.select("broker_ts", "msg_value"), "msg_value")
        .withColumn("all_distinct", size(array_distinct(names)) == size(names))
        .select("*", posexplode_outer(names).alias("position", "name"))
    )
    is_first_occurrence = array_position(names, col("name")) == col("position") + 1
    field_type = json_type(get("field_values", col("position")))
    profile = (
        fields.filter(isnotnull("name") & (col("all_distinct") | is_first_occurrence))
        .groupBy("name", field_type.alias("json_type"))
        .agg(
            count("*").alias("records"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )
    name = col("field_name")
    expected_type = when(name.isin("device_id", "ts"), "string").when(
        name.isin(*SENSORS), "number"
    )
    named_profile = profile.select(as_text(col("name")).alias("field_name"), "*").drop(
        "name"
    )
    return named_profile.withColumn(
        "expected", col("json_type").eqNullSafe(expected_type)
    )


def compute_hourly_funnel(
    messages: DataFrame, topic_filter: str = SENSOR_TOPICS
) -> DataFrame:
    """Count the MQTT messages that pass each stage up to silver, per arrival hour."""
    is_forwarded = topic_matches(col("topic"), topic_filter)
    records = messages.select(
        floor_time("received_at", HOUR).alias("hour_ts"),
        is_forwarded.alias("forwarded"),
        when(is_forwarded, col("payload")).alias("msg_value"),
    )
    is_accepted = isnull("reason")
    event_time = when(is_accepted, parse_iso_time(col("event_time")))
    hourly_counts = (
        validate_payloads(records)
        .withColumn("event_time_ts", event_time)
        .groupBy("hour_ts")
        .agg(
            count("*").alias("received"),
            count_if("forwarded").alias("forwarded"),
            count_if(is_accepted).alias("accepted"),
            count("event_time_ts").alias("timed"),
            count_if(all_of(sanity_checks().values())).alias("clean"),
        )
    )
    return hourly_counts.withColumn("yield_rate", col("clean") / col("received"))


def detect_clock_skew(
    enriched: DataFrame, tolerance: timedelta = MINUTE, max_delay: timedelta = 30 * DAY
) -> DataFrame:
    """Count readings with clock skew and estimate the offset per device, arrival hour and `fault`.

    Transport only adds delay, so `offset_seconds` comes from the least delayed reading. A clock is

    * "ahead" if a reading arrives more than `tolerance` before its event time, which closes
      windows early;
    * "reset" if a reading is older than `max_delay`, the longest plausible transport delay;
    * "behind" if all of the hour's other readings lag by more than `tolerance`, and the least
      delayed ones have a consistent lag. This excludes backlog bursts and single late readings.
    """
    tolerance_seconds = tolerance.total_seconds()
    ahead_seconds = col("ahead")
    events = with_json_object(
        enriched, "event", col("msg_value").cast("string"), _DATED_EVENT
    )
    offset = seconds_between("broker_ts", parse_iso_time(col("event.event_time")))
    clock_offsets = events.select(
        "event.device_id", "broker_ts", offset.alias("ahead")
    ).dropna()

    fault = when(ahead_seconds > tolerance_seconds, "ahead").when(
        ahead_seconds < -max_delay.total_seconds(), "reset"
    )
    offset_buckets = clock_offsets.groupBy(
        "device_id",
        floor_time("broker_ts", HOUR).alias("hour_ts"),
        fault.otherwise("behind").alias("fault"),
        floor(ahead_seconds / tolerance_seconds),
    ).agg(
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
        count("*").alias("readings"),
        F.max(ahead_seconds).alias("offset_seconds"),
        (F.max(ahead_seconds) - F.min(ahead_seconds)).alias("spread"),
    )
    has_stable_offset = seconds_between("first_seen", "last_seen") > 2 * col("spread")
    is_steady = has_stable_offset & (col("readings") >= _MIN_STEADY_READINGS)
    hourly_skew = offset_buckets.groupBy("device_id", "hour_ts", "fault").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("readings").alias("readings"),
        F.max("offset_seconds").alias("offset_seconds"),
        max_by(is_steady, "offset_seconds").alias("steady"),
    )
    is_lagging = col("steady") & (col("offset_seconds") < -tolerance_seconds)
    return hourly_skew.filter((col("fault") != "behind") | is_lagging).drop("steady")


def audit_risk_scores(bronze: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Count mismatches between stored and recomputed risk scores per ingest date and source."""
    stored = col("risk_score")
    expected = risk_score(col("temperature"), col("vibration"))
    error = F.abs(stored - expected)
    is_mismatch = error > tolerance
    is_label_flipped = (stored > RISK_THRESHOLD) != (expected > RISK_THRESHOLD)
    return (
        bronze.filter(is_finite("temperature") & is_finite("vibration"))
        .groupBy(utc_date("ingest_ts").alias("ingest_date"), "ingest_source")
        .agg(
            count("*").alias("readings"),
            count_if(stored.isNull()).alias("missing"),
            count_if(is_mismatch).alias("wrong"),
            count_if(is_mismatch & is_label_flipped).alias("label_flips"),
            F.max(when(is_mismatch, error)).alias("max_error"),
        )
    )
