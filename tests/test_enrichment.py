"""Tests for raw payload validation and enrichment. All payloads, valid or malformed, are synthetic."""

import json
import random
from collections import Counter

from pyspark.sql.functions import col

from gaugewell.functions.risk import risk_score
from gaugewell.operators.enrichment import validate_payloads, enrich_records
from gaugewell.operators.quality import (
    profile_fields,
    find_hot_keys,
    summarize_sender_quality,
)
from gaugewell.operators.readings import to_bronze
from gaugewell.operators.routing import key_by_device
from gaugewell.schemas import (
    DOUBLE,
    ENRICHED_EVENT,
    SENSORS,
    TOPIC_RECORD,
    build_schema,
)
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import INF, NAN, at, payload, records, table

IDS = r"""
    "pump" "" "\u0020" "0" "泵" "a\"b" "a\\" "\u0022" "\\u0022" "INF" 7 1.5 1741600000.25 NaN
    0 -0 0.0 0e3 true false null [] {} [1,"x"] {"a":"b"}
""".split()
SENSOR_VALUES = r"""
    12 -3.5 1e3 1E-2 1e400 NaN Infinity -Infinity true false null [] [1] {}
    "7" "\t7.5\n" "\u00a01" "+.5" "5." "1_000" "1e1_0" "-INF" "infinity" "+NaN"
    "1__0" "_1" "1,5" "1.5f" "0x10" "" "warm" "true" "infin" +1 01 .5 nan -INF +Infinity
""".split()
CORRUPTION_TEMPLATES = [
    "{} x",
    "{},{{}}",
    "{}{{}}",
    "[{}]",
    "{}]",
    " \t{}\r\n",
    "\ufeff{}",
    "{}\0",
    "{},",
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def random_payloads(count):
    rng = random.Random(7)

    def make_payload():
        fields = [
            (name, rng.choice(IDS + ['"ok"'] * 30)) for name in ("device_id", "ts")
        ]
        fields += [(name, rng.choice(SENSOR_VALUES + ["90"] * 30)) for name in SENSORS]
        fields = rng.sample(fields, rng.choice([4, 5, 5]))
        extra_key = rng.choice(
            ["ts", "vibration", "Pressure", r"pressur\u0065", "note"]
        )
        fields += [(extra_key, rng.choice(IDS))] * rng.choice([0, 0, 1])
        text = "{" + ", ".join(f'"{name}":{value}' for name, value in fields) + "}"
        malformed = [text[:-1], text[:-1] + ",}", text.replace('"', "'")]
        return rng.choice(
            [text] * 80
            + malformed
            + [template.format(text) for template in CORRUPTION_TEMPLATES]
        )

    return [make_payload() for _ in range(count)]


def parsed(text):
    try:
        fields = json.loads(text)
    except ValueError:
        return None
    return fields if isinstance(fields, dict) else None


def judged(text):
    """Validate a payload using Python's parsing rules as the reference.

    Return the rejection reason, or the device ID, timestamp and sensor values if it is valid.
    """
    if (fields := parsed(text)) is None:
        return "invalid_json"
    required = [fields.get(name) for name in ("device_id", "ts")]
    if not all(required):
        return "missing_required"
    values = [
        v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        for v in required
    ]
    for sensor in SENSORS:
        try:
            values.append(float(fields.get(sensor, 0)))
        except (TypeError, ValueError):
            return f"bad_{sensor}"
    return values


def test_validation_matches_python_reference_on_random_payloads(spark):
    payloads = random_payloads(4000)
    validated_df = validate_payloads(
        table(spark, TOPIC_RECORD, records(payloads)).repartition(2)
    )
    outcomes = list(enumerate(map(judged, payloads)))
    rejected = [
        (offset, reason) for offset, reason in outcomes if isinstance(reason, str)
    ]
    accepted = [
        (offset, *values) for offset, values in outcomes if isinstance(values, list)
    ]
    assert min(len(accepted), len(rejected)) > 500
    assert_rows_equal(
        validated_df.dropna(subset="reason").select("msg_offset", "reason"), rejected
    )
    events_df = validated_df.filter("reason IS NULL")
    assert_rows_equal(
        events_df.select("msg_offset", "device_id", "event_time", *SENSORS), accepted
    )


def test_field_profile_counts_last_occurrence_of_duplicate_keys(spark):
    payloads = random_payloads(1000)
    expected_counts = Counter(
        (name, JSON_TYPES.get(type(value), "number"))
        for text in payloads
        for name, value in (parsed(text) or {}).items()
    )
    profile_df = profile_fields(table(spark, TOPIC_RECORD, records(payloads)))
    counts_df = profile_df.select("field_name", "json_type", "records")
    assert_rows_equal(
        counts_df, [(*field, count) for field, count in expected_counts.items()]
    )


def test_risk_score_sums_temperature_and_vibration_terms_capped_at_one(spark):
    cases = [
        (80.0, 0.0, 0.0),
        (90.0, 0.0, 0.25),
        (-40.0, 3.0, 0.3),
        (90.0, 3.0, 0.55),
        (130.0, 9.0, 1.0),
        (20.0, -2.0, -0.2),
        (NAN, 2.0, 0.2),
        (20.0, NAN, 1.0),
        (INF, -INF, 1.0),
    ]
    schema = build_schema(t=DOUBLE, v=DOUBLE)
    df = table(spark, schema, ({"t": t, "v": v} for t, v, _ in cases))
    assert_rows_equal(df.select("*", risk_score(col("t"), col("v"))), cases)


def test_rejected_records_preserve_raw_bytes_and_report_first_error(spark):
    reason_by_payload = {
        None: "null_payload",
        b'{"device_id": "\xff"}': "invalid_utf8",
        b"": "invalid_json",
        b"null": "invalid_json",
        payload(device_id="", temperature=None).encode(): "missing_required",
        payload(temperature="warm", pressure=None).encode(): "bad_temperature",
        payload(vibration=[1]).encode(): "bad_vibration",
        payload(pressure=None).encode(): "bad_pressure",
    }
    result_df = enrich_records(table(spark, TOPIC_RECORD, records(reason_by_payload)))
    expected = [
        (value, reason, "rejected") for value, reason in reason_by_payload.items()
    ]
    assert_rows_equal(result_df.select("msg_value", "reason", "outcome"), expected)


def test_enriched_events_are_unkeyed_json_and_round_trip_to_bronze(spark):
    payloads = [
        payload(device_id='é"\\', temperature=0.1 + 0.2, vibration=NAN, pressure=-INF)
    ]
    keyed_records = [record | {"msg_key": b"pump"} for record in records(payloads)]
    enriched_df = enrich_records(
        table(spark, TOPIC_RECORD, keyed_records), ingest_source="lab"
    )
    ((key, value),) = to_sorted_tuples(enriched_df, "msg_key", "msg_value")
    assert key is None
    assert list(json.loads(value)) == ENRICHED_EVENT.names
    assert_rows_equal(
        to_bronze(enriched_df).select(ENRICHED_EVENT.names),
        [('é"\\', at(0).isoformat(), 0.1 + 0.2, NAN, -INF, 1.0, "lab")],
    )


def test_validation_bronze_and_message_key_preserve_numeric_literals(spark):
    numbers = [
        "12345678.5",
        "1741487400.25",
        "0.0001",
        "-1.50",
        "2e-7",
        "1" * 30 + ".5",
        "NaN",
    ]
    expected_by_literal = {number: number for number in numbers} | {
        '[NaN, 0.0001, "#1", {"a\\"2": -Infinity}]': '[NaN,0.0001,"#1",{"a\\"2":-Infinity}]',
        '"1.0E7"': "1.0E7",
        '"[\\"#1\\"]"': '["#1"]',
    }
    payloads = [
        f'{{"ts":1,"ok":true,"device_id":{v},"ts": {v},"event_time":{v}}}'
        for v in expected_by_literal
    ]
    records_df = table(spark, TOPIC_RECORD, records(payloads))
    expected = [
        (offset, text, text) for offset, text in enumerate(expected_by_literal.values())
    ]
    for parsed_df in (validate_payloads(records_df), to_bronze(records_df)):
        assert_rows_equal(
            parsed_df.select("msg_offset", "device_id", "event_time"), expected
        )
    keys_df = key_by_device(records_df).select("msg_offset", "msg_key")
    assert_rows_equal(
        keys_df, [(offset, text.encode()) for offset, text, _ in expected]
    )


def test_large_payload_is_fully_parsed(spark):
    text = json.dumps(
        {"wave": ["INF"] * 50_000, "device_id": "pump", "ts": "t", "pressure": 3}
    )
    validated_df = validate_payloads(
        table(spark, TOPIC_RECORD, records([text, text + "x"]))
    )
    assert_rows_equal(
        validated_df.select("pressure", "reason"), [(3.0, None), (None, "invalid_json")]
    )


def test_sender_quality_distinguishes_missing_sensor_from_zero(spark):
    payloads = [
        payload(pressure=0),
        '{"device_id": "pump", "ts": "t", "vibration": 1}',
        "{}",
        None,
    ]
    assert_rows_equal(
        summarize_sender_quality(table(spark, TOPIC_RECORD, records(payloads))),
        [(None, 4, 2, 0.5, 1, 0, 1)],
    )


def test_find_hot_keys_ignores_null_keys(spark):
    keys = [b"loud"] * 6 + [b"even"] * 3 + [b"quiet"] + [None] * 20
    records_df = table(spark, TOPIC_RECORD, ({"msg_key": key} for key in keys))
    assert_rows_equal(
        find_hot_keys(records_df, one_in=4), [(b"loud", 6, 10), (b"even", 3, 10)]
    )
    assert find_hot_keys(records_df.filter("msg_key IS NULL")).isEmpty()
