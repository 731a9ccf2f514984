"""Tests for bronze parsing and silver data quality checks. The malformed records are synthetic."""

from datetime import timedelta

from pyspark.sql.functions import col

from gaugewell.functions.times import parse_iso_time
from gaugewell.operators.quality import detect_clock_skew
from gaugewell.operators.readings import clean_readings, dropped_readings, to_bronze
from gaugewell.schemas import READING, STRING, TOPIC_RECORD, build_schema
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import MINUTES_PER_DAY, INF, NAN, at, payload, reading, records, table


def test_bronze_keeps_all_records_and_nulls_unparseable_fields(spark):
    all_nulls = (None, None, None)
    expected_by_payload = {
        payload(): ("pump", 41.5, 98.25),
        payload(device_id=42, temperature=7): ("42", 7.0, 98.25),
        payload(temperature="41.5"): ("pump", None, 98.25),
        payload(temperature=[1, {"pressure": 2}]): ("pump", None, 98.25),
        payload(temperature={"c": 1}, vibration=True): ("pump", None, 98.25),
        payload(temperature=NAN, pressure="-Infinity"): ("pump", NAN, -INF),
        payload(temperature="+INF", pressure="-INF"): ("pump", None, None),
        payload(temperature="+Infinity", pressure=INF): ("pump", None, INF),
        '{"Device_id": "pump", "pressure": null}': all_nulls,
        payload()[:-1]: all_nulls,
        payload() + " x": all_nulls,
        f"[{payload()}]": all_nulls,
        "": all_nulls,
        None: all_nulls,
    }
    bronze = to_bronze(
        table(spark, TOPIC_RECORD, records(expected_by_payload)), now=at(9)
    )
    assert_rows_equal(
        bronze.select(
            "msg_offset", "device_id", "temperature", "pressure", "ingest_ts"
        ),
        [
            (offset, *values, at(9))
            for offset, values in enumerate(expected_by_payload.values())
        ],
    )


def test_parses_only_iso_timestamps_and_defaults_to_utc(spark):
    expected_by_text = {
        "2025-03-09T02:30:00Z": at(150),
        "2025-03-09T02:30:00": at(150),
        "2025-03-09 02:30:00.25": at(150) + timedelta(milliseconds=250),
        "2025-03-09T08:00:00+05:30": at(150),
        "2025-03-08T22:30:00.000-04:00": at(150),
        "2025-03-09": at(0),
        **dict.fromkeys(
            ["2025-02-30T00:00:00Z", "2025-03-09T25:00:00Z", "09/03/2025 02:30:00"]
        ),
        **dict.fromkeys(["1741487400", "2025", "12:00", "now", "", None]),
    }
    df = table(
        spark, build_schema(text=STRING), ({"text": text} for text in expected_by_text)
    )
    assert_rows_equal(
        df.select("text", parse_iso_time(col("text"))), list(expected_by_text.items())
    )


def test_every_reading_is_either_clean_or_dropped_with_its_failed_checks(spark):
    cases = [
        ({"temperature": -50.0, "vibration": 0.0, "pressure": -0.0}, None),
        ({"temperature": 200.0, "vibration": NAN, "pressure": INF}, None),
        ({"device_id": "", "risk_score": None}, None),
        ({"temperature": 200.01}, "temperature"),
        ({"temperature": NAN}, "temperature"),
        ({"vibration": None, "pressure": -INF}, "vibration,pressure"),
        ({"device_id": None, "event_time_ts": None}, "time,device"),
    ]
    rows = [
        reading(event_time=str(n), **overrides)
        for n, (overrides, _) in enumerate(cases)
    ]
    bronze = table(spark, READING, rows * 2)
    combined_df = clean_readings(bronze).unionByName(
        dropped_readings(bronze), allowMissingColumns=True
    )
    expected = [(str(n), failed_checks) for n, (_, failed_checks) in enumerate(cases)]
    assert_rows_equal(combined_df.select("event_time", "failed_checks"), expected * 2)


def test_string_sensor_columns_are_cast_to_numeric(spark):
    bronze = table(
        spark, READING, [reading(event_time="21.5"), reading(event_time="warm")]
    )
    clean_df = clean_readings(bronze.withColumn("temperature", col("event_time")))
    assert to_sorted_tuples(clean_df, "temperature") == [(21.5,)]


def test_detects_clock_skew_periods_and_ignores_delivery_delays(spark):
    # Each device maps to (broker arrival time, event time) pairs, in minutes.
    reset_minute = -25 * 365 * MINUTES_PER_DAY
    times_by_device = {
        "ahead": [(0, 3), (1, -50)],
        "reset": [(0, 0), (10, reset_minute), (20, reset_minute + 10), (30, 30)],
        "behind": [(0, 0), (60, 56), (70, 66), (75, 20), (80, 76), (120, 120)],
        "delayed": [(0, 0), (1, -50), (300, 2)],
        "backlog": [(90, 1.1), (90, 1.2), (90, 1.3), (90, 1.4)],
    }
    rows = [
        records([payload(event_minute, "event_time", device_id=device)])[0]
        | {"broker_ts": at(arrival_minute)}
        for device, times in times_by_device.items()
        for arrival_minute, event_minute in times
    ]
    assert_rows_equal(
        detect_clock_skew(
            table(spark, TOPIC_RECORD, rows + records([None, payload()]))
        ),
        [
            ("ahead", at(0), "ahead", at(0), at(0), 1, 180.0),
            ("reset", at(0), "reset", at(10), at(20), 2, 60.0 * (reset_minute - 10)),
            ("behind", at(60), "behind", at(60), at(80), 4, -240.0),
        ],
    )
