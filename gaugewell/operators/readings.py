"""Parse enriched records into typed bronze readings and validate them for silver."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from gaugewell.functions.logic import all_of, fails
from gaugewell.functions.times import timestamp_or_now, parse_iso_time
from gaugewell.operators.json_objects import with_json_object
from gaugewell.schemas import ENRICHED_EVENT, SENSORS

# Valid temperature range for a working sensor (inclusive).
MIN_TEMPERATURE = -50.0
MAX_TEMPERATURE = 200.0


def to_bronze(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Parse each enriched record into a typed row with an ingest timestamp.

    No records are dropped: a mistyped field becomes null, and an unparsable record becomes a row
    of nulls that can be traced to its source by partition and offset.
    """
    parsed = with_json_object(
        records, "event", col("msg_value").cast("string"), ENRICHED_EVENT
    )
    return parsed.select(
        "event.*",
        parse_iso_time(col("event.event_time")).alias("event_time_ts"),
        timestamp_or_now(now).alias("ingest_ts"),
        "partition_no",
        "msg_offset",
    )


def sanity_checks() -> dict[str, Column]:
    """Return the predicates a clean reading must satisfy, keyed by the name reported on failure.

    Spark orders NaN above all numbers, so NaN fails the temperature check but passes the other
    sensor checks.
    """
    return {
        "time": isnotnull("event_time_ts"),
        "temperature": col("temperature").between(MIN_TEMPERATURE, MAX_TEMPERATURE),
        "vibration": col("vibration") >= 0,
        "pressure": col("pressure") >= 0,
        "device": isnotnull("device_id"),
    }


def clean_readings(bronze: DataFrame) -> DataFrame:
    """Return the readings that pass every check, including duplicates and late arrivals."""
    return _cast_sensors_to_double(bronze).filter(all_of(sanity_checks().values()))


def dropped_readings(bronze: DataFrame) -> DataFrame:
    """Return the readings that `clean_readings` filters out, with their `failed_checks`."""
    checks = sanity_checks()
    failed_checks = concat_ws(
        ",", *(when(fails(check), name) for name, check in checks.items())
    )
    dropped = _cast_sensors_to_double(bronze).filter(fails(all_of(checks.values())))
    return dropped.withColumn("failed_checks", failed_checks)


def _cast_sensors_to_double(bronze: DataFrame) -> DataFrame:
    """Cast sensor columns to double, in case another loader wrote them with a different type."""
    cols_to_cast = [
        name for name, dtype in bronze.dtypes if name in SENSORS and dtype != "double"
    ]
    return bronze.withColumns(
        {name: col(name).try_cast("double") for name in cols_to_cast}
    )
