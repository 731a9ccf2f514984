"""Fleet summaries: latest readings, sensor quantiles and active device counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from gaugewell.functions.numbers import finite
from gaugewell.functions.times import HOUR, floor_time, to_micros
from gaugewell.schemas import SENSORS

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Approximate quantiles have a relative rank error of about 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2^15 HyperLogLog registers give distinct device counts a standard error of 0.6%.
_SKETCH_BITS = 15


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading by event time, with its total count in `readings`.

    Ties are broken by latest ingest time, then by largest values, so input order never matters.
    """
    reading = struct("event_time_ts", "ingest_ts", *SENSORS, "risk_score")
    per_device = readings.groupBy("device_id").agg(
        F.max(reading).alias("latest"), count("*").alias("readings")
    )
    return per_device.select("device_id", "latest.*", "readings")


def compute_sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Compute count, min, max and approximate quantiles of finite values per device and sensor."""
    summaries = [
        struct(
            lit(sensor).alias("sensor"),
            count(value).alias("readings"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            percentile_approx(
                value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for sensor, value in zip(SENSORS, map(finite, SENSORS))
    ]
    per_device = readings.groupBy("device_id").agg(array(*summaries).alias("sensors"))
    return (
        per_device.select("device_id", inline_outer("sensors"))
        .filter(col("readings") > 0)
        .withColumns({name: col("at")[index] for index, name in enumerate(_QUANTILES)})
        .drop("at")
    )


def estimate_active_devices(readings: DataFrame) -> DataFrame:
    """Estimate distinct devices per hour and over the rolling 24 hours ending with that hour.

    Builds one HyperLogLog sketch per hour and unions the sketches for the 24-hour estimate.
    """
    # Hash the IDs because HLL sketches ignore the empty string, which is a valid device ID.
    hourly = readings.groupBy(floor_time("event_time_ts", HOUR).alias("hour_ts")).agg(
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64("device_id"), _SKETCH_BITS).alias("sketch"),
    )
    exploded = hourly.withColumn("ahead", explode(sequence(lit(0), lit(23))))
    target_hour = timestamp_micros(
        unix_micros("hour_ts") + col("ahead") * to_micros(HOUR)
    )
    is_same_hour = col("ahead") == 0
    return (
        exploded.groupBy(target_hour.alias("hour_ts"))
        .agg(
            F.max(when(is_same_hour, col("readings"))).alias("readings"),
            F.max(when(is_same_hour, hll_sketch_estimate("sketch"))).alias("devices"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_24h"),
        )
        .filter(isnotnull("readings"))
    )
