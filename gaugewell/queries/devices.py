"""Device and fleet health queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewell.operators import fleet, incidents, linked_failures, wear, windows
from gaugewell.queries.common import create_warehouse, open_silver
from gaugewell.sources.extract import AS_OF, read_table
from gaugewell.streaming import devices


def device_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each device's clean readings by hour and by day for long-range charts."""
    return windows.compute_rollups(open_silver(spark, data_dir).read())


def device_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clean readings into a state table that holds the latest reading per device."""
    warehouse = create_warehouse(spark)
    state_table = devices.device_state_table(spark, warehouse.folder("device_state"))
    warehouse.drain(devices.latest_state_job(open_silver(spark, data_dir), state_table))
    return state_table.read()


def risk_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert when a device's risk exceeds the threshold and clear it on recovery."""
    warehouse = create_warehouse(spark)
    alert_tables = devices.AlertTables(spark, warehouse.folder("risk"))
    warehouse.drain(devices.risk_alert_job(open_silver(spark, data_dir), alert_tables))
    return alert_tables.standing()


def device_outages(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Detect gaps of over ten minutes without a valid reading, including ongoing outages."""
    return incidents.detect_outages(open_silver(spark, data_dir).read(), now)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors, which repeat the same values and so are missed by range checks."""
    return incidents.detect_stuck_sensors(open_silver(spark, data_dir).read())


def vibration_wear_trend(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate each device's vibration trend over the last week and its days to the risk limit."""
    return wear.compute_vibration_trends(open_silver(spark, data_dir).read(), now)


def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles per device and sensor, for setting limits tighter than fleet-wide ones."""
    return fleet.compute_sensor_quantiles(open_silver(spark, data_dir).read())


def active_devices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active devices per hour and over the trailing 24 hours."""
    return fleet.estimate_active_devices(open_silver(spark, data_dir).read())


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's overlapping anomalous windows into episodes to count incidents once."""
    return incidents.merge_anomaly_episodes(
        read_table(spark, data_dir, "device_anomalies")
    )


def linked_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices whose anomalies repeatedly start in the same minute.

    Simultaneous onsets suggest a shared root cause.
    """
    return linked_failures.find_linked_failure_groups(
        read_table(spark, data_dir, "device_anomalies")
    )
