"""Machine telemetry on Spark: from device messages to windows, anomaly scores and dashboards."""

__version__ = "0.1.0"
