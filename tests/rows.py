"""Factories for synthetic test rows. Tests override only the fields they care about."""

import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf
MINUTES_PER_DAY = 24 * 60


def at(minute: float) -> datetime:
    """Return the timestamp `minute` minutes after midnight UTC on a fixed date."""
    return datetime(2025, 3, 9, tzinfo=UTC) + timedelta(minutes=minute)


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def payload(minute: float = 0, time_field: str = "ts", **overrides: object) -> str:
    """Build the JSON payload for a normal sensor reading."""
    sensors = {"temperature": 41.5, "vibration": 2.0, "pressure": 98.25}
    return json.dumps(
        {"device_id": "pump", time_field: at(minute).isoformat()} | sensors | overrides
    )


def messages(topics: Iterable[str], body: bytes = b"{}") -> list[dict]:
    """Build one MQTT message per topic, with sequential IDs starting at 0."""
    return [
        {
            "message_id": i,
            "topic": topic,
            "payload": body,
            "qos": 0,
            "received_at": at(i),
        }
        for i, topic in enumerate(topics)
    ]


def records(values: Iterable[str | bytes | None], first_offset: int = 0) -> list[dict]:
    """Build one topic record per value, with consecutive offsets."""
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return [
        {
            "partition_no": 0,
            "msg_offset": offset,
            "broker_ts": at(offset),
            "msg_value": value,
        }
        for offset, value in enumerate(encoded, first_offset)
    ]


def reading(
    device: str | None = "pump", minute: float = 0, **overrides: object
) -> dict:
    """Build a valid reading with normal sensor values."""
    sensors = {
        "temperature": 40.0,
        "vibration": 1.0,
        "pressure": 100.0,
        "risk_score": 0.1,
    }
    timestamps = {"event_time_ts": at(minute), "ingest_ts": at(minute)}
    return {"device_id": device} | sensors | timestamps | overrides


def window(device: str | None = "pump", minute: int = 0, **overrides: object) -> dict:
    """Build a gold window starting at `minute`, with normal metrics and a low anomaly score."""
    return {
        "device_id": device,
        "window_start": at(minute),
        "window_end": at(minute + 5),
        "utc_day": at(minute + 5).date(),
        "temp_avg_5m": 40.0,
        "temp_std_5m": 1.0,
        "vib_avg_5m": 1.0,
        "pressure_avg_5m": 100.0,
        "risk_max_5m": 0.1,
        "is_anomaly": 0,
        "anomaly_score": 0.1,
        "scored_at": at(0),
    } | overrides


def fleet_windows(count: int, seed: int = 1) -> list[dict]:
    """Generate windows for 40 devices, with risk derived from temperature and vibration.

    About 20% of the windows are high-risk.
    """
    rng = random.Random(seed)

    def make_window(index: int) -> dict:
        temperature = rng.uniform(20, 100)
        vibration = rng.uniform(0, 8)
        return window(
            f"pump-{index % 40}",
            index,
            temp_avg_5m=temperature,
            temp_std_5m=rng.uniform(0, 5),
            vib_avg_5m=vibration,
            pressure_avg_5m=rng.uniform(95, 105),
            risk_max_5m=max(temperature - 80, 0) / 40
            + vibration / 10
            + rng.uniform(0, 0.05),
        )

    return [make_window(index) for index in range(count)]


def stump(feature_no: int, threshold: float, version_id: int = 1) -> list[dict]:
    """Build the nodes of a decision stump that scores 0.1 up to `threshold` and 0.9 above it."""
    leaf = {"feature_no": -1, "threshold": 0.0, "left_no": -1, "right_no": -1}
    root = {
        "feature_no": feature_no,
        "threshold": threshold,
        "left_no": 1,
        "right_no": 2,
    }
    weighted_nodes = [(root, 10.0, 10.0), (leaf, 9.0, 1.0), (leaf, 1.0, 9.0)]
    return [
        node
        | dict(
            version_id=version_id,
            tree_no=0,
            node_no=node_no,
            weight_0=neg_weight,
            weight_1=pos_weight,
        )
        for node_no, (node, neg_weight, pos_weight) in enumerate(weighted_nodes)
    ]


def version(version_no: int, *aliases: str, **overrides: object) -> dict:
    """Build a registry row for the "forest" model, using the version number as its ID."""
    identifiers = {
        "version_id": version_no,
        "model_name": "forest",
        "model_version": str(version_no),
    }
    return identifiers | {"aliases": list(aliases), "created_at": at(0)} | overrides
