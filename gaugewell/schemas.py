"""Topic and table schemas, and the column groups shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

SENSORS = ("temperature", "vibration", "pressure")
RECORD_KEY = ("partition_no", "msg_offset")
WINDOW_KEY = ("device_id", "window_start", "window_end")
# Order matters: saved forests reference features by their index in this tuple.
FEATURES = ("temp_avg_5m", "temp_std_5m", "vib_avg_5m", "pressure_avg_5m")
METRICS = (*FEATURES, "risk_max_5m")
# Partition column for date-partitioned tables.
DAY_COLUMN = "utc_day"


def build_schema(
    base: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema from the fields of `base` followed by `columns`."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing any of `columns` that are missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


MQTT_MESSAGE = build_schema(
    message_id=LONG,
    topic=STRING,
    payload=BINARY,
    client_id=STRING,
    qos=INT,
    received_at=TIMESTAMP,
)
TOPIC_RULE = build_schema(
    rule_id=LONG, topic_filter=STRING, target_topic=STRING, enabled=BOOLEAN
)

TOPIC_RECORD = build_schema(
    partition_no=INT,
    msg_offset=LONG,
    broker_ts=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
KEYED_RECORD = build_schema(TOPIC_RECORD, target_partition=INT)
ROUTED_RECORD = build_schema(
    TOPIC_RECORD, rule_id=LONG, matching_rules=LONG, target_topic=STRING
)
REJECTED_RECORD = build_schema(TOPIC_RECORD, reason=STRING)
CORRECTION = build_schema(
    correction_id=LONG,
    partition_no=INT,
    msg_offset=LONG,
    msg_value=BINARY,
    submitted_at=TIMESTAMP,
)

ENRICHED_EVENT = build_schema(
    device_id=STRING,
    event_time=STRING,
    **dict.fromkeys(SENSORS, DOUBLE),
    risk_score=DOUBLE,
    ingest_source=STRING,
)
READING = build_schema(ENRICHED_EVENT, event_time_ts=TIMESTAMP, ingest_ts=TIMESTAMP)
BRONZE_READING = build_schema(READING, partition_no=INT, msg_offset=LONG)
DROPPED_READING = build_schema(READING, failed_checks=STRING)

WINDOW_METRICS = build_schema(
    device_id=STRING,
    **dict.fromkeys(METRICS, DOUBLE),
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
)
DATED_WINDOW_METRICS = build_schema(WINDOW_METRICS, **{DAY_COLUMN: DATE})
COUNTED_WINDOW_METRICS = build_schema(WINDOW_METRICS, readings=LONG)
SCORED_WINDOW = build_schema(
    device_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **dict.fromkeys(METRICS, DOUBLE),
    is_anomaly=INT,
    anomaly_score=DOUBLE,
    scored_at=TIMESTAMP,
)

MODEL_VERSION = build_schema(
    version_id=LONG,
    model_name=STRING,
    model_version=STRING,
    aliases=ArrayType(STRING),
    env=STRING,
    num_trees=INT,
    max_depth=INT,
    test_auc=DOUBLE,
    created_at=TIMESTAMP,
)
TREE_NODE = build_schema(
    tree_no=INT,
    node_no=INT,
    feature_no=INT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    weight_0=DOUBLE,
    weight_1=DOUBLE,
)
MODEL_NODE = build_schema(TREE_NODE, version_id=LONG)
TRAINING_RESULT = build_schema(
    model_version=LONG,
    env=STRING,
    label_threshold=DOUBLE,
    train_window_days=INT,
    label_0_count=LONG,
    label_1_count=LONG,
    best_num_trees=INT,
    best_max_depth=INT,
    **dict.fromkeys(("tp", "fp", "tn", "fn"), LONG),
    **dict.fromkeys(("auc", "accuracy", "precision", "recall"), DOUBLE),
)
TRAINING_RUN = build_schema(
    TRAINING_RESULT, model_name=STRING, candidates=STRING, trained_at=TIMESTAMP
)
CHALLENGE_RESULT = build_schema(
    champion_auc=DOUBLE,
    challenger_auc=DOUBLE,
    promoted=BOOLEAN,
    challenger_version=LONG,
    num_trees=INT,
    max_depth=INT,
)
CHALLENGE = build_schema(
    CHALLENGE_RESULT, model_name=STRING, champion_version=LONG, tested_from=TIMESTAMP
)
