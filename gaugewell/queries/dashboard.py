"""Dashboard report queries."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gaugewell.functions.numbers import total
from gaugewell.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    floor_time,
    timestamp_or_now,
)
from gaugewell.ml.training_set import risk_label
from gaugewell.operators import dashboard, root_cause
from gaugewell.operators.frames import union_all
from gaugewell.operators.merging import get_latest_scores
from gaugewell.plans import flows
from gaugewell.plans.training import TrainingSettings
from gaugewell.plans.views import publish_views, set_clock
from gaugewell.queries.common import (
    PROD_SETTINGS,
    create_warehouse,
    create_warehouse_with_scores,
)
from gaugewell.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from gaugewell.sources.extract import AS_OF, open_table, read_table
from gaugewell.sources.folders import FolderTable

_REFRESH_TIMES = tuple(AS_OF - minutes * MINUTE for minutes in (45, 25, 5))

_VIEW_ROW_SCHEMA = build_schema(
    refreshed_at=TIMESTAMP,
    view_name=STRING,
    device_id=STRING,
    ts=TIMESTAMP,
    score=DOUBLE,
    anomalies=LONG,
)
# Map view-specific column names to those in `_VIEW_ROW_SCHEMA`.
_COLUMN_RENAMES = {
    **dict.fromkeys(("hour_ts", "window_end"), "ts"),
    **dict.fromkeys(("anomaly_rate", "avg_anomaly_score", "anomaly_score"), "score"),
    **dict.fromkeys(("anomaly_count", "anomaly_windows", "is_anomaly"), "anomalies"),
}


def anomaly_rate_hourly(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Return the fraction of anomalous windows per hour."""
    return dashboard.hourly_anomaly_rate(lookback).of(_scores(spark, data_dir), now)


def top_risky_devices_24h(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    lookback: timedelta = DAY,
    limit: int = 50,
) -> DataFrame:
    """Return the top devices by mean score, among those with at least one anomaly."""
    return dashboard.top_risky_devices(lookback, limit).of(
        _scores(spark, data_dir), now
    )


def recent_anomalies_24h(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    lookback: timedelta = DAY,
    limit: int = 500,
) -> DataFrame:
    """Return the latest anomalous windows for drill-down."""
    return dashboard.latest_anomalies(lookback, limit).of(_scores(spark, data_dir), now)


def temp_vs_anomaly(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Return sensor averages and anomaly scores for root-cause plots."""
    return dashboard.sensors_vs_score(lookback).of(_scores(spark, data_dir), now)


def temp_score_heatmap(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Bin the last week's windows by temperature and score."""
    return root_cause.temperature_heatmap(_scores(spark, data_dir), now)


def metric_score_correlation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each metric's daily correlation with the anomaly score over the last week."""
    return root_cause.score_correlations(_scores(spark, data_dir), now)


def scatter_sample(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return a small weighted sample of the last week, stratified to show each day's anomalies."""
    return root_cause.stratified_sample(_scores(spark, data_dir), now)


def publish_dashboard_views(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish the four views and return their totals before and after upserting new scores."""
    scores = create_warehouse_with_scores(spark, data_dir).scores
    view_names = publish_views(scores, now)
    # Views are resolved when referenced, so these DataFrames keep reading the pre-merge snapshot.
    totals_before = [_compute_view_totals(spark, name, "before") for name in view_names]
    scores.merge(get_latest_scores(read_table(spark, data_dir, "score_updates")))
    return union_all(
        [
            *totals_before,
            *(_compute_view_totals(spark, name, "after") for name in view_names),
        ]
    )


def dashboard_across_sessions(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[datetime] = _REFRESH_TIMES,
) -> DataFrame:
    """Replay dashboard refreshes in a separate session while this session upserts scores.

    Updates scored before each refresh time are merged ahead of that refresh. All remaining
    updates are merged ahead of the final one.
    """
    warehouse = create_warehouse_with_scores(spark, data_dir)
    view_names = publish_views(warehouse.scores)
    reader_session = spark.newSession()
    snapshots = FolderTable(spark, warehouse.folder("shown"), _VIEW_ROW_SCHEMA)

    updates_df = read_table(spark, data_dir, "score_updates")
    cutoff_filters = [
        lit(False),
        *(col("scored_at") < timestamp_or_now(ts) for ts in refresh_times[:-1]),
        lit(True),
    ]
    for refresh_time, (is_merged, is_available) in zip(
        refresh_times, pairwise(cutoff_filters)
    ):
        warehouse.scores.merge(
            get_latest_scores(updates_df.filter(is_available & ~is_merged))
        )
        set_clock(spark, refresh_time)
        snapshot_df = union_all(
            _read_view_rows(reader_session, name) for name in view_names
        )
        snapshots.append(
            snapshot_df.withColumn("refreshed_at", timestamp_or_now(refresh_time))
        )
    set_clock(spark, None)
    return snapshots.read()


def mqtt_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    settings: TrainingSettings = PROD_SETTINGS,
) -> DataFrame:
    """Run the MQTT pipeline end to end and return hourly anomaly rates and risky window counts."""
    messages = open_table(spark, data_dir, "mqtt_messages")
    flows.messages_to_dashboard(messages, create_warehouse(spark), settings, now)
    risky_counts_df = (
        spark.table("default.temp_vs_anomaly")
        .groupBy(floor_time("ts", HOUR).alias("hour_ts"))
        .agg(total(risk_label(settings.label_threshold)).alias("risky_windows"))
    )
    hourly_df = spark.table("default.anomaly_rate_hourly").join(
        risky_counts_df, "hour_ts"
    )
    return hourly_df.select(
        "hour_ts", "total_windows", "risky_windows", "anomaly_count", "anomaly_rate"
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_anomalies")


def _read_view_rows(spark: SparkSession, view_name: str) -> DataFrame:
    renamed_df = spark.table(view_name).withColumnsRenamed(_COLUMN_RENAMES)
    return renamed_df.withColumn("view_name", lit(view_name.rpartition(".")[2])).to(
        _VIEW_ROW_SCHEMA
    )


def _compute_view_totals(spark: SparkSession, view_name: str, stage: str) -> DataFrame:
    return _read_view_rows(spark, view_name).select(
        lit(view_name.rpartition(".")[2]).alias("view_name"),
        lit(stage).alias("stage"),
        count("*").alias("row_count"),
        total("anomalies").alias("anomaly_windows"),
    )
