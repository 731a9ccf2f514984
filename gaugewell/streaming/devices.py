"""Streaming jobs that track each device's latest reading and risk alerts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from gaugewell.functions.logic import fails
from gaugewell.functions.risk import RISK_THRESHOLD
from gaugewell.functions.times import HOUR, subtract_duration
from gaugewell.operators.fleet import latest_readings
from gaugewell.operators.frames import cached
from gaugewell.operators.incidents import (
    runs_to_alerts,
    max_risk_per_timestamp,
    merge_risk_runs,
)
from gaugewell.operators.runs import repartition_by_time_bucket
from gaugewell.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    SENSORS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from gaugewell.sources.protocols import KeyedTable, Source
from gaugewell.sources.versioned import VersionedTable
from gaugewell.streaming.job import EachBatch, StreamJob

DEVICE_STATE = build_schema(
    device_id=STRING,
    event_time_ts=TIMESTAMP,
    ingest_ts=TIMESTAMP,
    **dict.fromkeys(SENSORS, DOUBLE),
    risk_score=DOUBLE,
    readings=LONG,
)
ALERT = build_schema(
    device_id=STRING,
    raised_at=TIMESTAMP,
    cleared_at=TIMESTAMP,
    instants=LONG,
    peak_risk=DOUBLE,
)
RISK_RUN = build_schema(
    device_id=STRING,
    run_start=TIMESTAMP,
    run_end=TIMESTAMP,
    instants=LONG,
    peak_risk=DOUBLE,
)

_ALERT_KEY = ("device_id", "raised_at")
_RUN_KEY = ("device_id", "run_start")


def device_state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a file-backed target table for `latest_state_job`."""
    return VersionedTable(spark, path, DEVICE_STATE, ("device_id",))


def latest_state_job(silver: Source, table: KeyedTable) -> StreamJob:
    """Build a job that upserts each device's latest reading. State is one row per device."""
    upsert_sink = EachBatch(
        lambda updates_df, _: table.merge(updates_df), output_mode="update"
    )
    return StreamJob("latest_state", silver, upsert_sink, latest_readings)


@dataclass(frozen=True)
class AlertTables:
    """The output and state tables of `risk_alert_job`, stored under one directory."""

    spark: SparkSession
    path: str

    @property
    def alerts(self) -> VersionedTable:
        """All alerts. An alert is marked `withdrawn` when a late reading shows it began earlier."""
        schema = build_schema(ALERT, withdrawn=BOOLEAN)
        path = f"{self.path}/alerts"
        return VersionedTable(self.spark, path, schema, _ALERT_KEY, "raised_at")

    @property
    def recent(self) -> VersionedTable:
        """Per-device state: readings within the horizon and the compacted (`settled`) run before them."""
        schema = build_schema(RISK_RUN, settled=BOOLEAN, batch_id=LONG)
        return VersionedTable(self.spark, f"{self.path}/recent", schema, _RUN_KEY)

    @property
    def too_late(self) -> VersionedTable:
        """Late readings, including duplicates, that arrived after their time range was compacted."""
        return VersionedTable(
            self.spark, f"{self.path}/too_late", RISK_RUN, _RUN_KEY, "run_start"
        )

    def standing(self) -> DataFrame:
        """Return the open and cleared alerts that have not been withdrawn."""
        return self.alerts.read().filter(~col("withdrawn")).drop("withdrawn")


def risk_alert_job(
    silver: Source,
    tables: AlertTables,
    threshold: float = RISK_THRESHOLD,
    horizon: timedelta = HOUR,
) -> StreamJob:
    """Build a job that raises an alert when device risk exceeds `threshold` and clears it on recovery.

    `horizon` is the allowed lateness relative to a device's latest reading. Readings within it are
    processed as if in order and can raise, extend, split or clear alerts. They form the job's state,
    which also preserves open alerts across restarts. Older readings go to the `too_late` table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = tables.recent.read_near(batch_df)
        # State is committed last, so a replayed batch either repeats the same merges or returns here.
        if not state_df.filter(col("batch_id") == batch_id).isEmpty():
            return
        cutoffs_df = state_df.filter("settled").select(
            "device_id", col("run_end").alias("settled_until")
        )
        is_late = col("run_start") <= col("settled_until")
        incoming_df = max_risk_per_timestamp(batch_df).join(
            cutoffs_df, "device_id", "left"
        )
        with cached(
            _union_risk_items(
                state_df, incoming_df.withColumn("in_time", fails(is_late))
            )
        ) as risk_df:
            tables.too_late.merge(risk_df.filter(~col("in_time")))
            with cached(
                _compact_beyond_horizon(risk_df.filter("in_time"), horizon, threshold)
            ) as compacted_df:
                tables.alerts.merge(
                    _changed_alerts(
                        state_df.select(RISK_RUN.names), compacted_df, threshold
                    )
                )
                new_state_df = compacted_df.filter(isnull("next_start")).dropna(
                    subset=_RUN_KEY
                )
                # Write settled runs to separate files so that lookups can skip the rest of the state.
                new_state_df = new_state_df.filter("settled").unionByName(
                    new_state_df.filter(~col("settled"))
                )
                tables.recent.replace(
                    new_state_df.withColumn("batch_id", lit(batch_id))
                )

    return StreamJob("risk_alerts", silver, EachBatch(process_batch))


def _union_risk_items(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union both inputs, partitioned by time bucket. On-time duplicates keep the highest risk."""
    columns = [*RISK_RUN.names, "in_time"]
    union_df = (
        state_df.withColumn("in_time", lit(True))
        .select(columns)
        .unionByName(incoming_df.select(columns))
    )
    agg_exprs = (
        F.max(name).alias(name) for name in RISK_RUN.names if name not in _RUN_KEY
    )
    return (
        repartition_by_time_bucket(union_df, "run_start", HOUR)
        .groupBy(*_RUN_KEY, "lane", "in_time")
        .agg(*agg_exprs)
    )


def _changed_alerts(
    previous_df: DataFrame, current_df: DataFrame, threshold: float
) -> DataFrame:
    def build_alerts(df: DataFrame, alias: str) -> DataFrame:
        alerts_df = runs_to_alerts(merge_risk_runs(df, threshold), threshold)
        return alerts_df.select(*_ALERT_KEY, struct(*ALERT.names).alias(alias))

    joined_df = build_alerts(previous_df, "before").join(
        build_alerts(current_df, "after"), list(_ALERT_KEY), "full"
    )
    changed_df = joined_df.filter(fails(col("before") == col("after")))
    latest_df = changed_df.withColumn("alert", coalesce("after", "before"))
    return latest_df.select("alert.*", isnull("after").alias("withdrawn"))


def _compact_beyond_horizon(
    risk_df: DataFrame, horizon: timedelta, threshold: float
) -> DataFrame:
    """Keep rows within the horizon and compact older ones into `settled` runs with `merge_risk_runs`.

    `next_start` is set only on runs that no later batch can change.
    """
    # Join cutoffs by time bucket to avoid a reshuffle and keep a hot device spread over many tasks.
    buckets_df = risk_df.groupBy("device_id", "lane").agg(
        F.max("run_end").alias("last")
    )
    cutoff = subtract_duration(
        F.max("last").over(Window.partitionBy("device_id")), horizon
    )
    cutoffs_df = buckets_df.withColumn("limit", cutoff).filter(
        col("last") >= col("limit")
    )
    joined_df = risk_df.join(
        cutoffs_df.hint("shuffle_hash"), ["device_id", "lane"], "left"
    )
    # Each row within the horizon gets its own group, so late readings can be inserted between them.
    group_key = when(col("run_end") >= col("limit"), col("run_start"))
    runs_df = merge_risk_runs(
        joined_df.withColumn("group", group_key), threshold, by=["group"]
    )
    return runs_df.withColumn("settled", isnull("group")).drop("group")
