"""Publish the dashboard reports as catalog views."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugewell.functions.times import time_before_sql
from gaugewell.operators.dashboard import VIEWS
from gaugewell.schemas import DAY_COLUMN
from gaugewell.sources.protocols import KeyedTable

_CLOCK = "dashboard_clock"


def publish_views(
    scores: KeyedTable, now: datetime | None = None, schema: str = "default"
) -> list[str]:
    """Create or replace the four catalog views over `scores` and return their qualified names.

    The views are visible to every session sharing the catalog and reflect later merges. Lookbacks
    are relative to query time unless overridden by `now` or a later call to `set_clock`.
    """
    set_clock(scores.spark, now, schema)
    for name, query in _build_view_sql(
        scores, f"(SELECT now FROM {schema}.{_CLOCK})"
    ).items():
        scores.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")
    return [f"{schema}.{name}" for name in VIEWS]


def set_clock(
    spark: SparkSession, now: datetime | None, schema: str = "default"
) -> None:
    """Pin the reference time of the schema's views to `now` for replay; None restores real time."""
    now_sql = time_before_sql(now, timedelta(0))
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{_CLOCK} AS SELECT {now_sql} AS now")


def run_report(
    scores: KeyedTable, view_name: str, now: datetime | None = None
) -> DataFrame:
    """Run a view's query with `now` as the reference time, leaving published views unchanged."""
    return scores.spark.sql(
        _build_view_sql(scores, time_before_sql(now, timedelta(0)))[view_name]
    )


def _build_view_sql(scores: KeyedTable, now: str) -> dict[str, str]:
    table = scores.sql_name()
    partitioned_by_day = DAY_COLUMN in scores.spark.table(table).columns
    return {
        name: report.sql(table, now, partitioned_by_day)
        for name, report in VIEWS.items()
    }
