"""The four dashboard reports built on the scores table.

Each report is defined once in SQL and can be applied to a DataFrame or registered as a named view.
A view stores the query text, so it always reads the current scores.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from gaugewell.functions.times import DAY, WEEK, to_micros, time_before_sql
from gaugewell.schemas import DAY_COLUMN, METRICS, WINDOW_KEY


@dataclass(frozen=True)
class Report:
    """A SQL template over `{recent}`: windows that ended at most `lookback` ago, or all if None."""

    query: str
    lookback: timedelta | None

    def of(self, scores: DataFrame, now: datetime | None = None) -> DataFrame:
        """Run the report on `scores` as of `now`, which defaults to the current time."""
        statement = self.sql("{scores}", time_before_sql(now, timedelta(0)))
        return scores.sparkSession.sql(statement, scores=scores)

    def sql(self, table: str, now: str, partitioned_by_day: bool = False) -> str:
        """Render the query for `table` at SQL expression `now`, pruning partitions if possible."""
        if self.lookback is None:
            return self.query.format(recent=table)
        since = f"timestamp_micros(unix_micros({now}) - {to_micros(self.lookback)})"
        condition = f"window_end >= {since}"
        if partitioned_by_day:
            first_day = f"floor(unix_seconds({since}) / {DAY.total_seconds():.0f})"
            condition += (
                f" AND unix_date(try_cast({DAY_COLUMN} AS DATE)) >= {first_day}"
            )
        return self.query.format(recent=f"(SELECT * FROM {table} WHERE {condition})")


def hourly_anomaly_rate(lookback: timedelta | None = WEEK) -> Report:
    """Report the fraction of anomalous windows per UTC hour of `window_end`, oldest first."""
    query = """
        SELECT timestamp_seconds(floor(unix_seconds(window_end) / 3600) * 3600) AS hour_ts,
               count(*) AS total_windows,
               count_if(is_anomaly = 1) AS anomaly_count,
               count_if(is_anomaly = 1) / count(*) AS anomaly_rate
        FROM {recent} GROUP BY ALL ORDER BY hour_ts
    """
    return Report(query, lookback)


def top_risky_devices(lookback: timedelta = DAY, limit: int = 50) -> Report:
    """Report the top `limit` devices by mean score, among those with at least one anomaly."""
    query = f"""
        SELECT device_id,
               count(*) AS window_count,
               count_if(is_anomaly = 1) AS anomaly_windows,
               avg(anomaly_score) AS avg_anomaly_score,
               max(anomaly_score) AS max_anomaly_score,
               avg(temp_avg_5m) AS avg_temp,
               avg(vib_avg_5m) AS avg_vibration,
               max(risk_max_5m) AS max_risk_score
        FROM {{recent}} GROUP BY ALL HAVING bool_or(is_anomaly = 1)
        ORDER BY avg_anomaly_score DESC, device_id LIMIT {limit:d}
    """
    return Report(query, lookback)


def latest_anomalies(lookback: timedelta = DAY, limit: int = 500) -> Report:
    """Report the latest `limit` anomalous windows by end time, for drill-down."""
    query = f"""
        SELECT {", ".join(WINDOW_KEY + METRICS)}, anomaly_score, is_anomaly, scored_at
        FROM {{recent}} WHERE is_anomaly = 1
        ORDER BY window_end DESC, device_id, window_start LIMIT {limit:d}
    """
    return Report(query, lookback)


def sensors_vs_score(lookback: timedelta = WEEK) -> Report:
    """Report each window's sensor means, risk and anomaly score, for root-cause plots."""
    metric_cols = ", ".join(metric for metric in METRICS if metric != "temp_std_5m")
    query = f"""
        SELECT device_id, window_end AS ts, {metric_cols}, anomaly_score, is_anomaly FROM {{recent}}
    """
    return Report(query, lookback)


VIEWS = {
    "anomaly_rate_hourly": hourly_anomaly_rate(),
    "top_risky_devices_24h": top_risky_devices(),
    "recent_anomalies_24h": latest_anomalies(),
    "temp_vs_anomaly": sensors_vs_score(),
}
