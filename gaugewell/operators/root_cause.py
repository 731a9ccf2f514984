"""Aggregates and samples of recent scores, small enough to plot regardless of fleet size."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    floor,
    inline_outer,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from gaugewell.functions.numbers import (
    SEED,
    finite,
    is_finite,
    probability_bin,
    uniform,
)
from gaugewell.functions.times import WEEK, time_before, utc_date
from gaugewell.operators.frames import broadcast_if_small
from gaugewell.schemas import METRICS, WINDOW_KEY

_DEGREES_PER_CELL = 10


def temperature_heatmap(
    scores: DataFrame, now: datetime | None = None, lookback: timedelta = WEEK
) -> DataFrame:
    """Count windows, anomalies and devices per 10-degree temperature bin and 0.1-wide score bin."""
    temp_from = floor(col("temp_avg_5m") / _DEGREES_PER_CELL) * _DEGREES_PER_CELL
    cells = _filter_recent(scores, now, lookback).groupBy(
        temp_from.cast("int").alias("temp_from"),
        probability_bin("anomaly_score").alias("score_bin"),
    )
    return cells.agg(
        count("*").alias("windows"),
        count_if(col("is_anomaly") == 1).alias("anomaly_windows"),
        count_distinct("device_id").alias("devices"),
    )


def score_correlations(
    scores: DataFrame, now: datetime | None = None, lookback: timedelta = WEEK
) -> DataFrame:
    """Compute the daily Pearson correlation between each metric's finite values and the score.

    The result is null if either variable is constant, where Spark's `corr` would divide by zero.
    """
    summaries = []
    for metric in METRICS:
        value = finite(metric)
        score = when(is_finite(metric), col("anomaly_score"))
        both_vary = (F.min(value) < F.max(value)) & (F.min(score) < F.max(score))
        pearson = try_divide(
            covar_pop(value, score), stddev_pop(value) * stddev_pop(score)
        )
        summaries.append(
            struct(
                lit(metric).alias("metric"),
                count(value).alias("windows"),
                when(both_vary, pearson).alias("correlation"),
            )
        )
    grouped_by_date = _filter_recent(scores, now, lookback).groupBy("window_date")
    return grouped_by_date.agg(array(*summaries).alias("metrics")).select(
        "window_date", inline_outer("metrics")
    )


def stratified_sample(
    scores: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = WEEK,
    per_stratum: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Sample `per_stratum` windows per day and predicted label, adding a sampling `weight`.

    The sample is uniform and deterministic: it takes the windows with the smallest pseudo-random
    draws. A threshold prefilters the draws, so only a few hundred rows per stratum are ranked
    regardless of its size. The probability that too few candidates remain is below 1e-40
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    stratum_cols = ["window_date", "is_anomaly"]
    recent = _filter_recent(scores, now, lookback)
    stratum_size = col("count")
    candidates = (
        recent.join(
            broadcast_if_small(recent.groupBy(*stratum_cols).count()), stratum_cols
        )
        .withColumn("draw", uniform(*WINDOW_KEY, seed=seed))
        .filter(col("draw") * stratum_size < 2 * per_stratum + 200)
    )
    rank_window = Window.partitionBy(*stratum_cols).orderBy("draw", *WINDOW_KEY)
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_stratum)
        .select(
            "device_id",
            col("window_end").alias("ts"),
            "temp_avg_5m",
            "anomaly_score",
            "is_anomaly",
            (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight"),
        )
    )


def _filter_recent(
    scores: DataFrame, now: datetime | None, lookback: timedelta
) -> DataFrame:
    recent = scores.filter(col("window_end") >= time_before(now, lookback))
    return recent.withColumn("window_date", utc_date("window_end"))
