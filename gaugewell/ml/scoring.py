"""Score gold windows with a forest. Scoring needs no shuffle and also supports streaming."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull, lit

from gaugewell.functions.logic import all_of
from gaugewell.ml.forest import Forest, Scorer
from gaugewell.operators.frames import evaluate_once
from gaugewell.schemas import FEATURES, METRICS, WINDOW_KEY

log = logging.getLogger(__name__)


def is_scorable() -> Column:
    """Check that no feature is null or NaN. A single-reading window has no standard deviation."""
    return all_of(isnotnull(name) & ~isnan(name) for name in FEATURES)


def verdict(score: Column) -> Column:
    """Return the predicted label: 1 if the score exceeds 0.5, else 0."""
    return (score > 0.5).cast("int")


def score_windows(metrics: DataFrame, forest: Scorer) -> DataFrame:
    """Return the scorable windows with `is_anomaly` and `anomaly_score` columns."""
    scorable_df = metrics.select(*WINDOW_KEY, *METRICS).filter(is_scorable())
    scored_df = evaluate_once(
        forest.with_score(scorable_df), "anomaly_score", col("anomaly_score")
    )
    is_anomaly = verdict(col("anomaly_score")).alias("is_anomaly")
    return scored_df.select(*WINDOW_KEY, *METRICS, is_anomaly, "anomaly_score")


def flagged_windows(metrics: DataFrame, forest: Scorer) -> DataFrame:
    """Return the windows classified as anomalies, with their `anomaly_score`."""
    return (
        score_windows(metrics, forest).filter(col("is_anomaly") == 1).drop("is_anomaly")
    )


def report_unscorable(metrics: DataFrame) -> int:
    """Log and return the number of windows that `score_windows` skips."""
    # An `Observation` would avoid this scan, but in Spark 4.1 it leaves the session unserializable,
    # which breaks scoring with any newly fitted classifier.
    skipped_count = metrics.filter(~is_scorable()).count()
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(
        level,
        "%d windows have a null or NaN feature and cannot be scored",
        skipped_count,
    )
    return skipped_count


def explain_flagged(metrics: DataFrame, forest: Forest) -> DataFrame:
    """Decompose each flagged window's score into a `base_score` and per-feature contributions."""
    explained_df = flagged_windows(metrics, forest).withColumn(
        "credit", forest.contributions()
    )
    return explained_df.select(
        *WINDOW_KEY,
        "anomaly_score",
        lit(forest.base_score()).alias("base_score"),
        *(
            col("credit")[name].alias(f"from_{name.removesuffix('_5m')}")
            for name in FEATURES
        ),
    )
