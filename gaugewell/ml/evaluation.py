"""Evaluation of scores and predictions against the risk label. All metrics are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from gaugewell.functions.numbers import share, probability_bin, total
from gaugewell.functions.risk import RISK_THRESHOLD
from gaugewell.functions.times import utc_date
from gaugewell.ml.scoring import verdict
from gaugewell.ml.training_set import risk_label
from gaugewell.operators.cumulative import running_totals
from gaugewell.operators.frames import literal_rows
from gaugewell.schemas import STRING, build_schema

# The (label, prediction) pair for each cell of the confusion matrix.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
_WHOLE_PERIOD = "all"


def label_scores(
    scores: DataFrame, label_threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Add `label` to the scored windows, dropping those with a null risk."""
    return scores.filter(isnotnull("risk_max_5m")).withColumn(
        "label", risk_label(label_threshold)
    )


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the `tp`, `fp`, `tn` and `fn` aggregates comparing `predicted` with `label`."""
    return [
        count_if((col("label") == label) & (predicted == predicted_class)).alias(name)
        for name, (label, predicted_class) in _CONFUSION_CELLS.items()
    ]


def cumulative_label_counts(
    labelled: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the `running_totals` of `positives` and `negatives`, ordered by `anomaly_score`."""
    indicators = {"positives": col("label"), "negatives": 1 - col("label")}
    return running_totals(
        labelled.withColumns(indicators), "anomaly_score", [*indicators], group_keys
    )


def evaluate_scores(
    label_counts: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC and classification metrics per group from `cumulative_label_counts` output.

    AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as half, and
    is null unless both classes are present. Pairs are never materialized: the positives at each
    score are multiplied by the cumulative count of negatives below it.
    """
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    predicted = verdict(col("anomaly_score"))
    cells = [
        total(
            when(predicted == predicted_class, positives if label else negatives)
        ).alias(name)
        for name, (label, predicted_class) in _CONFUSION_CELLS.items()
    ]
    return _with_rates(
        label_counts.groupBy(*group_keys).agg(
            *cells, try_divide(concordant_pairs, total_pairs).alias("auc")
        )
    )


def confusion_by_day(labelled: DataFrame) -> DataFrame:
    """Compute classification metrics for stored predictions per day and overall (period "all")."""
    daily_counts = labelled.groupBy(utc_date("window_end").alias("period")).agg(
        *confusion_counts(col("is_anomaly"))
    )
    overall = daily_counts.select(
        lit(_WHOLE_PERIOD).alias("period"),
        *(total(name).alias(name) for name in _CONFUSION_CELLS),
    )
    daily = daily_counts.withColumn("period", col("period").cast("string"))
    return _with_rates(daily.unionByName(overall))


def roc_area_by_day(labelled: DataFrame) -> DataFrame:
    """Compute ROC AUC per day and overall (period "all")."""
    periods = array(utc_date("window_end").cast("string"), lit(_WHOLE_PERIOD))
    label_counts = cumulative_label_counts(
        labelled.withColumn("period", explode(periods)), ["period"]
    )
    metrics = evaluate_scores(label_counts, ["period"])
    # Ensure the overall row exists even when there are no scores.
    placeholder = literal_rows(
        metrics.sparkSession, [{"period": _WHOLE_PERIOD}], build_schema(period=STRING)
    )
    return (
        metrics.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total(col("tp") + col("fn")).alias("positives"),
            total(col("fp") + col("tn")).alias("negatives"),
            F.max("auc").alias("auc"),
        )
    )


def threshold_curve(labelled: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate with each distinct score as the threshold.

    Windows scoring at or above the threshold are predicted positive.
    """

    def count_at_or_above(name: str) -> Column:
        return col(f"{name}_total") - col(f"{name}_so_far") + col(name)

    tp = count_at_or_above("positives")
    fp = count_at_or_above("negatives")
    return cumulative_label_counts(labelled).select(
        col("anomaly_score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        share(tp, tp + fp).alias("precision"),
        share(tp, col("positives_total")).alias("recall"),
        share(fp, col("negatives_total")).alias("false_positive_rate"),
    )


def calibration_curve(labelled: DataFrame) -> DataFrame:
    """Compute the mean score, positive rate and Brier score for each score bin of width 0.1."""
    error = col("anomaly_score") - col("label")
    return labelled.groupBy(probability_bin("anomaly_score").alias("score_bin")).agg(
        count("*").alias("windows"),
        avg("anomaly_score").alias("mean_score"),
        avg("label").alias("positive_rate"),
        avg(error * error).alias("brier"),
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, tn, fn = map(col, _CONFUSION_CELLS)
    return counts.withColumns(
        {
            "accuracy": share(tp + tn, tp + fp + tn + fn),
            "precision": share(tp, tp + fp),
            "recall": share(tp, tp + fn),
        }
    )
