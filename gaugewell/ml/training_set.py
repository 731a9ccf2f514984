"""Build training data from gold windows: labels, class weights and train/test splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    inline_outer,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from gaugewell.functions.logic import all_of
from gaugewell.functions.numbers import SEED, is_finite, total, uniform
from gaugewell.functions.risk import RISK_THRESHOLD
from gaugewell.functions.times import DAY, time_before, utc_date
from gaugewell.schemas import DAY_COLUMN, METRICS, WINDOW_KEY, require_columns

TRAIN_WINDOW_DAYS = 7
TEST_FRACTION = 0.2


class MissingLabelError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class LabelCounts:
    """Training row counts for labels 0 and 1. Both must be nonzero."""

    negatives: int
    positives: int

    def __post_init__(self) -> None:
        if not (self.negatives and self.positives):
            detail = f"{self.negatives} windows are normal and {self.positives} risky"
            raise MissingLabelError(f"training needs both labels, but {detail}")

    @property
    def total(self) -> int:
        """The number of training rows."""
        return self.negatives + self.positives

    def class_weight(self) -> Column:
        """Return the per-row weight that gives both classes the same total weight."""
        return when(col("label") == 0, 1.0).otherwise(self.negatives / self.positives)


def risk_label(threshold: float = RISK_THRESHOLD) -> Column:
    """Return 1 if the window's maximum risk is strictly above `threshold`, else 0."""
    return (col("risk_max_5m") > threshold).cast("int")


def filter_recent_windows(
    metrics: DataFrame, days: int, now: datetime | None = None
) -> DataFrame:
    """Keep windows that ended at most `days` before `now`, or all windows if `days` is 0.

    If the table is partitioned by day, earlier partitions are pruned.
    """
    if days > 0 and DAY_COLUMN in metrics.columns:
        metrics = metrics.filter(
            col(DAY_COLUMN) >= utc_date(time_before(now, days * DAY))
        )
    return metrics.filter(_ended_within(days, now))


def build_labelled_windows(
    metrics: DataFrame,
    now: datetime | None = None,
    label_threshold: float = RISK_THRESHOLD,
    train_window_days: int = TRAIN_WINDOW_DAYS,
) -> DataFrame:
    """Label windows from the last `train_window_days` (0 for all) whose metrics are all finite."""
    require_columns(metrics, WINDOW_KEY + METRICS)
    valid_df = filter_recent_windows(metrics, train_window_days, now).filter(
        all_of(map(is_finite, METRICS))
    )
    return valid_df.select(
        *WINDOW_KEY, *METRICS, risk_label(label_threshold).alias("label")
    )


def count_labels(labelled_df: DataFrame) -> LabelCounts:
    """Count both labels in one pass; raises `MissingLabelError` if either is absent."""
    return LabelCounts(
        *labelled_df.agg(*(count_if(col("label") == n) for n in (0, 1))).first()
    )


def with_class_weight(labelled_df: DataFrame) -> DataFrame:
    """Add a `class_weight` column to correct for class imbalance, as risky windows are rare."""
    return labelled_df.withColumn(
        "class_weight", count_labels(labelled_df).class_weight()
    )


def with_split(windows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a `split` column ("train" or "test"), derived from the window key for reproducibility."""
    is_test = uniform(*WINDOW_KEY, seed=seed) < TEST_FRACTION
    return windows.withColumn("split", when(is_test, "test").otherwise("train"))


def assign_fold(key_cols: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Assign each key a fold from 0 to `num_folds` - 1, independent of the train/test split."""
    return floor(uniform(lit("fold"), *key_cols, seed=seed) * num_folds).cast("int")


def label_distribution(
    metrics: DataFrame,
    now: datetime | None = None,
    label_threshold: float = RISK_THRESHOLD,
    lookbacks: Sequence[int] = (0, TRAIN_WINDOW_DAYS),
) -> DataFrame:
    """Compute each label's count, share and class weight per lookback (in days), in one pass."""
    label_stats = []
    for days in lookbacks:
        counts = [
            count_if(_ended_within(days, now) & (col("label") == n)) for n in (0, 1)
        ]
        label_stats += [
            struct(
                lit(days).alias("train_window_days"),
                lit(label).alias("label"),
                count.alias("windows"),
                try_divide(count, counts[0] + counts[1]).alias("share"),
                when(least(*counts) > 0, counts[0] / count).alias("class_weight"),
            )
            for label, count in enumerate(counts)
        ]
    labelled_df = build_labelled_windows(
        metrics, now, label_threshold, train_window_days=0
    )
    return labelled_df.agg(array(*label_stats).alias("rows")).select(
        inline_outer("rows")
    )


def sweep_label_thresholds(
    labelled_df: DataFrame, percents: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute the class balance at each candidate risk threshold, in one pass."""
    count_cols = {percent: f"above_{percent}" for percent in percents}
    device_counts = labelled_df.groupBy("device_id").agg(
        F.count("*").alias("windows"),
        *(
            F.sum(risk_label(percent / 100)).alias(name)
            for percent, name in count_cols.items()
        ),
    )
    threshold_stats = [
        struct(
            lit(percent).alias("threshold_pct"),
            total(name).alias("positives"),
            count_if(col(name) > 0).alias("positive_devices"),
        )
        for percent, name in count_cols.items()
    ]
    totals = device_counts.agg(
        total("windows").alias("windows"), array(*threshold_stats).alias("rows")
    )
    positives = col("positives")
    negatives = col("windows") - col("positives")
    return totals.select("windows", inline_outer("rows")).select(
        "threshold_pct",
        "positives",
        negatives.alias("negatives"),
        "positive_devices",
        when(least(positives, negatives) > 0, negatives / positives).alias(
            "pos_weight"
        ),
    )


def _ended_within(days: int, now: datetime | None) -> Column:
    return col("window_end") >= time_before(now, days * DAY) if days > 0 else lit(True)
