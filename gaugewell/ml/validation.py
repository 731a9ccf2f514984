"""Out-of-sample validation: random holdout, time-based backtest and cross-validation by device.

Adjacent windows share 80% of their readings, so a random split overestimates model performance. The
other two methods avoid this data leakage.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugewell.functions.times import timestamp_or_now
from gaugewell.ml.forest import ForestSize, Scorer
from gaugewell.ml.learning import train_weighted_forest, run_concurrently
from gaugewell.ml.scoring import verdict
from gaugewell.ml.training_set import count_labels, assign_fold, with_split
from gaugewell.operators.frames import union_all
from gaugewell.schemas import METRICS


def predict_holdout(labelled_df: DataFrame, size: ForestSize) -> DataFrame:
    """Train on the train split and return predictions for all windows, with their `split`."""
    counts = count_labels(labelled_df)
    split_df = with_split(labelled_df)
    return _predict(
        split_df,
        train_weighted_forest(split_df.filter(col("split") == "train"), counts, size),
    )


def backtest(labelled_df: DataFrame, cutoff: datetime, size: ForestSize) -> DataFrame:
    """Train on windows that end by `cutoff` and score those that start at or after it."""
    train_df = labelled_df.filter(col("window_end") <= timestamp_or_now(cutoff))
    test_df = labelled_df.filter(col("window_start") >= timestamp_or_now(cutoff))
    return _predict(
        test_df, train_weighted_forest(train_df, count_labels(train_df), size)
    )


def cross_predict_by_device(
    labelled_df: DataFrame, size: ForestSize, num_folds: int = 3
) -> DataFrame:
    """Return out-of-fold predictions for all windows, with `fold` assigned by device."""
    counts = count_labels(labelled_df)
    folds_df = labelled_df.withColumn("fold", assign_fold(["device_id"], num_folds))

    def predict_fold(fold: int) -> DataFrame:
        is_test = col("fold") == fold
        return _predict(
            folds_df.filter(is_test),
            train_weighted_forest(folds_df.filter(~is_test), counts, size),
        )

    return union_all(
        run_concurrently(labelled_df.sparkSession, predict_fold, range(num_folds))
    )


def _predict(labelled_df: DataFrame, forest: Scorer) -> DataFrame:
    scored_df = forest.with_score(labelled_df)
    return scored_df.withColumn("is_anomaly", verdict(col("anomaly_score"))).drop(
        *METRICS
    )
