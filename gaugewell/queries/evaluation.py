"""Model evaluation and coverage queries for the stored scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewell.ml import evaluation, monitoring
from gaugewell.sources.extract import AS_OF, read_table


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion metrics for stored predictions against risk labels, overall and per day."""
    return evaluation.confusion_by_day(_read_labelled_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored scores, overall and per day."""
    return evaluation.roc_area_by_day(_read_labelled_scores(spark, data_dir))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for choosing an alert threshold."""
    return evaluation.threshold_curve(_read_labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve; class weighting tends to distort predicted probabilities."""
    return evaluation.calibration_curve(_read_labelled_scores(spark, data_dir))


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold windows with stored scores per day."""
    gold_df = read_table(spark, data_dir, "device_metrics")
    return monitoring.scoring_coverage(
        gold_df, read_table(spark, data_dir, "device_anomalies")
    )


def feature_drift(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Measure each metric's drift in the last 24 hours against the preceding six days."""
    return monitoring.feature_drift(read_table(spark, data_dir, "device_metrics"), now)


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.label_scores(read_table(spark, data_dir, "device_anomalies"))
