"""Scoring, promotion and rollback queries for registered models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewell.functions.times import HOUR
from gaugewell.ml import monitoring, scoring
from gaugewell.ml.forest import Forest
from gaugewell.ml.registry import CHAMPION, Promotion, load_forest
from gaugewell.plans.releases import roll_back
from gaugewell.queries.common import (
    PROD_SETTINGS,
    create_warehouse,
    open_silver,
    training_rows,
    create_warehouse_with_models,
    create_warehouse_with_scores,
)
from gaugewell.schemas import METRICS, WINDOW_KEY
from gaugewell.sources.extract import AS_OF, open_table, read_table
from gaugewell.sources.folders import FolderTable
from gaugewell.streaming import scores

_MODEL_NAME = PROD_SETTINGS.model_name


def promote_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point each model's champion alias at its latest version, in a copy of the registry."""
    registry = create_warehouse(spark).registry
    registry.adopt(read_table(spark, data_dir, "model_versions"))
    return registry.promote(rule=Promotion.NEWEST)


def rollback_champion(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    model_name: str = _MODEL_NAME,
    rescore_from: datetime = AS_OF - 12 * HOUR,
) -> DataFrame:
    """Roll back the champion, recompute recent scores and return all scores with any old values."""
    warehouse = create_warehouse_with_models(spark, data_dir)
    warehouse.scores.append(read_table(spark, data_dir, "device_anomalies"))
    replaced_scores = roll_back(warehouse, model_name, rescore_from, now)
    return (
        warehouse.scores.read()
        .drop(*METRICS)
        .join(replaced_scores, list(WINDOW_KEY), "left")
    )


def score_with_champion(
    spark: SparkSession,
    data_dir: str,
    model_name: str = _MODEL_NAME,
    alias: str = CHAMPION,
) -> DataFrame:
    """Score gold windows with the model that `alias` points to and log the unscorable count."""
    forest = _load_registered_forest(spark, data_dir, model_name, alias)
    gold = read_table(spark, data_dir, "device_metrics")
    scoring.report_unscorable(gold)
    return scoring.score_windows(gold, forest)


def explain_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each flagged window's score into the contributions of the four features."""
    gold = read_table(spark, data_dir, "device_metrics")
    return scoring.explain_flagged(gold, _load_registered_forest(spark, data_dir))


def score_new_windows_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Score only the gold windows that have no score yet and return the inserted rows."""
    champion = _load_registered_forest(spark, data_dir)
    warehouse = create_warehouse_with_scores(spark, data_dir)
    existing_scores = warehouse.scores.read()
    gold = open_table(spark, data_dir, "device_metrics")
    warehouse.drain(
        scores.new_window_scoring_job(gold, champion, warehouse.scores, now)
    )
    return warehouse.scores.read().join(existing_scores, list(WINDOW_KEY), "left_anti")


def score_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, aggregate and score readings in a single stream to emit model alerts."""
    champion = _load_registered_forest(spark, data_dir)
    warehouse = create_warehouse(spark)
    alerts = FolderTable(spark, warehouse.folder("model_alerts"), scores.MODEL_ALERT)
    warehouse.drain(
        scores.model_alert_job(open_silver(spark, data_dir), champion, alerts)
    )
    return alerts.read()


def compare_model_versions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare each saved version with the champion on the last week of data, before promotion."""
    return monitoring.compare_versions(
        training_rows(spark, data_dir, now),
        read_table(spark, data_dir, "model_versions"),
        read_table(spark, data_dir, "model_nodes"),
        _MODEL_NAME,
    )


def _load_registered_forest(
    spark: SparkSession,
    data_dir: str,
    model_name: str = _MODEL_NAME,
    alias: str = CHAMPION,
) -> Forest:
    versions = read_table(spark, data_dir, "model_versions")
    return load_forest(
        versions, read_table(spark, data_dir, "model_nodes"), model_name, alias
    )
