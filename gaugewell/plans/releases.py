"""Model releases: champion/challenger evaluation, cross-environment promotion and rollback."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gaugewell.functions.times import DAY, timestamp_or_now
from gaugewell.ml.evaluation import evaluate_scores, cumulative_label_counts
from gaugewell.ml.learning import FittedForest
from gaugewell.ml.regions import RegionScorer
from gaugewell.ml.registry import ModelRegistry
from gaugewell.ml.scoring import score_windows
from gaugewell.ml.training_set import build_labelled_windows
from gaugewell.operators.frames import literal_rows
from gaugewell.plans.training import TrainingSettings, train_version
from gaugewell.plans.warehouse import Warehouse
from gaugewell.schemas import CHALLENGE, CHALLENGE_RESULT, METRICS, WINDOW_KEY
from gaugewell.sources.shared import truncate_lineage

log = logging.getLogger(__name__)

_MODEL_SCORE_COLUMNS = ["champion_score", "challenger_score"]


def challenge_champion(
    metrics: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    now: datetime | None = None,
    test_period: timedelta = DAY,
) -> DataFrame:
    """Train a challenger and promote it only if it outperforms the champion in the test period.

    Training uses the windows that ended before the test period. Promotion requires a strictly
    higher ROC AUC, which is only defined if both classes are present. The challenger is registered
    and the result logged either way. Returns the test windows with both scores and the result.
    """
    now = now or datetime.now(UTC)
    cutoff = now - test_period
    registry = warehouse.registry
    champion_version = registry.resolve(settings.model_name)
    champion = registry.load_version(champion_version)

    labelled = build_labelled_windows(
        metrics, now, settings.label_threshold, settings.train_window_days
    )
    train_windows = labelled.filter(col("window_end") <= timestamp_or_now(cutoff))
    challenger_version, tuned = train_version(train_windows, warehouse, settings, now)

    test_windows = labelled.filter(col("window_start") >= timestamp_or_now(cutoff))
    challenger_scored = RegionScorer(tuned.forest).with_score(
        test_windows, _MODEL_SCORE_COLUMNS[1]
    )
    # Repartition for parallelism: the latest windows are in only a few files, and an imported
    # champion has to traverse its trees for every row.
    repartitioned = challenger_scored.repartition(
        warehouse.spark.sparkContext.defaultParallelism, *WINDOW_KEY
    )
    with_both_scores = champion.with_score(repartitioned, _MODEL_SCORE_COLUMNS[0])
    scored = truncate_lineage(
        with_both_scores.select(*WINDOW_KEY, "label", *_MODEL_SCORE_COLUMNS)
    )
    label_counts = cumulative_label_counts(
        scored.unpivot("label", _MODEL_SCORE_COLUMNS, "rival", "anomaly_score"),
        ["rival"],
    )
    auc_by_model = dict(
        evaluate_scores(label_counts, ["rival"]).select("rival", "auc").collect()
    )
    champion_auc, challenger_auc = map(auc_by_model.get, _MODEL_SCORE_COLUMNS)
    result = {
        "champion_auc": champion_auc,
        "challenger_auc": challenger_auc,
        "promoted": challenger_auc is not None and challenger_auc > champion_auc,
        "challenger_version": challenger_version,
        **tuned.forest.size._asdict(),
        "model_name": settings.model_name,
        "champion_version": champion_version.model_version,
        "tested_from": cutoff,
    }
    warehouse.challenges.append(literal_rows(warehouse.spark, [result], CHALLENGE))
    if result["promoted"]:
        registry.crown(settings.model_name, challenger_version)
    log.info("challenged the champion: %s", result)
    return scored.withColumns(
        {
            field.name: lit(result[field.name]).cast(field.dataType)
            for field in CHALLENGE_RESULT
        }
    )


def release(
    registry: ModelRegistry,
    source: TrainingSettings,
    target: TrainingSettings,
    now: datetime | None = None,
) -> int:
    """Copy the `source` champion to `target`, promote it there and return its version number."""
    source_version = registry.resolve(source.model_name)
    if source_version.model_path is None:
        raise LookupError(
            f"the champion of {source.model_name!r} was not trained in this registry"
        )
    forest = FittedForest.load(registry.spark, source_version.model_path)
    version_number = registry.register(
        target.model_name, forest, target.env, source_version.test_auc, now
    )
    registry.crown(target.model_name, version_number)
    return version_number


def roll_back(
    warehouse: Warehouse,
    model_name: str,
    rescore_from: datetime,
    now: datetime | None = None,
) -> DataFrame:
    """Roll back to the version before the champion and rescore windows scored since `rescore_from`.

    Returns those windows with the restored `model_version`, `old_is_anomaly` and `old_score`.
    Raises `LookupError` and changes nothing if there is no champion or no earlier version with
    stored trees.
    """
    registry = warehouse.registry
    previous_version = registry.predecessor(registry.resolve(model_name))
    affected_scores = warehouse.scores.read().filter(
        col("scored_at") >= timestamp_or_now(rescore_from)
    )
    affected_scores = truncate_lineage(affected_scores)
    rescored = score_windows(affected_scores, registry.load_version(previous_version))
    # Update the alias last so that a retry after a failure doesn't roll back two versions.
    warehouse.scores.merge(rescored.withColumn("scored_at", timestamp_or_now(now)))
    registry.crown(model_name, int(previous_version.model_version))
    return affected_scores.select(
        *WINDOW_KEY,
        lit(previous_version.model_version).cast("long").alias("model_version"),
        col("is_anomaly").alias("old_is_anomaly"),
        col("anomaly_score").alias("old_score"),
    )
