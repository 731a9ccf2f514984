"""Training task: tune, register and promote a random forest, then score the gold windows."""

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from gaugewell.functions.risk import RISK_THRESHOLD
from gaugewell.functions.times import timestamp_or_now
from gaugewell.ml.learning import MAX_TRAINING_ROWS
from gaugewell.ml.regions import RegionScorer
from gaugewell.ml.registry import Promotion
from gaugewell.ml.scoring import report_unscorable, score_windows
from gaugewell.ml.training_set import (
    TRAIN_WINDOW_DAYS,
    build_labelled_windows,
    filter_recent_windows,
)
from gaugewell.ml.tuning import ParamGrid, TunedForest, tune_forest
from gaugewell.operators.frames import literal_rows
from gaugewell.plans.warehouse import Warehouse
from gaugewell.schemas import TRAINING_RUN
from gaugewell.streaming.job import StreamReport
from gaugewell.streaming.scores import new_window_scoring_job

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    The model trains on the last `train_window_days` and scores the last `score_window_days`,
    where 0 means all history. Older windows keep their existing scores. Training data is
    downsampled to `max_training_rows` windows if it exceeds that limit.
    """

    env: str = "dev"
    label_threshold: float = RISK_THRESHOLD
    train_window_days: int = TRAIN_WINDOW_DAYS
    score_window_days: int = 0
    promotion: Promotion = Promotion.NEWEST
    grid: ParamGrid = ParamGrid()
    max_training_rows: int = MAX_TRAINING_ROWS

    @property
    def model_name(self) -> str:
        """The registered model name for this environment."""
        return f"anomaly_{self.env}"


@dataclass(frozen=True)
class ScoringReport:
    """The newly trained model version and the number of windows the champion could not score."""

    model_version: int
    unscorable_windows: int


def train_version(
    labelled_df: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings,
    now: datetime,
) -> tuple[int, TunedForest]:
    """Tune a random forest, register it without an alias and log the run.

    Returns the model version and the tuning result.
    """
    tuned = tune_forest(labelled_df, settings.grid, settings.max_training_rows)
    version = warehouse.registry.register(
        settings.model_name, tuned.forest, settings.env, tuned.test_results["auc"], now
    )
    candidates = [
        {**size._asdict(), "mean_auc": auc, "fold_aucs": tuned.fold_aucs[size]}
        for size, auc in tuned.mean_aucs.items()
    ]
    run = {
        "model_name": settings.model_name,
        "model_version": version,
        "env": settings.env,
        "label_threshold": settings.label_threshold,
        "train_window_days": settings.train_window_days,
        "label_0_count": tuned.label_counts.negatives,
        "label_1_count": tuned.label_counts.positives,
        "best_num_trees": tuned.forest.size.num_trees,
        "best_max_depth": tuned.forest.size.max_depth,
        **tuned.test_results,
        "candidates": json.dumps(candidates),
        "trained_at": now,
    }
    warehouse.training_runs.append(literal_rows(warehouse.spark, [run], TRAINING_RUN))
    log.info("trained %s", run)
    return version, tuned


def train_champion(
    metrics_df: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    now: datetime | None = None,
) -> tuple[int, TunedForest]:
    """Run `train_version` on recent gold windows, then apply the champion promotion rule."""
    # Pin `now`: training scans the windows several times, and each scan must use the same lookback.
    now = now or datetime.now(UTC)
    labelled_df = build_labelled_windows(
        metrics_df, now, settings.label_threshold, settings.train_window_days
    )
    result = train_version(labelled_df, warehouse, settings, now)
    warehouse.registry.promote(settings.model_name, settings.promotion)
    return result


def train_and_score(
    metrics_df: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    now: datetime | None = None,
) -> ScoringReport:
    """Train a new version, score `metrics_df` with the champion and upsert the scores."""
    version, _ = train_champion(metrics_df, warehouse, settings, now)
    champion = RegionScorer(warehouse.registry.load(settings.model_name))
    recent_df = filter_recent_windows(metrics_df, settings.score_window_days, now)
    warehouse.scores.merge(
        score_windows(recent_df, champion).withColumn(
            "scored_at", timestamp_or_now(now)
        )
    )
    return ScoringReport(version, report_unscorable(recent_df))


def score_new_windows(
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    now: datetime | None = None,
) -> StreamReport:
    """Score the unscored gold windows with the current champion, without retraining."""
    champion = warehouse.registry.load(settings.model_name)
    return warehouse.drain(
        new_window_scoring_job(warehouse.gold, champion, warehouse.scores, now)
    )
