"""Queries for training data preparation, model training and evaluation."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugewell.functions.risk import RISK_THRESHOLD
from gaugewell.functions.times import DAY
from gaugewell.ml import baselines, training_set, validation
from gaugewell.ml.forest import Forest, ForestSize
from gaugewell.ml.learning import train_weighted_forest
from gaugewell.ml.regions import RegionScorer
from gaugewell.ml.registry import ModelRegistry
from gaugewell.ml.scoring import score_windows
from gaugewell.ml.tuning import tune_forest
from gaugewell.operators.frames import literal_rows
from gaugewell.plans import flows, releases, training
from gaugewell.plans.training import TrainingSettings
from gaugewell.queries.common import (
    PROD_SETTINGS,
    read_gold_with_file_schema,
    create_warehouse,
    training_rows,
    create_warehouse_with_models,
    create_warehouse_with_scores,
)
from gaugewell.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TRAINING_RESULT,
    WINDOW_KEY,
    build_schema,
)
from gaugewell.sources.extract import AS_OF, open_table, read_table
from gaugewell.sources.shared import new_shared_path

_CANDIDATE_SCHEMA = build_schema(
    num_trees=INT, max_depth=INT, training_rows=LONG, mean_auc=DOUBLE, is_best=BOOLEAN
)
_IMPORTANCE_SCHEMA = build_schema(
    feature=STRING, importance=DOUBLE, importance_rank=INT, training_rows=LONG
)


def training_set_weighted(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    label_threshold: float = RISK_THRESHOLD,
    train_window_days: int = training_set.TRAIN_WINDOW_DAYS,
) -> DataFrame:
    """Build a labelled, class-weighted training set from recent gold windows."""
    gold = read_gold_with_file_schema(spark, data_dir)
    labelled = training_set.build_labelled_windows(
        gold, now, label_threshold, train_window_days
    )
    return training_set.with_class_weight(labelled)


def label_distribution(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the label distribution and class weights for the full history and the last week."""
    return training_set.label_distribution(
        read_gold_with_file_schema(spark, data_dir), now
    )


def label_threshold_sweep(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the class balance for a range of risk thresholds."""
    return training_set.sweep_label_thresholds(training_rows(spark, data_dir, now))


def train_test_split(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the labelled windows."""
    split = training_set.with_split(training_rows(spark, data_dir, now))
    return split.select(*WINDOW_KEY, "label", "split")


def forest_grid_search(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the cross-validated ROC AUC for each forest size and flag the best candidate."""
    tuning_result = tune_forest(training_rows(spark, data_dir, now))
    common_fields = {"training_rows": tuning_result.label_counts.total}
    rows = [
        {
            **size._asdict(),
            **common_fields,
            "mean_auc": auc,
            "is_best": size == tuning_result.forest.size,
        }
        for size, auc in tuning_result.mean_aucs.items()
    ]
    return literal_rows(spark, rows, _CANDIDATE_SCHEMA)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Train a random forest and rank the four features by importance."""
    labelled = training_rows(spark, data_dir, now)
    label_counts = training_set.count_labels(labelled)
    model = train_weighted_forest(labelled, label_counts, ForestSize(100, 5))
    importances = Forest.load(
        model.save(spark, new_shared_path(spark, "forest"))
    ).importances()
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    common_fields = {"training_rows": label_counts.total}
    rows = [
        {
            "feature": name,
            "importance": importances[name],
            "importance_rank": rank,
            **common_fields,
        }
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return literal_rows(spark, rows, _IMPORTANCE_SCHEMA)


def forest_holdout_predictions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return a forest's predictions on the training and holdout sets for error analysis."""
    return validation.predict_holdout(
        training_rows(spark, data_dir, now), ForestSize(50, 10)
    )


def forest_last_day_backtest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return predictions for the last day from a forest trained on the preceding days."""
    return validation.backtest(
        training_rows(spark, data_dir, now), now - DAY, ForestSize(50, 5)
    )


def forest_unseen_devices(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return out-of-fold predictions, scoring each device with a forest not trained on it."""
    return validation.cross_predict_by_device(
        training_rows(spark, data_dir, now), ForestSize(50, 5)
    )


def logistic_baseline(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fit an interpretable logistic regression baseline and return each feature's odds ratio."""
    return baselines.compute_odds_ratios(training_rows(spark, data_dir, now))


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster windows into three operating modes as an unsupervised check on the risk label."""
    return baselines.cluster_operating_modes(
        read_table(spark, data_dir, "device_metrics")
    )


def training_run_log(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    settings: TrainingSettings = PROD_SETTINGS,
) -> DataFrame:
    """Tune and evaluate a forest, register it as champion in a registry copy, and log the run."""
    warehouse = create_warehouse_with_models(spark, data_dir)
    training.train_champion(
        read_gold_with_file_schema(spark, data_dir), warehouse, settings, now
    )
    return warehouse.training_runs.read().select(TRAINING_RESULT.names)


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    settings: TrainingSettings = PROD_SETTINGS,
) -> DataFrame:
    """Train a new champion, score all gold windows and upsert the results into the scores table."""
    warehouse = create_warehouse_with_scores(spark, data_dir)
    training.train_and_score(
        read_gold_with_file_schema(spark, data_dir), warehouse, settings, now
    )
    return warehouse.scores.read()


def rescore_recent_windows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    settings: TrainingSettings = PROD_SETTINGS,
    score_window_days: int = 1,
) -> DataFrame:
    """Run `train_and_score`, rescoring only the last `score_window_days` days of windows."""
    rescore_settings = replace(settings, score_window_days=score_window_days)
    return train_and_score(spark, data_dir, now, rescore_settings)


def promote_if_better(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    settings: TrainingSettings = PROD_SETTINGS,
) -> DataFrame:
    """Run a champion/challenger evaluation on the last day and return the AUCs and outcome."""
    warehouse = create_warehouse_with_models(spark, data_dir)
    return releases.challenge_champion(
        read_gold_with_file_schema(spark, data_dir), warehouse, settings, now
    )


def release_model_to_prod(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    settings: TrainingSettings = TrainingSettings(env="dev"),
) -> DataFrame:
    """Train in development, release to production and return the scores from both environments.

    Production uses a separate session and loads the model by registry path and model name only.
    """
    warehouse = create_warehouse_with_models(spark, data_dir)
    gold = read_gold_with_file_schema(spark, data_dir)
    dev_version, tuning_result = training.train_champion(gold, warehouse, settings, now)
    prod_version = releases.release(warehouse.registry, settings, PROD_SETTINGS, now)

    prod_spark = spark.newSession()
    prod_scores_path = warehouse.folder("served_scores")
    champion = ModelRegistry(prod_spark, warehouse.registry.path).load(
        PROD_SETTINGS.model_name
    )
    score_windows(
        read_gold_with_file_schema(prod_spark, data_dir), RegionScorer(champion)
    ).write.parquet(prod_scores_path)

    dev_scores = score_windows(gold, RegionScorer(tuning_result.forest))
    dev_scores = dev_scores.withColumnRenamed("anomaly_score", "trained_score")
    joined = dev_scores.drop("is_anomaly").join(
        spark.read.parquet(prod_scores_path), list(WINDOW_KEY)
    )
    return joined.select(
        *WINDOW_KEY,
        lit(dev_version).cast("long").alias("dev_version"),
        lit(prod_version).cast("long").alias("prod_version"),
        *("trained_score", "anomaly_score", "is_anomaly"),
    )


def scheduled_job_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    settings: TrainingSettings = PROD_SETTINGS,
) -> DataFrame:
    """Run the scheduled job once, from the enriched topic to a new scores table."""
    warehouse = create_warehouse(spark)
    flows.run_scheduled_job(
        open_table(spark, data_dir, "enriched_topic"), warehouse, settings, now
    )
    return warehouse.scores.read()
