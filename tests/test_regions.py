"""Region scoring matches per-window scoring while running the forest on far fewer rows."""

import math

import pytest

from gaugewell.ml.forest import Forest, ForestSize
from gaugewell.ml.learning import FittedForest, train_weighted_forest
from gaugewell.ml.regions import RegionScorer
from gaugewell.ml.scoring import score_windows
from gaugewell.ml.training_set import count_labels, build_labelled_windows
from gaugewell.ml.tuning import ParamGrid
from gaugewell.plans import releases, training
from gaugewell.plans.training import TrainingSettings
from gaugewell.queries.training import release_model_to_prod
from gaugewell.schemas import FEATURES, MODEL_NODE, MODEL_VERSION, WINDOW_METRICS
from tests.comparing import to_pandas, to_sorted_tuples
from tests.rows import (
    MINUTES_PER_DAY,
    INF,
    NAN,
    at,
    fleet_windows,
    stump,
    table,
    version,
    window,
)

GRID = ParamGrid(tree_counts=(10,), depths=(4,), folds=2)
DEV_SETTINGS = TrainingSettings("dev", grid=GRID)
NOW = at(2 * MINUTES_PER_DAY)


@pytest.fixture
def gold(spark):
    """Distinct windows whose labels are separable by a single vibration threshold."""
    vibrations = [(1.0, 2.0, 9.0)[n % 3] + n / 1000 for n in range(270)]
    rows = [
        window(minute=10 * n, vib_avg_5m=v, risk_max_5m=v / 10)
        for n, v in enumerate(vibrations)
    ]
    return table(spark, WINDOW_METRICS, rows).coalesce(1)


@pytest.fixture
def passes(monkeypatch):
    """Record the input row count of each call to FittedForest.with_score."""
    row_counts = []
    original_with_score = FittedForest.with_score

    def with_score_spy(forest, df, *args):
        row_counts.append(df.count())
        return original_with_score(forest, df, *args)

    monkeypatch.setattr(FittedForest, "with_score", with_score_spy)
    return row_counts


def scores(metrics, scorer):
    return sorted(
        to_sorted_tuples(score_windows(metrics, scorer), "device_id", "anomaly_score"),
        key=repr,
    )


def test_region_scores_match_forest_at_threshold_boundaries(spark, tmp_path):
    labelled_df = build_labelled_windows(
        table(spark, WINDOW_METRICS, fleet_windows(1000)), at(0)
    )
    forest = train_weighted_forest(
        labelled_df, count_labels(labelled_df), ForestSize(12, 6)
    )
    loaded_forest = Forest.load(forest.save(spark, str(tmp_path / "model")))
    assert forest.thresholds() == loaded_forest.thresholds()

    boundary_rows = [
        row | {"device_id": f"{index} {feature} {value}", feature: value}
        for index, row in enumerate(fleet_windows(3, seed=2))
        for feature, thresholds in forest.thresholds().items()
        for threshold in [*thresholds, -INF, INF, NAN]
        for value in (
            math.nextafter(threshold, -INF),
            threshold,
            math.nextafter(threshold, INF),
        )
    ]
    rows_with_nulls = [window(None), window(None), window(temp_std_5m=None)]
    metrics = table(spark, WINDOW_METRICS, boundary_rows + rows_with_nulls)
    assert scores(metrics, RegionScorer(forest)) == scores(metrics, forest)
    assert scores(metrics.limit(0), RegionScorer(forest)) == []


@pytest.mark.parametrize("edges", [range(300), [-INF, INF]])
def test_falls_back_to_per_window_scoring_without_small_grid(spark, gold, edges):
    stumps = [
        stump(feature_no, float(edge))
        for feature_no in range(len(FEATURES))
        for edge in edges
    ]
    nodes = [
        node | {"tree_no": tree_no}
        for tree_no, tree in enumerate(stumps)
        for node in tree
    ]
    forest = Forest.load(table(spark, MODEL_NODE, nodes))
    assert scores(gold, RegionScorer(forest)) == scores(gold, forest)


def test_champion_challenge_scores_by_region_at_default_parallelism(
    spark, gold, warehouse, passes
):
    champion_df = table(
        spark,
        MODEL_VERSION,
        [version(7, "champion", model_name=DEV_SETTINGS.model_name)],
    )
    warehouse.registry.adopt(champion_df, table(spark, MODEL_NODE, stump(2, 5.0, 7)))
    comparison_df = releases.challenge_champion(gold, warehouse, DEV_SETTINGS, NOW)
    rows = to_pandas(comparison_df)
    assert (
        len(rows) == 126 and ((rows.challenger_score > 0.5) == rows.label).mean() > 0.9
    )
    assert passes[-1] <= 32
    assert comparison_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_new_champion_scores_full_history_by_region(gold, warehouse, passes):
    training.train_and_score(gold, warehouse, DEV_SETTINGS, NOW)
    assert passes[-1] <= 32
    stored_scores = sorted(
        to_sorted_tuples(warehouse.scores.read(), "window_start", "anomaly_score")
    )
    per_window_df = score_windows(
        gold, warehouse.registry.load(DEV_SETTINGS.model_name)
    )
    assert stored_scores == sorted(
        to_sorted_tuples(per_window_df, "window_start", "anomaly_score")
    )


def test_release_scores_by_region_in_dev_and_prod(spark, gold, tmp_path, passes):
    gold.write.parquet(f"{tmp_path}/device_metrics.parquet")
    table(spark, MODEL_VERSION, [version(1)]).write.parquet(
        f"{tmp_path}/model_versions.parquet"
    )
    table(spark, MODEL_NODE, stump(2, 5.0)).write.parquet(
        f"{tmp_path}/model_nodes.parquet"
    )
    rows = to_pandas(release_model_to_prod(spark, str(tmp_path), NOW, DEV_SETTINGS))
    assert (
        len(rows) == 270
        and (rows.trained_score - rows.anomaly_score).abs().max() < 1e-12
    )
    assert max(passes[-2:]) <= 32


def test_only_last_day_is_rescored_by_region(gold, warehouse, passes):
    training.train_and_score(
        gold, warehouse, TrainingSettings(score_window_days=1, grid=GRID), NOW
    )
    assert warehouse.scores.read().count() == 126
    assert passes[-1] <= 32
