"""Tests for training set preparation, model fitting and evaluation on held-out windows."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator

from gaugewell.ml import baselines, learning, training_set, tuning
from gaugewell.ml.tuning import ParamGrid, tune_forest
from gaugewell.queries import training
from gaugewell.queries.common_sql import TRAINING_ROWS
from gaugewell.schemas import FEATURES, WINDOW_KEY, WINDOW_METRICS
from tests.comparing import (
    assert_rows_equal,
    to_pandas,
    roc_auc,
    run_sql,
    to_sorted_tuples,
)
from tests.rows import MINUTES_PER_DAY, INF, NAN, at, fleet_windows, table, window

SMALL_GRID = ParamGrid(tree_counts=(20,), depths=(2, 4), folds=2)


@pytest.fixture(scope="module")
def examples(spark):
    return make_labelled_windows(spark, fleet_windows(1500))


@pytest.fixture(scope="module")
def tuned(examples):
    return tune_forest(examples, SMALL_GRID)


@pytest.fixture(scope="module")
def training_rows(data_dir):
    return to_pandas(run_sql(data_dir, f"FROM {TRAINING_ROWS}"))


def make_labelled_windows(spark, rows):
    return training_set.build_labelled_windows(
        table(spark, WINDOW_METRICS, rows), at(0)
    )


def is_about_a_fifth(count, total):
    return abs(count - total / 5) <= 2 * math.sqrt(total)


def test_training_rows_are_recent_finite_and_class_weighted(spark):
    rows = [
        window("oldest", -7 * MINUTES_PER_DAY - 5),
        window("too old", -7 * MINUTES_PER_DAY - 6),
        window("on the threshold", risk_max_5m=0.7),
        window("risky", risk_max_5m=0.71),
        *(window(temp_std_5m=invalid_value) for invalid_value in (None, NAN, INF)),
    ]
    assert_rows_equal(
        training_set.with_class_weight(make_labelled_windows(spark, rows)).select(
            "device_id", "class_weight"
        ),
        [("oldest", 1.0), ("on the threshold", 1.0), ("risky", 2.0)],
    )


def test_error_lists_missing_columns(spark):
    metrics = table(spark, WINDOW_METRICS, []).drop("risk_max_5m", "window_end")
    with pytest.raises(ValueError, match="risk_max_5m, window_end"):
        training_set.build_labelled_windows(metrics)


@pytest.mark.parametrize("learn", [training_set.with_class_weight, tune_forest])
@pytest.mark.parametrize("count", [0, 20])
def test_training_requires_both_labels(spark, learn, count):
    with pytest.raises(training_set.MissingLabelError):
        learn(
            make_labelled_windows(
                spark, (window(minute=minute) for minute in range(count))
            )
        )


def test_label_reports_return_all_rows_for_empty_input(spark):
    assert_rows_equal(
        training_set.label_distribution(table(spark, WINDOW_METRICS, []), at(0)),
        [(days, label, 0, None, None) for days in (0, 7) for label in (0, 1)],
    )
    sweep = training_set.sweep_label_thresholds(
        make_labelled_windows(spark, []), percents=[0, 50]
    )
    assert_rows_equal(sweep, [(0, 0, 0, 0, None), (50, 0, 0, 0, None)])


def test_split_holds_out_20_percent_per_label_and_day(spark, data_dir, training_rows):
    rows = to_pandas(training.train_test_split(spark, data_dir))
    assert len(rows) == len(training_rows)
    for _, group in [*rows.groupby("label"), *rows.groupby(rows.window_end.dt.date)]:
        assert is_about_a_fifth((group.split == "test").sum(), len(group))


def test_split_is_independent_of_row_order_and_partitioning(spark):
    rows = fleet_windows(200)
    assert_rows_equal(
        training_set.with_split(make_labelled_windows(spark, rows)),
        training_set.with_split(
            make_labelled_windows(spark, reversed(rows)).repartition(3)
        ),
    )


def test_tuning_matches_spark_cross_validator(examples, tuned):
    train_df = training_set.with_split(training_set.with_class_weight(examples)).where(
        "split='train'"
    )
    folds_df = train_df.withColumn(
        "fold", training_set.assign_fold(WINDOW_KEY, SMALL_GRID.folds)
    )
    estimator = RandomForestClassifier(weightCol="class_weight", seed=1)
    param_maps = [
        dict(zip([estimator.numTrees, estimator.maxDepth], size))
        for size in tuned.mean_aucs
    ]
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_maps,
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=SMALL_GRID.folds,
        foldCol="fold",
    ).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            folds_df
        )
    )

    assert list(tuned.mean_aucs.values()) == pytest.approx(
        cv_model.avgMetrics, abs=0.02
    )
    assert tuned.forest.size == SMALL_GRID.sizes()[np.argmax(cv_model.avgMetrics)]


def test_reported_metrics_match_holdout_predictions(examples, tuned):
    assert tuned.mean_aucs[tuned.forest.size] == max(tuned.mean_aucs.values())
    holdout_df = training_set.with_split(examples).where("split = 'test'")
    rows = to_pandas(tuned.forest.with_score(holdout_df, "score"))
    predicted_positive = rows.score > 0.5
    assert tuned.test_results["auc"] == pytest.approx(roc_auc(rows.label, rows.score))
    assert tuned.test_results["accuracy"] == pytest.approx(
        (predicted_positive == rows.label).mean()
    )
    assert tuned.test_results["precision"] == pytest.approx(
        rows.label[predicted_positive].mean()
    )
    assert tuned.test_results["tp"] == rows.label[predicted_positive].sum()


def test_fit_concurrency_decreases_with_row_count(spark):
    limits = [
        learning.max_concurrent_fits(spark, num_rows, 100)
        for num_rows in (100_000, 2_000_000, 10**9)
    ]
    assert limits == [40, 2, 1]


def test_fits_run_sequentially_with_same_aucs_when_capacity_is_limited(
    examples, tuned, monkeypatch
):
    events = []

    def fit_forest_spy(*args):
        events.append("start")
        forest = learning.fit_forest(*args)
        events.append("end")
        return forest

    monkeypatch.setattr(tuning, "fit_forest", fit_forest_spy)
    monkeypatch.setattr(learning, "_DRAWS_PER_CORE", 1)
    sequential_result = tune_forest(examples, SMALL_GRID)
    assert events == ["start", "end"] * 5
    assert sequential_result.fold_aucs == {
        size: pytest.approx(aucs) for size, aucs in tuned.fold_aucs.items()
    }


def test_forest_learns_low_cardinality_features(spark):
    vibrations = [1.0, 2.0, 9.0] * 700
    rows = [
        window(minute=n, vib_avg_5m=v, risk_max_5m=v / 10)
        for n, v in enumerate(vibrations)
    ]
    windows = make_labelled_windows(spark, rows)
    tuned = tune_forest(windows)
    assert list(tuned.fold_aucs.values()) == [pytest.approx([1, 1, 1])] * 4
    assert tuned.forest.size == (50, 5) and tuned.test_results["auc"] == 1
    predictions = to_pandas(tuned.forest.with_score(windows))
    assert predictions.anomaly_score.between(0, 1).all()
    assert roc_auc(predictions.label, predictions.anomaly_score) == 1


def test_grid_search_marks_best_of_four_candidates(spark, data_dir, training_rows):
    rows = to_pandas(training.forest_grid_search(spark, data_dir))
    assert list(zip(rows.num_trees, rows.max_depth)) == [
        (50, 5),
        (50, 10),
        (100, 5),
        (100, 10),
    ]
    assert (rows.training_rows == len(training_rows)).all()
    assert rows.mean_auc.between(0.95, 1).all()
    assert list(rows.index[rows.is_best]) == [rows.mean_auc.idxmax()]


def test_pressure_has_lowest_feature_importance(spark, data_dir):
    rows = to_pandas(training.forest_feature_importance(spark, data_dir)).set_index(
        "importance_rank"
    )
    assert rows.importance.sum() == pytest.approx(1)
    assert rows.importance.is_monotonic_decreasing
    assert rows.feature[4] == "pressure_avg_5m"


def test_forest_generalizes_to_holdout_windows(spark, data_dir, training_rows):
    rows = to_pandas(training.forest_holdout_predictions(spark, data_dir))
    assert len(rows) == len(training_rows)
    assert (rows.is_anomaly == (rows.anomaly_score > 0.5)).all()
    holdout_rows = rows[rows.split == "test"]
    assert roc_auc(holdout_rows.label, holdout_rows.anomaly_score) >= 0.95


def test_forest_generalizes_to_next_day(spark, data_dir, training_rows):
    rows = to_pandas(training.forest_last_day_backtest(spark, data_dir))
    assert len(rows) == (training_rows.window_start >= "2025-03-11 00:00Z").sum()
    assert roc_auc(rows.label, rows.anomaly_score) >= 0.9


def test_forest_generalizes_to_unseen_devices(spark, data_dir, training_rows):
    rows = to_pandas(training.forest_unseen_devices(spark, data_dir))
    assert len(rows) == len(training_rows)
    folds = rows[["device_id", "fold"]].drop_duplicates()
    assert folds.device_id.is_unique
    assert folds.fold.value_counts(normalize=True)[[0, 1, 2]].min() >= 0.15
    assert roc_auc(rows.label, rows.anomaly_score) >= 0.9


def fit_reference_odds_ratios(rows):
    features = rows[list(FEATURES)]
    x = (
        ((features - features.mean()) / features.std())
        .fillna(0)
        .assign(intercept=1)
        .to_numpy()
    )
    labels = rows.label.to_numpy()
    weights = 0.5 / np.bincount(labels)[labels]
    ridge = np.diag([0.01] * 4 + [0])
    beta = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * weights * p * (1 - p)) @ x + ridge
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - labels)) + ridge @ beta)
    return dict(zip([*FEATURES, "intercept"], np.exp(beta)))


def test_logistic_baseline_converges_to_reference_solution(
    spark, data_dir, training_rows
):
    ratios = dict(
        to_sorted_tuples(
            training.logistic_baseline(spark, data_dir), "term", "odds_ratio"
        )
    )
    assert ratios == pytest.approx(fit_reference_odds_ratios(training_rows), rel=1e-5)


def test_constant_feature_has_odds_ratio_of_one(spark):
    rows = [row | {"pressure_avg_5m": 101.3} for row in fleet_windows(300)]
    ratios = dict(
        to_sorted_tuples(
            baselines.compute_odds_ratios(make_labelled_windows(spark, rows)),
            "term",
            "odds_ratio",
        )
    )
    assert ratios["pressure_avg_5m"] == 1


def test_operating_mode_clusters_converge_to_local_optimum(spark, data_dir):
    finite_predicate = " AND ".join(f"isfinite({feature})" for feature in FEATURES)
    windows = to_pandas(
        run_sql(data_dir, f"FROM device_metrics WHERE {finite_predicate}")
    )
    modes = to_pandas(training.operating_mode_clusters(spark, data_dir))
    rows = windows.merge(modes, on=list(WINDOW_KEY))
    assert len(rows) == len(windows) == len(modes)
    assert rows.mode_no.value_counts()[[0, 1, 2]].is_monotonic_decreasing

    features = rows[list(FEATURES)]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(rows.mode_no).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == rows.mode_no).mean() >= 0.99
    assert (
        squared_distances[rows.index, rows.mode_no].sum()
        <= 0.8 * (points.to_numpy() ** 2).sum()
    )
