"""Tests that deep forest fits cache node IDs when memory allows, without changing the results."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.ml.classification import RandomForestClassifier

from gaugewell.ml import learning
from gaugewell.ml.forest import ForestSize
from gaugewell.ml.training_set import count_labels, build_labelled_windows
from gaugewell.ml.tuning import ParamGrid, tune_forest
from gaugewell.plans import flows
from gaugewell.plans.training import TrainingSettings, train_champion
from gaugewell.schemas import MQTT_MESSAGE, TOPIC_RECORD, WINDOW_METRICS
from gaugewell.sources.folders import FolderTable
from gaugewell.sources.topics import FolderTopic
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import at, fleet_windows, messages, payload, records, table

DEEP_TREE_GRID = ParamGrid(tree_counts=(5,), depths=(10,), folds=2)


@pytest.fixture
def gold(spark):
    return table(spark, WINDOW_METRICS, fleet_windows(600))


@pytest.fixture
def cached(monkeypatch):
    """Record the `cacheNodeIds` setting of each random forest fit."""
    cache_flags = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(estimator, df):
        cache_flags.append(estimator.getCacheNodeIds())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    return cache_flags


def shaking(start_minute):
    """Generate one hour of synthetic (minute, device, vibration) readings."""
    vibration_levels = [("calm", 1.0), ("shaking", 9.0)]
    return [
        (minute, *level)
        for minute in range(start_minute, start_minute + 60)
        for level in vibration_levels
    ]


def test_tuning_results_match_with_and_without_node_id_cache(gold, cached, monkeypatch):
    labelled_df = build_labelled_windows(gold, at(0))
    with_cache = tune_forest(labelled_df, DEEP_TREE_GRID)
    monkeypatch.setattr(learning, "_DRAWS_PER_CORE", 1)
    without_cache = tune_forest(labelled_df, DEEP_TREE_GRID)
    assert cached == [True] * 3 + [False] * 3

    def collect_scores(tuning_result):
        scored_df = tuning_result.forest.with_score(labelled_df)
        return sorted(
            to_sorted_tuples(scored_df, "device_id", "window_start", "anomaly_score")
        )

    assert collect_scores(with_cache) == collect_scores(without_cache)
    assert with_cache.fold_aucs == {
        size: pytest.approx(aucs, abs=1e-12)
        for size, aucs in without_cache.fold_aucs.items()
    }


def test_single_fit_caches_node_ids_only_for_deep_trees(gold, cached):
    labelled_df = build_labelled_windows(gold, at(0))
    for depth in (5, 10):
        learning.train_weighted_forest(
            labelled_df, count_labels(labelled_df), ForestSize(5, depth)
        )
    assert cached == [False, True]


def test_deep_fit_blocks_on_cache_budget_while_shallow_fit_proceeds(spark):
    budget = learning.CacheBudget(spark)

    def fit(depth):
        with budget.taken(800_000, ForestSize(100, depth)) as cache_node_ids:
            return cache_node_ids

    with ThreadPoolExecutor() as pool:
        with pytest.raises(RuntimeError), budget.taken(800_000, ForestSize(100, 10)):
            deep_future = pool.submit(fit, 10)
            shallow_future = pool.submit(fit, 5)
            assert shallow_future.result(timeout=30) is False
            assert not wait([deep_future], timeout=0.2).done
            raise RuntimeError("a failed fit gives its room back too")
        assert deep_future.result(timeout=30) is True


def test_champion_trained_with_node_id_cache_round_trips_through_registry(
    gold, warehouse, cached
):
    settings = TrainingSettings(grid=DEEP_TREE_GRID)
    _, tuning_result = train_champion(gold, warehouse, settings, at(0))
    assert cached == [True] * 3
    loaded_model = warehouse.registry.load(settings.model_name)
    assert_rows_equal(
        loaded_model.with_score(gold), tuning_result.forest.with_score(gold)
    )
    assert to_sorted_tuples(warehouse.training_runs.read(), "auc") == [
        (tuning_result.test_results["auc"],)
    ]


def test_messages_to_dashboard_caches_node_ids(spark, warehouse, cached):
    bodies = [
        payload(minute, device_id=device, vibration=v).encode()
        for minute, device, v in shaking(0)
    ]
    mqtt_messages = [
        m | {"payload": body} for m, body in zip(messages(["sensors/a"] * 120), bodies)
    ]
    broker = FolderTable(spark, warehouse.folder("broker"), MQTT_MESSAGE)
    broker.append(table(spark, MQTT_MESSAGE, mqtt_messages))
    flows.messages_to_dashboard(
        broker, warehouse, TrainingSettings(grid=DEEP_TREE_GRID), at(60)
    )
    assert cached == [True] * 3
    assert warehouse.scores.read().count() == warehouse.read_gold().dropna().count() > 0


def test_scheduled_job_caches_and_unpersists_node_ids_on_each_run(
    spark, warehouse, cached
):
    topic = FolderTopic(spark, warehouse.folder("enriched"))
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    for start_minute in (0, 60):
        payloads = (
            payload(
                minute, "event_time", device_id=device, vibration=v, risk_score=v / 10
            )
            for minute, device, v in shaking(start_minute)
        )
        topic.append(
            table(spark, TOPIC_RECORD, records(payloads, first_offset=2 * start_minute))
        )
        flows.run_scheduled_job(
            topic,
            warehouse,
            TrainingSettings(grid=DEEP_TREE_GRID),
            at(start_minute + 60),
        )
        assert set(get_persistent_rdds()) <= initial_rdd_ids
    assert cached == [True] * 6
