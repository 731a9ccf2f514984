"""Tests for random forest training, scoring from saved trees, and the model registry."""

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from gaugewell.ml.forest import Forest, ForestSize
from gaugewell.ml.learning import (
    FittedForest,
    train_weighted_forest,
    prepare_training_examples,
)
from gaugewell.ml.monitoring import compare_versions
from gaugewell.ml.registry import Promotion, load_forest
from gaugewell.ml.scoring import explain_flagged, report_unscorable, score_windows
from gaugewell.ml.training_set import count_labels, build_labelled_windows
from gaugewell.schemas import FEATURES, MODEL_NODE, MODEL_VERSION, WINDOW_METRICS
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import INF, NAN, at, fleet_windows, stump, table, version, window

FOREST_SIZE = ForestSize(num_trees=12, max_depth=5)


def make_labelled_windows(spark, rows):
    return build_labelled_windows(table(spark, WINDOW_METRICS, rows), at(0))


@pytest.fixture(scope="module")
def examples(spark):
    return make_labelled_windows(spark, fleet_windows(3000))


@pytest.fixture(scope="module")
def unseen(spark):
    return make_labelled_windows(spark, fleet_windows(1000, seed=2))


@pytest.fixture(scope="module")
def forest(examples):
    return train_weighted_forest(examples, count_labels(examples), FOREST_SIZE)


def test_saved_pipeline_and_node_table_match_fitted_forest_scores(
    spark, forest, unseen, tmp_path
):
    path = str(tmp_path / "model")
    expected = forest.with_score(unseen)
    assert_rows_equal(
        Forest.load(forest.save(spark, path)).with_score(unseen), expected
    )
    predictions = PipelineModel.load(path).transform(unseen)
    score = vector_to_array("probability")[1].alias("anomaly_score")
    assert_rows_equal(predictions.select(*unseen.columns, score), expected)


def test_training_is_independent_of_partitioning_and_row_order(
    examples, forest, unseen
):
    shuffled = examples.repartition(7).sortWithinPartitions("temp_std_5m")
    retrained = train_weighted_forest(shuffled, count_labels(examples), FOREST_SIZE)
    assert_rows_equal(retrained.with_score(unseen), forest.with_score(unseen))


def test_downsamples_only_above_max_training_rows(examples):
    label_counts = count_labels(examples)
    assert (
        prepare_training_examples(
            examples, label_counts, max_training_rows=3000
        ).count()
        == 3000
    )
    assert (
        900
        < prepare_training_examples(
            examples, label_counts, max_training_rows=1000
        ).count()
        < 1100
    )


def test_larger_training_set_increases_partition_size_not_count(spark, examples):
    device_id = concat_ws("-", "device_id", "id")
    large_df = spark.range(100).crossJoin(examples).withColumn("device_id", device_id)
    label_counts = count_labels(large_df)

    def get_partition_stats(windows):
        prepared = prepare_training_examples(windows, label_counts)
        row_hash = xxhash64(monotonically_increasing_id(), *prepared.columns).alias(
            "place"
        )
        hashed = prepared.select(spark_partition_id().alias("task"), row_hash)
        return sorted(
            hashed.groupBy("task").agg(count("*"), bit_xor("place")).collect()
        )

    partition_stats = get_partition_stats(large_df)
    sizes = [size for _, size, _ in partition_stats]
    assert sum(sizes) == 300_000
    assert sizes == pytest.approx([25_000] * 12, rel=0.05)
    assert get_partition_stats(large_df.repartition(7)) == partition_stats


def test_node_id_caching_is_disabled_and_does_not_affect_scores(
    examples, forest, unseen
):
    assembler, rf_model = forest.model.stages
    assert not rf_model.getCacheNodeIds()
    caching_classifier = RandomForestClassifier(
        numTrees=FOREST_SIZE.num_trees,
        maxDepth=FOREST_SIZE.max_depth,
        weightCol="weight",
        cacheNodeIds=True,
        seed=rf_model.getSeed(),
    )
    prepared = prepare_training_examples(examples, count_labels(examples))
    reference_forest = FittedForest(
        Pipeline(stages=[assembler, caching_classifier]).fit(prepared)
    )
    assert_rows_equal(forest.with_score(unseen), reference_forest.with_score(unseen))


def test_register_rejects_forest_with_empty_bootstrap_sample(spark, warehouse):
    two_windows = make_labelled_windows(
        spark, [window(), window("fan", vib_avg_5m=9.0, risk_max_5m=0.9)]
    )
    degenerate_forest = train_weighted_forest(
        two_windows, count_labels(two_windows), ForestSize(100, 2)
    )
    with pytest.raises(ValueError, match="without training weight"):
        warehouse.registry.register("forest", degenerate_forest, "dev", test_auc=None)
    assert not warehouse.registry.versions.exists()


def test_scoring_accepts_infinite_features_and_skips_null_or_nan(spark):
    forest = Forest.load(table(spark, MODEL_NODE, stump(feature_no=2, threshold=5.0)))
    rows = [
        window(str(value), vib_avg_5m=value, risk_max_5m=None)
        for value in (5.0, INF, NAN)
    ]
    metrics = table(spark, WINDOW_METRICS, [*rows, window(temp_std_5m=None)])
    scored = score_windows(metrics, forest).select(
        "device_id", "is_anomaly", "anomaly_score"
    )
    assert_rows_equal(scored, [("5.0", 0, 0.1), ("inf", 1, 0.9)])
    assert report_unscorable(metrics) == 2
    assert_rows_equal(
        explain_flagged(metrics, forest),
        [("inf", at(0), at(5), 0.9, 0.5, 0, 0, 0.4, 0)],
    )
    assert forest.importances() == dict(zip(FEATURES, [0, 0, 1, 0]))


@pytest.mark.parametrize(
    ("listed", "complaint"),
    [
        (version(1, "ex-champion"), "has the alias"),
        (version(2, "champion"), "trees are missing"),
    ],
)
def test_load_forest_requires_champion_with_saved_trees(spark, listed, complaint):
    versions = table(spark, MODEL_VERSION, [listed])
    nodes = table(spark, MODEL_NODE, stump(0, 1.0))
    with pytest.raises(LookupError, match=complaint):
        load_forest(versions, nodes, "forest")


def test_compare_versions_handles_missing_champion_and_empty_input(spark):
    versions = table(spark, MODEL_VERSION, [version(1), version(2, "champion")])
    nodes = table(spark, MODEL_NODE, stump(0, 1.0))
    comparison = compare_versions(
        make_labelled_windows(spark, []), versions, nodes, "forest"
    )
    assert_rows_equal(comparison, [(1, False, 0, 0, 0, 0, None, None)])


def test_registry_increments_version_and_reassigns_only_champion_alias(
    spark, warehouse, forest, unseen
):
    registry = warehouse.registry
    existing_versions = [
        version(9, "canary", test_auc=0.99),
        version(10, "champion", "audited"),
        version(50, model_name="Forest"),
    ]
    registry.adopt(table(spark, MODEL_VERSION, existing_versions))
    assert registry.register("forest", forest, "dev", test_auc=0.9) == 11

    registry.promote("forest")
    aliases = dict(
        to_sorted_tuples(registry.versions.read(), "model_version", "aliases")
    )
    assert aliases == {"9": ["canary"], "10": ["audited"], "11": ["champion"], "50": []}
    assert_rows_equal(
        registry.load("forest").with_score(unseen), forest.with_score(unseen)
    )
    ((schema,),) = to_sorted_tuples(
        registry.versions.read().select("input_schema").dropna()
    )
    assert tuple(field["name"] for field in json.loads(schema)["fields"]) == FEATURES

    assert to_sorted_tuples(registry.promote("forest"), "moved") == [(False,)]
    assert to_sorted_tuples(
        registry.promote("forest", Promotion.BEST_AUC), "champion_version"
    ) == [(9,)]
    with pytest.raises(LookupError, match="no version"):
        registry.promote("unknown")
