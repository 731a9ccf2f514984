"""Tests for champion/challenger evaluation, model release and rollback."""

import json

import pytest

from gaugewell.cli import main
from gaugewell.ml.tuning import ParamGrid
from gaugewell.plans import releases
from gaugewell.plans.training import TrainingSettings
from gaugewell.queries import common_sql, training
from gaugewell.schemas import MODEL_NODE, MODEL_VERSION, SCORED_WINDOW, WINDOW_METRICS
from tests.comparing import (
    assert_rows_equal,
    to_pandas,
    roc_auc,
    run_sql,
    to_sorted_tuples,
)
from tests.rows import MINUTES_PER_DAY, at, stump, table, version, window

SMALL_GRID = ParamGrid(tree_counts=(10,), depths=(4,), folds=2)
DEV, PROD = (TrainingSettings(env, grid=SMALL_GRID) for env in ("dev", "prod"))


def adopt(spark, warehouse, versions, nodes):
    prod_versions = [row | {"model_name": PROD.model_name} for row in versions]
    warehouse.registry.adopt(
        table(spark, MODEL_VERSION, prod_versions), table(spark, MODEL_NODE, nodes)
    )


def aliases(warehouse):
    return dict(
        to_sorted_tuples(warehouse.registry.versions.read(), "model_version", "aliases")
    )


@pytest.mark.parametrize(("feature_no", "champion_auc"), [(2, 1.0), (3, 0.5)])
def test_challenger_is_promoted_only_if_strictly_better(
    spark, warehouse, feature_no, champion_auc
):
    adopt(
        spark, warehouse, [version(7, "champion", "audited")], stump(feature_no, 5.0, 7)
    )
    vibrations = [1.0, 2.0, 9.0] * 90
    rows = [
        window(minute=10 * n, vib_avg_5m=v, risk_max_5m=v / 10)
        for n, v in enumerate(vibrations)
    ]
    releases.challenge_champion(
        table(spark, WINDOW_METRICS, rows), warehouse, PROD, at(2 * MINUTES_PER_DAY)
    )

    promoted = champion_auc < 1
    challenge_log = to_sorted_tuples(
        warehouse.challenges.read(), "champion_auc", "challenger_auc", "promoted"
    )
    assert challenge_log == [(champion_auc, 1.0, promoted)]
    new_aliases = {"7": ["audited"], "8": ["champion"]}
    old_aliases = {"7": ["champion", "audited"], "8": []}
    assert aliases(warehouse) == (new_aliases if promoted else old_aliases)
    ((candidates,),) = to_sorted_tuples(warehouse.training_runs.read(), "candidates")
    assert json.loads(candidates)[0]["fold_aucs"] == pytest.approx([1, 1])


def test_promotion_decision_matches_returned_scores(spark, data_dir):
    rows = to_pandas(training.promote_if_better(spark, data_dir, settings=PROD))
    last_day_sql = f"FROM {common_sql.TRAINING_ROWS} WHERE window_start >= '2025-03-11'"
    assert len(rows) == run_sql(data_dir, last_day_sql).num_rows
    aucs = [
        roc_auc(rows.label, rows[f"{role}_score"])
        for role in ("champion", "challenger")
    ]
    assert [rows.champion_auc[0], rows.challenger_auc[0]] == pytest.approx(aucs)
    assert aucs[1] >= 0.9 and rows.promoted[0] == (aucs[1] > aucs[0])


def test_released_model_reproduces_training_scores_in_prod(spark, data_dir):
    rows = to_pandas(training.release_model_to_prod(spark, data_dir, settings=DEV))
    scorable_sql = f"FROM device_metrics WHERE {common_sql.IS_SCORABLE}"
    assert len(rows) == run_sql(data_dir, scorable_sql).num_rows
    assert rows.anomaly_score.between(0, 1).all()
    assert (rows.trained_score - rows.anomaly_score).abs().max() < 1e-12
    latest_versions_sql = (
        "SELECT model_name, max(model_version::BIGINT) FROM model_versions GROUP BY ALL"
    )
    latest_versions = dict(to_sorted_tuples(run_sql(data_dir, latest_versions_sql)))
    assert rows.dev_version[0] == latest_versions[DEV.model_name] + 1
    assert rows.prod_version[0] == latest_versions[PROD.model_name] + 1


def test_rollback_skips_versions_without_trees_and_fails_at_earliest_version(
    spark, warehouse
):
    versions = [version(9, "canary"), version(10), version(11, "champion"), version(12)]
    nodes = [*stump(2, 0.5, 9), *stump(2, 5.0, 11), *stump(2, 5.0, 12)]
    adopt(spark, warehouse, versions, nodes)
    warehouse.scores.append(
        table(spark, SCORED_WINDOW, [window(), window("fan", scored_at=at(5))])
    )
    command = ["rollback", "prod", at(5).isoformat(), "--root", warehouse.root, "--now"]
    main([*command, at(9).isoformat()])
    with pytest.raises(LookupError, match="no earlier version"):
        main([*command, at(10).isoformat()])

    assert aliases(warehouse) == {
        "9": ["canary", "champion"],
        "10": [],
        "11": [],
        "12": [],
    }
    rescored_row = window("fan", is_anomaly=1, anomaly_score=0.9, scored_at=at(9))
    assert_rows_equal(
        warehouse.scores.read(), table(spark, SCORED_WINDOW, [window(), rescored_row])
    )
