"""Tests comparing exact evaluation metrics with their definitions, using scores with many ties."""

import random
from statistics import fmean

import pytest

from gaugewell.ml import evaluation, monitoring
from gaugewell.schemas import METRICS, SCORED_WINDOW, WINDOW_METRICS
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import MINUTES_PER_DAY, INF, NAN, at, table, window


@pytest.fixture(scope="module")
def scores_by_label():
    rng = random.Random(4)
    return [
        [
            rng.choice([0.0, 0.5, 1.0, round(rng.random() ** exponent, 2)])
            for _ in range(150)
        ]
        for exponent in (2, 0.5)
    ]


def make_labelled_scores(spark, scores_by_label, *extra_rows):
    rows = [
        window(risk_max_5m=float(label), anomaly_score=score)
        for label, scores in enumerate(scores_by_label)
        for score in scores
    ]
    return evaluation.label_scores(table(spark, SCORED_WINDOW, [*rows, *extra_rows]))


def test_roc_auc_equals_fraction_of_correctly_ranked_pairs(spark, scores_by_label):
    def compute_auc(negatives, positives):
        return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)

    negatives, positives = scores_by_label
    labelled_df = make_labelled_scores(
        spark, scores_by_label, window(minute=MINUTES_PER_DAY), window(risk_max_5m=None)
    )
    assert_rows_equal(
        evaluation.roc_area_by_day(labelled_df),
        [
            ("2025-03-09", 150, 150, compute_auc(negatives, positives)),
            ("2025-03-10", 0, 1, None),
            ("all", 150, 151, compute_auc([*negatives, 0.1], positives)),
        ],
    )


def test_threshold_curve_groups_tied_scores(spark, scores_by_label):
    def compute_curve_point(threshold):
        fp, tp = (
            sum(score >= threshold for score in scores) for scores in scores_by_label
        )
        return threshold, tp, fp, tp / (tp + fp), tp / 150, fp / 150

    curve_df = evaluation.threshold_curve(make_labelled_scores(spark, scores_by_label))
    assert_rows_equal(
        curve_df,
        [compute_curve_point(threshold) for threshold in set().union(*scores_by_label)],
    )


def test_empty_input_still_returns_overall_row(spark):
    empty_df = make_labelled_scores(spark, [])
    assert_rows_equal(evaluation.roc_area_by_day(empty_df), [("all", 0, 0, None)])
    assert_rows_equal(
        evaluation.confusion_by_day(empty_df), [("all", 0, 0, 0, 0, 0.0, 0.0, 0.0)]
    )


def test_feature_drift_equals_kolmogorov_smirnov_statistic(spark, scores_by_label):
    baseline, recent = scores_by_label
    rows = [
        window(minute=minute, vib_avg_5m=value, temp_std_5m=None)
        for minute, values in [
            (-8 * MINUTES_PER_DAY, [9.0]),
            (-MINUTES_PER_DAY - 6, baseline),
            (-MINUTES_PER_DAY - 5, recent),
        ]
        for value in [*values, NAN, INF]
    ]
    cumulative_diffs = (
        sum(v <= x for v in baseline) - sum(v <= x for v in recent)
        for x in baseline + recent
    )
    drift_df = monitoring.feature_drift(table(spark, WINDOW_METRICS, rows), at(0))
    stats_by_metric = {metric: stats for metric, *stats in to_sorted_tuples(drift_df)}

    assert set(stats_by_metric) == set(METRICS)
    expected = [
        150,
        150,
        fmean(baseline),
        fmean(recent),
        max(map(abs, cumulative_diffs)) / 150,
    ]
    assert stats_by_metric["vib_avg_5m"] == pytest.approx(expected)
    assert stats_by_metric["temp_std_5m"] == [0, 0, None, None, None]
