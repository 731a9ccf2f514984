"""Simple baseline models for comparison with the forest model and its label."""

import logging
import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    stddev_samp,
    struct,
)

from gaugewell.functions.logic import all_of
from gaugewell.functions.numbers import SEED, is_finite
from gaugewell.ml.training_set import with_class_weight
from gaugewell.operators.frames import literal_rows
from gaugewell.schemas import DOUBLE, FEATURES, STRING, WINDOW_KEY, build_schema

log = logging.getLogger(__name__)

_TERM_SCHEMA = build_schema(
    term=STRING, feature_mean=DOUBLE, feature_std=DOUBLE, odds_ratio=DOUBLE
)
# Poor initialization can leave a cluster empty or with only a few outliers; retry with a new seed.
_CLUSTERING_ATTEMPTS = 4
_ACCEPTABLE_VARIANCE_RATIO = 0.75


class _FeatureScale(NamedTuple):
    feature_mean: float | None = None
    feature_std: float | None = None


def compute_odds_ratios(labelled: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Compute each feature's odds ratio per standard deviation.

    Fits a class-weighted logistic regression that minimizes the mean log loss plus `l2_penalty`
    times the sum of squared coefficients.
    """
    examples, scales = _standardize_features(with_class_weight(labelled))
    estimator = LogisticRegression(
        weightCol="class_weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
    )
    model = estimator.fit(examples)
    terms = [
        *zip(FEATURES, scales, model.coefficients),
        ("intercept", _FeatureScale(), model.intercept),
    ]
    rows = [
        {"term": term, **scale._asdict(), "odds_ratio": math.exp(coefficient)}
        for term, scale, coefficient in terms
    ]
    return literal_rows(labelled.sparkSession, rows, _TERM_SCHEMA)


def cluster_operating_modes(
    metrics: DataFrame, num_modes: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign each window with finite features to a k-means cluster; `mode_no` 0 is the largest."""
    windows = metrics.filter(all_of(map(is_finite, FEATURES)))
    examples, scales = _standardize_features(windows)
    if scales[0].feature_mean is None:
        return windows.select(*WINDOW_KEY, lit(0).alias("mode_no"))

    total_variance = sum(bool(scale.feature_std) for scale in scales)
    models = []
    for attempt in range(_CLUSTERING_ATTEMPTS):
        models.append(
            KMeans(k=num_modes, seed=seed + attempt, maxIter=200, tol=1e-3).fit(
                examples
            )
        )
        if (
            _residual_variance(models[-1])
            <= _ACCEPTABLE_VARIANCE_RATIO * total_variance
        ):
            break
    else:
        log.warning(
            "no start gave %d clear modes; the best may have empty or loose ones",
            num_modes,
        )
    best_model = min(models, key=_residual_variance)
    sizes = best_model.summary.clusterSizes
    clusters_by_size = sorted(range(num_modes), key=lambda cluster: -sizes[cluster])
    mode_no = array_position(lit(clusters_by_size), col("prediction")) - 1
    return best_model.transform(examples).select(
        *WINDOW_KEY, mode_no.cast("int").alias("mode_no")
    )


def _residual_variance(model: KMeansModel) -> float:
    """Return the mean squared distance to the nearest centroid, or inf if any cluster is empty."""
    sizes = model.summary.clusterSizes
    return model.summary.trainingCost / sum(sizes) if all(sizes) else math.inf


def _standardize_features(windows: DataFrame) -> tuple[DataFrame, list[_FeatureScale]]:
    """Add a `features` vector of z-scores and return the scales. Constant features become 0."""
    stats = windows.select(*(struct(avg(name), stddev_samp(name)) for name in FEATURES))
    scales = [_FeatureScale(*pair) for pair in stats.first()]
    z_scores = [
        (col(name) - mean) / std if std else lit(0.0)
        for name, (mean, std) in zip(FEATURES, scales)
    ]
    return windows.withColumn("features", array_to_vector(array(*z_scores))), scales
