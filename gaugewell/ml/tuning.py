"""Tune the forest size by cross-validation and evaluate the best model on held-out windows.

As with `CrossValidator`, every candidate is fitted on every fold. Here, however, the fits run
concurrently within a memory budget, and per-fold results are retained.
"""

from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugewell.functions.numbers import SEED
from gaugewell.ml.evaluation import evaluate_scores, cumulative_label_counts
from gaugewell.ml.forest import ForestSize
from gaugewell.ml.learning import (
    MAX_TRAINING_ROWS,
    CacheBudget,
    FittedForest,
    fit_forest,
    max_concurrent_fits,
    run_concurrently,
    prepare_training_examples,
)
from gaugewell.ml.training_set import LabelCounts, count_labels, assign_fold, with_split
from gaugewell.schemas import WINDOW_KEY

# Each candidate's ROC AUC per fold, or None where it is undefined.
FoldAucs = dict[ForestSize, list[float | None]]


@dataclass(frozen=True)
class ParamGrid:
    """The hyperparameter grid and cross-validation settings."""

    tree_counts: tuple[int, ...] = (50, 100)
    depths: tuple[int, ...] = (5, 10)
    folds: int = 3
    seed: int = SEED

    def sizes(self) -> list[ForestSize]:
        """Return all candidate forest sizes in ascending order."""
        return sorted(
            ForestSize(*size) for size in product(self.tree_counts, self.depths)
        )


@dataclass(frozen=True)
class TunedForest:
    """The best forest, every candidate's cross-validation scores, and the test set metrics."""

    forest: FittedForest
    label_counts: LabelCounts
    fold_aucs: FoldAucs
    test_results: dict[str, float | None]

    @property
    def mean_aucs(self) -> dict[ForestSize, float | None]:
        """Each candidate's mean ROC AUC across folds."""
        return {size: _mean(aucs) for size, aucs in self.fold_aucs.items()}


def tune_forest(
    labelled_df: DataFrame,
    grid: ParamGrid = ParamGrid(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> TunedForest:
    """Cross-validate the grid on the train split, then refit the best candidate on that split.

    `max_training_rows` limits only the training data; label counts and test metrics are unsampled.
    Ties go to the smaller forest. A fold missing a class has no ROC AUC and is excluded from the
    mean. Raises `MissingLabelError` unless the input contains both classes.
    """
    counts = count_labels(labelled_df)
    split_df = with_split(labelled_df, grid.seed)
    examples = prepare_training_examples(
        split_df.filter(col("split") == "train"), counts, max_training_rows
    )
    rows = examples.count()
    budget = CacheBudget(examples.sparkSession)
    fold_aucs = _cross_validate(examples, rows, grid, budget)
    best_size = max(grid.sizes(), key=lambda size: _mean(fold_aucs[size]) or 0)
    forest = fit_forest(
        examples, best_size, grid.seed, budget.caches_node_ids(rows, best_size)
    )
    test_scores = forest.with_score(split_df.filter(col("split") == "test"))
    test_results = (
        evaluate_scores(cumulative_label_counts(test_scores)).first().asDict()
    )
    return TunedForest(forest, counts, fold_aucs, test_results)


def _cross_validate(
    examples: DataFrame, rows: int, grid: ParamGrid, budget: CacheBudget
) -> FoldAucs:
    spark = examples.sparkSession
    rows_per_fit = rows * (grid.folds - 1) // grid.folds
    folds_df = examples.withColumn(
        "fold", assign_fold(WINDOW_KEY, grid.folds, grid.seed)
    )
    has_both_labels = dict(
        folds_df.groupBy("fold").agg(F.min("label") < F.max("label")).collect()
    )

    def evaluate_trial(trial: tuple[ForestSize, int]) -> float | None:
        size, fold = trial
        if len(has_both_labels) < 2 or not has_both_labels.get(fold):
            return None
        with budget.taken(rows_per_fit, size) as cache_node_ids:
            forest = fit_forest(
                folds_df.filter(col("fold") != fold), size, grid.seed, cache_node_ids
            )
        validation_scores = forest.with_score(folds_df.filter(col("fold") == fold))
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="anomaly_score", numBins=0
        )
        return evaluator.evaluate(validation_scores)

    trials = list(product(reversed(grid.sizes()), range(grid.folds)))
    max_workers = max_concurrent_fits(spark, rows_per_fit, max(grid.tree_counts))
    aucs = dict(
        zip(trials, run_concurrently(spark, evaluate_trial, trials, max_workers))
    )
    return {
        size: [aucs[size, fold] for fold in range(grid.folds)] for size in grid.sizes()
    }


def _mean(aucs: list[float | None]) -> float | None:
    valid_aucs = [auc for auc in aucs if auc is not None]
    # Round so that floating-point summation order cannot break ties or push the mean above 1.
    return round(fmean(valid_aucs), 12) if valid_aucs else None
