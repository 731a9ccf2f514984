"""Train class-weighted random forests on labelled windows with Spark ML."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Condition
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, coalesce, col, floor, get, lit

from gaugewell.functions.numbers import SEED, uniform
from gaugewell.ml.forest import ForestSize
from gaugewell.ml.training_set import LabelCounts, MissingLabelError
from gaugewell.schemas import FEATURES, WINDOW_KEY
from gaugewell.sources.shared import truncate_lineage

# At this size a depth-10 tree has a few thousand windows per leaf, so more data adds little.
MAX_TRAINING_ROWS = 5_000_000

# Each task has a fixed overhead: it receives all trees and returns a histogram per active node. So
# fill one wave with small tasks, then grow them, and add another wave only once they are large.
_SMALL_TASK_ROWS = 20_000
_LARGE_TASK_ROWS = 250_000
_TASKS_PER_WAVE = 12

# A running fit caches a bootstrap sample count per tree and window. This many take about 500 MB.
_DRAWS_PER_CORE = 100_000_000

# Without the node ID cache, a fit traverses each tree from the root for every window at every
# level. The model is the same either way. The cache pays off for deep trees, but Spark retains it
# for three levels, so the fit needs several times the memory of its bootstrap counts.
_DEEP_TREE_LEVELS = 8
_NODE_ID_CACHE_FACTOR = 3.5

# The subset of columns read from the node table of a saved Spark ML forest.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >
"""

# Matches a split in `toDebugString`, capturing the feature index and full-precision threshold.
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class FittedForest:
    """A fitted Spark ML pipeline that maps the four feature columns to `probability`."""

    model: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the forest that `save` wrote to `path`."""
        return cls(PipelineModel.read().session(spark).load(path))

    @property
    def size(self) -> ForestSize:
        """The hyperparameters used to fit the forest."""
        classifier = self.model.stages[-1]
        return ForestSize(classifier.getNumTrees, classifier.getMaxDepth())

    def with_score(self, rows: DataFrame, name: str = "anomaly_score") -> DataFrame:
        """Add the probability of label 1 as a column. Features must not be null or NaN."""
        score = vector_to_array("probability")[1].alias(name)
        return self.model.transform(rows).select(*rows.columns, score)

    def thresholds(self) -> dict[str, list[float]]:
        """Return each feature's distinct split thresholds in ascending order."""
        classifier = self.model.stages[-1]
        splits = _SPLIT_PATTERN.findall(classifier.toDebugString)
        if 2 * len(splits) + classifier.getNumTrees != classifier.totalNumNodes:
            raise ValueError(
                "the forest has splits that are not described by a threshold"
            )
        return {
            name: sorted(
                {float(value) for feature, value in splits if int(feature) == index}
            )
            for index, name in enumerate(FEATURES)
        }

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Save the `PipelineModel` to a new directory and return its trees as node rows."""
        self.model.save(path)
        nodes = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
            f"{path}/stages/1_*/data"
        )
        return nodes.select("treeID", "nodeData.*").select(
            col("treeID").alias("tree_no"),
            col("id").alias("node_no"),
            col("split.featureIndex").alias("feature_no"),
            coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
                "threshold"
            ),
            col("leftChild").alias("left_no"),
            col("rightChild").alias("right_no"),
            get("impurityStats", 0).alias("weight_0"),
            get("impurityStats", 1).alias("weight_1"),
        )


class CacheBudget:
    """Cache memory budget shared by concurrent fits. A fit that exceeds the budget runs alone."""

    def __init__(self, spark: SparkSession) -> None:
        self._whole = self._free = _cache_capacity(spark)
        self._freed = Condition()

    def caches_node_ids(self, rows: int, size: ForestSize) -> bool:
        """Return whether caching node IDs would speed up this fit and stay within the budget."""
        required = _NODE_ID_CACHE_FACTOR * rows * size.num_trees
        return size.max_depth >= _DEEP_TREE_LEVELS and required <= self._whole

    @contextmanager
    def taken(self, rows: int, size: ForestSize) -> Iterator[bool]:
        """Wait for cache capacity and reserve it until exit; yields `caches_node_ids`."""
        cache_node_ids = self.caches_node_ids(rows, size)
        required = math.ceil(
            rows * size.num_trees * (_NODE_ID_CACHE_FACTOR if cache_node_ids else 1)
        )
        reservation = min(required, self._whole)
        with self._freed:
            self._freed.wait_for(lambda: reservation <= self._free)
            self._free -= reservation
        try:
            yield cache_node_ids
        finally:
            with self._freed:
                self._free += reservation
                self._freed.notify_all()


def prepare_training_examples(
    labelled_df: DataFrame,
    counts: LabelCounts,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Add the class `weight` from `counts` and materialize the windows for reuse across fits.

    Larger inputs are downsampled to about `max_training_rows` using a hash of the window key.
    """
    row_count = labelled_df.count()
    if not row_count:
        raise MissingLabelError("there are no windows to learn from")
    sampled_df = labelled_df.filter(
        uniform(lit("sample"), *WINDOW_KEY) * row_count < max_training_rows
    )
    label = col("label").alias("label", metadata={"ml_attr": {"type": "binary"}})
    examples = sampled_df.select(
        *WINDOW_KEY, *FEATURES, label, counts.class_weight().alias("weight")
    )
    return truncate_lineage(
        _repartition_examples(examples, min(row_count, max_training_rows))
    )


def fit_forest(
    examples: DataFrame,
    size: ForestSize,
    seed: int = SEED,
    cache_node_ids: bool = False,
) -> FittedForest:
    """Fit a forest on the output of `prepare_training_examples`, or a subset of it.

    `cache_node_ids` trades memory for speed and does not affect the model; see `CacheBudget`.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = RandomForestClassifier(
        numTrees=size.num_trees,
        maxDepth=size.max_depth,
        weightCol="weight",
        cacheNodeIds=cache_node_ids,
        # Lost node IDs can be recomputed from the materialized examples, so skip checkpointing.
        checkpointInterval=-1,
        seed=seed,
    )
    model = Pipeline(stages=[assembler, classifier]).fit(examples)
    # The training summary references the session, which would be serialized with each scoring task.
    model.stages[-1]._java_obj.setSummary(
        examples.sparkSession._jvm.scala.Option.empty()
    )
    return FittedForest(model)


def train_weighted_forest(
    labelled_df: DataFrame, counts: LabelCounts, size: ForestSize
) -> FittedForest:
    """Train a forest on labelled windows, using class weights from `counts`."""
    examples = prepare_training_examples(labelled_df, counts)
    cache_node_ids = CacheBudget(examples.sparkSession).caches_node_ids(
        examples.count(), size
    )
    return fit_forest(examples, size, cache_node_ids=cache_node_ids)


def max_concurrent_fits(spark: SparkSession, rows: int, num_trees: int) -> int:
    """Return how many concurrent fits the cache can hold without node IDs; at least one."""
    return max(1, _cache_capacity(spark) // max(1, rows * num_trees))


def run_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int | None = None,
) -> list[R]:
    """Run `func` on each item as independent Spark jobs, using up to `max_workers` threads."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _cache_capacity(spark: SparkSession) -> int:
    return _DRAWS_PER_CORE * spark.sparkContext.defaultParallelism


def _repartition_examples(examples: DataFrame, rows: int) -> DataFrame:
    # Partitioning and row order affect bootstrap sampling, so both must depend only on the data.
    num_partitions = math.ceil(rows / _SMALL_TASK_ROWS)
    sort_keys = []
    if num_partitions > _TASKS_PER_WAVE:
        num_partitions = _TASKS_PER_WAVE * math.ceil(
            rows / (_TASKS_PER_WAVE * _LARGE_TASK_ROWS)
        )
        # Similar windows reach the same nodes, so sorting them together improves CPU cache locality.
        sort_keys = ["label", *(floor(6 * asinh(name)) for name in FEATURES)]
    return examples.repartition(num_partitions, *WINDOW_KEY).sortWithinPartitions(
        *sort_keys, *WINDOW_KEY
    )
