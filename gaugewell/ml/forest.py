"""Column expressions to score and explain windows with a forest stored as one row per tree node.

Spark ML cannot load such a table, and tens of thousands of nodes are too many for a CASE
expression, so tree traversal is vectorized in NumPy, level by level, over each Arrow batch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from gaugewell.schemas import DOUBLE, FEATURES, TREE_NODE, build_schema

LEAF = -1
# Every scoring task gets a copy of the forest, about 40 bytes per node. For scale, 100 full trees
# of depth 10 use a tenth of this limit.
MAX_NODES = 2_000_000

# Decision paths for a batch of windows in one tree: an array of node indices per level, root first.
Path = list[np.ndarray]


class ForestSize(NamedTuple):
    """A forest's tree count and maximum depth. Smaller forests sort first."""

    num_trees: int
    max_depth: int


class Scorer(Protocol):
    """Scoring interface for a forest backed by either node rows or a Spark ML model."""

    def with_score(self, rows: DataFrame, name: str = "anomaly_score") -> DataFrame:
        """Add the probability of label 1 as a column. Features must not be null or NaN."""

    def thresholds(self) -> dict[str, list[float]]:
        """Return each feature's distinct split thresholds in ascending order."""


@dataclass(frozen=True, eq=False)
class Forest:
    """A decision forest stored as node rows with the `TREE_NODE` schema.

    Traversal starts at node 0 and goes left when feature <= threshold. A node's value is the
    fraction of its training weight with label 1, and a window's score is its mean leaf value.
    """

    nodes: pd.DataFrame

    @classmethod
    def load(cls, nodes: DataFrame) -> Self:
        """Collect one forest's node rows to the driver; raises `LookupError` if there are none."""
        nodes_pdf = (
            nodes.select(TREE_NODE.names).limit(MAX_NODES + 1).toArrow().to_pandas()
        )
        if len(nodes_pdf) > MAX_NODES:
            raise ValueError(
                f"a forest of over {MAX_NODES} nodes is too large to send to tasks"
            )
        if nodes_pdf.empty:
            raise LookupError("the model's trees are missing")
        return cls(nodes_pdf.sort_values(["tree_no", "node_no"], ignore_index=True))

    def with_score(self, rows: DataFrame, name: str = "anomaly_score") -> DataFrame:
        """Add `score` as a column. Features must not be null or NaN."""
        return rows.withColumn(name, self.score())

    def thresholds(self) -> dict[str, list[float]]:
        """Return each feature's distinct split thresholds in ascending order."""
        splits = self.nodes[self.nodes.left_no != LEAF]
        return {
            name: np.unique(
                splits.threshold[splits.feature_no == feature_index]
            ).tolist()
            for feature_index, name in enumerate(FEATURES)
        }

    def score(self) -> Column:
        """Return the probability of label 1. Features must not be null or NaN."""
        traverse = self._walker()
        values = self._values()
        num_trees = self.nodes.tree_no.nunique()

        @pandas_udf(DOUBLE)
        def mean_leaf_value(*features: pd.Series) -> pd.Series:
            return pd.Series(
                sum(values[path[-1]] for path in traverse(features)) / num_trees
            )

        return mean_leaf_value(*FEATURES)

    def base_score(self) -> float:
        """Return the baseline score before any split: the mean value of the root nodes."""
        return float(self._values()[self.nodes.node_no == 0].mean())

    def contributions(self) -> Column:
        """Return a struct of per-feature score contributions, relative to the base score."""
        traverse = self._walker()
        values = self._values()
        num_trees = self.nodes.tree_no.nunique()
        split_features = self.nodes.feature_no.to_numpy()

        @pandas_udf(build_schema(**dict.fromkeys(FEATURES, DOUBLE)))
        def compute_contributions(*features: pd.Series) -> pd.DataFrame:
            totals = np.zeros((len(features[0]), len(features)))
            row_indices = np.arange(len(totals))
            for path in traverse(features):
                for parent, child in pairwise(path):
                    totals[row_indices, split_features[parent]] += (
                        values[child] - values[parent]
                    )
            return pd.DataFrame(totals / num_trees, columns=FEATURES)

        return compute_contributions(*FEATURES)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total decrease in Gini impurity."""
        _, children = self._links()
        impurity = 2 * self.nodes.weight_0.to_numpy() * self._values()
        splits = np.flatnonzero(self.nodes.left_no != LEAF)
        gains = np.maximum(impurity[splits] - impurity[children[splits]].sum(axis=1), 0)
        totals = np.bincount(
            self.nodes.feature_no.to_numpy()[splits], gains, len(FEATURES)
        )
        return dict(zip(FEATURES, (totals / (totals.sum() or 1)).tolist()))

    def _values(self) -> np.ndarray:
        return (
            self.nodes.weight_1 / (self.nodes.weight_0 + self.nodes.weight_1)
        ).to_numpy()

    def _links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the roots and of each node's children; a leaf points to itself."""
        nodes = self.nodes
        index = pd.MultiIndex.from_arrays([nodes.tree_no, nodes.node_no])

        def get_indices(child_no: pd.Series) -> np.ndarray:
            child_no = child_no.where(nodes.left_no != LEAF, nodes.node_no)
            return index.get_indexer(
                pd.MultiIndex.from_arrays([nodes.tree_no, child_no])
            )

        children = np.column_stack(
            [get_indices(nodes.left_no), get_indices(nodes.right_no)]
        )
        return np.flatnonzero(nodes.node_no == 0), children

    def _walker(self) -> Callable[[tuple[pd.Series, ...]], Iterator[Path]]:
        """Build a function that yields the decision paths of a feature batch, tree by tree.

        It captures only plain arrays, so executors can run it without this package installed.
        """
        roots, children = self._links()
        is_split = (self.nodes.left_no != LEAF).to_numpy()
        split_features = np.where(is_split, self.nodes.feature_no, 0).astype(np.intp)
        thresholds = self.nodes.threshold.to_numpy()
        next_node = children.ravel()
        # Every index is in range, and clipping is faster than bounds checking.
        take = partial(np.take, mode="clip")

        def traverse(features: tuple[pd.Series, ...]) -> Iterator[Path]:
            flat = np.column_stack(features).ravel()
            offsets = np.arange(0, len(flat), len(features))
            for root in roots:
                path = [np.full(len(offsets), root)]
                while take(is_split, nodes := path[-1]).any():
                    goes_right = take(
                        flat, offsets + take(split_features, nodes)
                    ) > take(thresholds, nodes)
                    path.append(take(next_node, 2 * nodes + goes_right))
                yield path

        return traverse
