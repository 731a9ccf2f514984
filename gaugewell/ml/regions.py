"""Score any number of windows with a bounded number of tree traversals.

A forest's split thresholds divide each feature into bins. Windows that share all four bins (a
region) reach the same leaf in every tree, so each non-empty region is scored once and that exact
score is joined back to its windows.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from gaugewell.ml.forest import Scorer
from gaugewell.operators.frames import with_bin
from gaugewell.schemas import FEATURES

# Spark ML uses at most 32 bins per feature, regardless of the training set size.
MAX_REGIONS = 32 ** len(FEATURES)

_REGION, _INTERVAL = "_region", "_interval"


@dataclass(frozen=True)
class RegionScorer:
    """A `Scorer` for large batches. It scans the rows twice and shuffles only region aggregates.

    Falls back to per-row scoring for streams and for forests with too many regions to broadcast.
    """

    forest: Scorer

    def with_score(self, rows: DataFrame, name: str = "anomaly_score") -> DataFrame:
        """Add the probability of label 1 as a column. Features must not be null or NaN."""
        if rows.isStreaming or not _can_broadcast_regions(
            thresholds := self.thresholds()
        ):
            return self.forest.with_score(rows, name)
        keyed_df = _with_region(rows, thresholds)
        # A region is an axis-aligned box, so its per-feature minimums form a point inside it.
        region_minimums = keyed_df.groupBy(_REGION).agg(
            *(F.min(c).alias(c) for c in FEATURES)
        )
        scores = self.forest.with_score(region_minimums, name).select(_REGION, name)
        return keyed_df.join(broadcast(scores), _REGION, "left").drop(_REGION)

    def thresholds(self) -> dict[str, list[float]]:
        """Return each feature's distinct split thresholds in ascending order."""
        return self.forest.thresholds()


def _can_broadcast_regions(thresholds: Mapping[str, Sequence[float]]) -> bool:
    can_bin = all(
        abs(edge) < sys.float_info.max
        for edges in thresholds.values()
        for edge in edges
    )
    return (
        can_bin
        and math.prod(len(edges) + 1 for edges in thresholds.values()) <= MAX_REGIONS
    )


def _with_region(df: DataFrame, thresholds: Mapping[str, Sequence[float]]) -> DataFrame:
    keyed_df = df.withColumn(_REGION, lit(0))
    # Spark infers a filter from a nullable join key, which could bin NaNs before they are dropped.
    bin_index = coalesce(_INTERVAL, lit(0))
    for feature, edges in thresholds.items():
        region_id = col(_REGION) * (len(edges) + 1) + bin_index
        binned_df = with_bin(keyed_df, _INTERVAL, feature, edges)
        keyed_df = binned_df.withColumn(_REGION, region_id).drop(_INTERVAL)
    return keyed_df
