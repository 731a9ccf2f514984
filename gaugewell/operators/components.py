"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the longest path, and no node's adjacency list is collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from gaugewell.sources.shared import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the minimum node in its component.

    Returns `node` and `root` for every node except the roots themselves.
    """
    src, dst = edges.columns
    # Orient every edge from the larger node to the smaller one.
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    current_edges = _deduplicate_edges(directed_edges)
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return _deduplicate_edges(
        joined.select("node", coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    rewired = edges.join(min_neighbours, "node").select(
        col("root").alias("node"), "least"
    )
    return _deduplicate_edges(
        rewired.unionByName(min_neighbours).withColumnRenamed("least", "root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # AQE splits the skewed side of a join only if no aggregate feeds the other side.
    return truncate_lineage(edges.groupBy("node").agg(F.min("root").alias("least")))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return truncate_lineage(edges.filter(col("node") != col("root")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.select("node", lit(1).alias("down")).unionByName(
        edges.select(col("root").alias("node"), lit(0).alias("down"))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("degree")
    )
    return degrees.filter((col("down") > 0) & (col("degree") > 1)).isEmpty()
