"""Exact top-k inner product search, implemented as a join over Voronoi cells.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Query and
data vectors are assigned to the cell of their nearest pivot. Scoring a query against the most
central vectors of each cell gives a lower bound (`floor`) on its kth best score.

A vector at distance d from its pivot p scores at most dot(q, p) + |q| * d. For each query group and
cell, this gives the minimum distance from the pivot at which a vector can enter the top k. Each
cell is split by distance into blocks of bounded size, called rings.

Adjacent query groups are partitioned into panels, and rings are distributed round-robin across
lanes. Each (panel, lane) pair is a tile, which receives only the rings its query groups need. A
ring is therefore replicated at most once per panel, and a query once per lane. Within a tile, the
lower bounds tighten as results are found and prune more candidates. Pruning is less effective on
unclustered data, but the load is still evenly balanced.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from gaugewell.llm.arrays import pad_segments
from gaugewell.llm.corpus import materialize
from gaugewell.llm.ordering import with_row_number
from gaugewell.operators.frames import broadcast_if_small

MAX_PIVOTS = 1024
RING_ROWS = 2048
GROUP_ROWS = 512
TILE_BYTES = 32 << 20

_SAMPLE_PER_PIVOT = 8
_PIVOT_PASSES = 4
# Number of rows compared at a time with all pivots, all central vectors or an entire ring.
_CHUNK_ROWS = 512
# Relative tolerance used to loosen the bounds, well above double-precision rounding error.
_TOLERANCE = 1e-9
_INT64_LIMITS = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize `embedding` as floor(scale * x), returning `vec_id` and an integer `vector`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    vector = transform(values, lambda x: floor(x * scale))
    return embeddings.filter(all_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = MAX_PIVOTS,
    ring_rows: int = RING_ROWS,
    group_rows: int = GROUP_ROWS,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Find each query's top `k` data vectors by inner product, excluding the query's own id.

    Both inputs have a `vec_id` and an integer `vector`. Returns `query_id`, `rank` (1-based),
    `vec_id` and `score`. Ties go to the smaller id, and a query with fewer than `k` candidates
    returns fewer rows. Pivots are fitted on a sample of eight vectors per pivot, and a task holds
    about `tile_bytes` of each input at a time. The sizing parameters affect only performance.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded, and scores that overflow
    64 bits are clamped. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be positive")
    data = _deduplicate_vectors(data)
    queries = _deduplicate_vectors(queries)
    dim = data.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    num_vectors = data.count()
    pivots = _fit_pivots(data, min(max_pivots, int(num_vectors**0.5 / 4) + 1), dim)

    num_tasks = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_panels = _count_chunks(queries.count() * 8 * (dim + 2 * k), tile_bytes)
    num_lanes = max(
        _count_chunks(num_vectors * 8 * (dim + 2), tile_bytes),
        _count_chunks(num_tasks, num_panels),
    )
    # Rings are never split, so cap their size at the number of rows per lane.
    ring_rows = min(ring_rows, _count_chunks(num_vectors, num_lanes))

    assigned = materialize(_assign_cells(data, pivots), "located")
    rings = _group_into_blocks(
        assigned, ring_rows, ["cell"], ["vec_id", "distance", "vector"]
    )
    rings = rings.withColumnsRenamed({"stack": "ring", "rows": "candidates"})
    with_bounds = _with_score_lower_bound(
        _assign_cells(queries, pivots), _collect_central_vectors(assigned, k, dim), k
    )
    with_bounds = materialize(with_bounds, "floors")
    groups = _group_into_blocks(
        with_bounds, group_rows, [], ["vec_id", "floor", "vector"]
    )
    groups = groups.select(col("stack").alias("group"), col("rows").alias("queries"))

    groups = groups.withColumn(
        "panel", expr(f"`group` div {_count_chunks(groups.count(), num_panels)}")
    )
    lane_ids = explode(sequence(lit(0).cast("long"), lit(num_lanes - 1)))
    query_side = groups.repartition(num_tasks, "group").withColumn("lane", lane_ids)
    data_side = _route_rings(rings, _needs(groups, pivots)).withColumn(
        "lane", col("ring") % num_lanes
    )

    def search(panel: pa.Table, lane: pa.Table) -> pa.Table:
        return _search_tile(
            panel["queries"].combine_chunks().flatten(), lane, pivots, k
        )

    tiles = _by_tile(query_side, num_lanes, num_tasks).cogroup(
        _by_tile(data_side, num_lanes, num_tasks)
    )
    tile_results = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return pad_segments(
        vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy(), dim
    )


def _collect_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    return _to_matrix(
        vectors.select("vector").toArrow()["vector"].combine_chunks(), dim
    )


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmax(points @ pivots.T - (pivots**2).sum(axis=1) / 2, axis=1)


def _fit_pivots(data: DataFrame, num_pivots: int, dim: int) -> np.ndarray:
    """Return the centroids from a few k-means iterations over a hash-based sample."""
    hash_ordered = data.orderBy(xxhash64("vec_id"), "vec_id")
    sample = _collect_matrix(
        hash_ordered.limit(num_pivots * _SAMPLE_PER_PIVOT), dim
    ).astype(float)
    pivots = sample[:num_pivots].copy() if len(sample) else np.zeros((1, dim))
    for _ in range(_PIVOT_PASSES):
        cells = _find_nearest_pivots(sample, pivots)
        for cell in np.unique(cells):
            pivots[cell] = sample[cells == cell].mean(axis=0)
    return pivots


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _CHUNK_ROWS)
            for start in range(0, batch.num_rows, _CHUNK_ROWS)
        )


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's `cell` and its `distance` from that cell's pivot."""

    def add_cell_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches):
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
            cells = _find_nearest_pivots(points, pivots)
            distances = np.linalg.norm(points - pivots[cells], axis=1)
            assigned = batch.append_column("cell", pa.array(cells))
            yield assigned.append_column("distance", pa.array(distances))

    return vectors.mapInArrow(
        add_cell_columns, f"{vectors.schema.toDDL()}, cell long, distance double"
    )


def _collect_central_vectors(assigned: DataFrame, k: int, dim: int) -> np.ndarray:
    """Collect the k + 1 vectors nearest the pivot in each cell, as one may be the query itself."""
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("distance", "vec_id")
    )
    return _collect_matrix(
        assigned.withColumn("place", distance_rank).filter(col("place") <= k + 1), dim
    )


def _with_score_lower_bound(
    queries: DataFrame, central_vectors: np.ndarray, k: int
) -> DataFrame:
    """Add `floor`, a lower bound on each query's kth best score."""

    def add_lower_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches):
            lower_bounds = np.full(batch.num_rows, -np.inf)
            if len(central_vectors) > k:
                scores = _exact_inner_products(
                    _to_matrix(batch["vector"], central_vectors.shape[1]),
                    central_vectors,
                )
                lower_bounds = _to_lower_bounds(
                    np.partition(scores, -k - 1, axis=1)[:, -k - 1]
                )
            yield batch.append_column("floor", pa.array(lower_bounds))

    return queries.mapInArrow(
        add_lower_bounds, f"{queries.schema.toDDL()}, floor double"
    )


def _to_lower_bounds(scores: np.ndarray) -> np.ndarray:
    """Convert scores to lower bounds. A score clamped at the lower limit gives no bound (-inf)."""
    return np.where(scores > -_INT64_LIMITS.max, scores, -np.inf)


def _group_into_blocks(
    assigned: DataFrame, rows: int, group_keys: list[str], columns: list[str]
) -> DataFrame:
    """Build blocks of at most `rows` rows in cell and distance order, each with its `radius`."""
    numbered = with_row_number(assigned, "number", ["cell", "distance", "vec_id"])
    blocks = numbered.groupBy(*group_keys, expr(f"number div {rows}").alias("stack"))
    block_rows = collect_list(struct(*columns)).alias("rows")
    return materialize(
        blocks.agg(F.max("distance").alias("radius"), block_rows), "stacks"
    )


def _min_pivot_distances(
    points: np.ndarray, lower_bounds: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return, per query and pivot, the minimum pivot distance needed to reach the lower bound."""
    points = points.astype(float)
    lower_bounds = lower_bounds[:, None]
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    slack = _TOLERANCE * (np.abs(lower_bounds) + norms * np.linalg.norm(pivots, axis=1))
    return (lower_bounds - slack - points @ pivots.T) / np.maximum(norms, 1)


def _needs(groups: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Compute, per `panel` and `cell`, the minimum pivot distance of any possible result."""

    def compute_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.arange(len(pivots))
        for batch in batches:
            for panel, group in zip(batch["panel"], batch["queries"]):
                points = _to_matrix(group.values.field("vector"), pivots.shape[1])
                lower_bounds = group.values.field("floor").to_numpy()
                min_distances = _min_pivot_distances(points, lower_bounds, pivots).min(
                    axis=0
                )
                panel_ids = np.full_like(cells, panel.as_py())
                yield pa.record_batch(
                    {"panel": panel_ids, "cell": cells, "least": min_distances}
                )

    bounds = groups.mapInArrow(compute_bounds, "panel long, cell long, least double")
    return bounds.groupBy("panel", "cell").agg(F.min("least").alias("least_distance"))


def _route_rings(rings: DataFrame, distance_bounds: DataFrame) -> DataFrame:
    """Replicate each ring once per `panel` that needs it.

    The join key `cell` can be skewed, so the vectors are joined in last.
    """
    routes = rings.select("cell", "ring", "radius").join(distance_bounds, "cell")
    routes = routes.filter(col("radius") >= col("least_distance"))
    return rings.join(
        broadcast_if_small(routes.select("cell", "ring", "panel")), ["cell", "ring"]
    )


def _count_chunks(total: int, size: int) -> int:
    return max(1, -(-total // size))


def _by_tile(df: DataFrame, num_lanes: int, tasks: int) -> GroupedData:
    """Group rows by tile, assigning tiles to partitions round-robin.

    Tiles are small but compute-heavy, so their partitions must not be coalesced.
    """
    partition_id = ((col("panel") * num_lanes + col("lane")) % tasks).cast("int")
    partitioned = df.withColumn("task", partition_id).repartitionById(tasks, "task")
    return partitioned.groupBy("task", "panel", "lane")


def _exact_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute inner products with doubles if every partial sum is exact, else with big integers."""
    left = queries.astype(float)
    right = candidates.astype(float)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ candidates.astype(object).T
    return np.clip(exact, -_INT64_LIMITS.max, _INT64_LIMITS.max).astype(np.int64)


class _TopKCandidates:
    """Running top `k` candidates for each query in a tile, sorted best first."""

    def __init__(self, queries: pa.StructArray, dim: int, k: int) -> None:
        self._query_ids = queries.field("vec_id").to_numpy()
        self._points = _to_matrix(queries.field("vector"), dim)
        self._floors = queries.field("floor").to_numpy().copy()
        # Empty slots hold a sentinel that is lower than any possible score.
        self._scores, self._ids = np.full((2, len(queries), k), _INT64_LIMITS.min)

    def meet(self, ring: pa.StructArray, pivot: np.ndarray) -> None:
        """Score a ring and update the top k, skipping queries whose lower bound it cannot reach."""
        ring = ring.sort(by="vec_id")
        ids = ring.field("vec_id").to_numpy()
        vectors = _to_matrix(ring.field("vector"), len(pivot))
        distances = ring.field("distance").to_numpy()
        for start in range(0, len(self._points), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            min_distances = _min_pivot_distances(
                self._points[chunk], self._floors[chunk], pivot[None]
            )
            rows = start + np.flatnonzero(min_distances <= distances.max())
            eligible = distances >= min_distances.min()
            scores = _exact_inner_products(self._points[rows], vectors[eligible])
            scores[self._query_ids[rows, None] == ids[eligible]] = _INT64_LIMITS.min
            self._admit(rows, scores, ids[eligible])

    def table(self) -> pa.Table:
        """Return the `query_id`, `vec_id` and `score` of every filled slot."""
        row, slot = np.nonzero(self._scores > _INT64_LIMITS.min)
        columns = [self._query_ids[row], self._ids[row, slot], self._scores[row, slot]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _admit(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Replace each row's kth result with its best remaining candidate until none is better.

        `ids` must be sorted in ascending order.
        """
        while len(rows):
            best_index = np.arange(len(rows)), scores.argmax(axis=1)
            best_score = scores[best_index]
            best_id = ids[best_index[1]]
            kth_score = self._scores[rows, -1]
            scores[best_index] = _INT64_LIMITS.min
            is_better = (best_score > kth_score) | (
                (best_score == kth_score) & (best_id < self._ids[rows, -1])
            )
            is_better &= best_score >= self._floors[rows]
            rows, scores = rows[is_better], scores[is_better]
            self._scores[rows, -1], self._ids[rows, -1] = (
                best_score[is_better],
                best_id[is_better],
            )
            sort_index = rows[:, None], np.lexsort(
                (self._ids[rows], ~self._scores[rows])
            )
            self._scores[rows], self._ids[rows] = (
                self._scores[sort_index],
                self._ids[sort_index],
            )
            self._floors[rows] = np.maximum(
                self._floors[rows], _to_lower_bounds(self._scores[rows, -1])
            )


def _search_tile(
    queries: pa.StructArray, rings: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top `k` candidates in `rings`, excluding any below its lower bound."""
    top_k = _TopKCandidates(queries, pivots.shape[1], k)
    for cell, ring in zip(rings["cell"].to_pylist(), rings["candidates"]):
        top_k.meet(ring.values, pivots[cell])
    return top_k.table()
