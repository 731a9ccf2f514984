"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

Two documents are linked if their similarity meets the threshold. No step causes false negatives:

1. Collapse documents with identical shingle sets into one node.
2. Prune nodes with too many shingles that occur nowhere else. Counting a hash-based sample of the
   shingles is enough to rule out most of a corpus.
3. Sort the remaining nodes' shingles by ascending global frequency. Shingles that occur in exactly
   the same nodes merge into one weighted element, so two long near-duplicates share just one.
4. Group nodes into bounded-size blocks, mostly keeping near-duplicates together. Two blocks are
   joined with `prefix_tree` only if their prefixes share an element (Bayardo et al., "Scaling Up
   All Pairs Similarity Search", 2007).
5. Emit each node's link count and minimum connected node per comparison, never the individual
   pairs, and merge these summaries with connected components.

Counting every link in a cluster of near-duplicates takes quadratic time. When only the components
are needed, a large cluster's blocks are first compared with one representative block, and nodes
connected by that pass are not compared again.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugewell.llm import arrays
from gaugewell.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    filter_kept_rows,
    limit_arrow_batch_size,
    select_keyed_texts,
    materialize,
)
from gaugewell.llm.prefix_tree import SetBatch, find_similar_sets
from gaugewell.operators.components import connected_components
from gaugewell.operators.frames import broadcast_if_small

BLOCK_NODES = 256

# A node with more elements than this counts as several nodes toward the block size.
_NODE_ELEMENTS = 512
# Shingle sampling rate for step 2, as a multiple of the fraction allowed to differ (1 - threshold).
_PROBE_MARGIN = 1.75
# Sentinel `union` value for a node not yet assigned to a large connected component.
_UNKNOWN = -1


def find_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_nodes: int = BLOCK_NODES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `words` consecutive words with A-Z lowercased; a shorter text forms one shingle.
    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the minimum ID in the
    connected component), `n_links` (the number of directly linked rows, if `count_links`), `kept`
    (true for one row per component, with the minimum ID) and the document key.

    A text that is null or has no words has no links and is kept. Texts are compared in full
    regardless of length. Duplicate rows link to each other, and null IDs sort last. Empty input
    produces an empty result.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must lie in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_keyed_texts(limit_arrow_batch_size(docs))
    profiles = materialize(_build_set_profiles(texts, words, ratio), "profiles")
    first_doc = F.min(struct(*KEY, col("row").alias("node"), "doc_id")).alias("first")
    nodes = profiles.filter("size > 0").groupBy("digest", "size")
    nodes = nodes.agg(first_doc, count("*").alias("copies")).withColumn(
        "node", col("first.node")
    )
    nodes = materialize(nodes, "nodes")

    candidates = broadcast_if_small(_filter_candidates(nodes, profiles, ratio))
    paths = _build_prefix_paths(
        _build_postings(texts, candidates, words), candidates, ratio
    )
    blocks = _build_blocks(paths, block_nodes)
    if count_links or blocks.filter("divided").isEmpty():
        link_summaries = _compare_blocks(blocks, ratio)
    else:
        link_summaries = _compare_blocks_until_connected(
            paths, blocks, block_nodes, ratio
        )

    doc_components = profiles.drop("probes").join(
        _connected_components(nodes, link_summaries), "digest", "left"
    )
    result = doc_components.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
        coalesce(col("first.node") == col("row"), lit(True)).alias("kept"),
        *KEY,
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, words, threshold, count_links=False)
    )


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets."""
    tokens = arrays.split_words(texts, arrays.build_translation_table(fold_case=True))
    word_counts = np.diff(tokens.offsets)
    shingle_counts = np.maximum(word_counts - words + 1, np.minimum(word_counts, 1))
    starts = arrays.ranges(tokens.offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, words), shingle_counts)
    shingles = arrays.span_hashes(tokens.hashes(), starts, ends)
    offsets = arrays.counts_to_offsets(shingle_counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        arrays.counts_to_offsets(is_first_occurrence)[offsets],
    )


def _to_hash_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def _build_set_profiles(texts: DataFrame, words: int, ratio: Fraction) -> DataFrame:
    """Assign `row` IDs and compute each shingle set's `size`, `digest` and step 2 sample (`probes`)."""
    sample_cutoff = round(min(1.0, _PROBE_MARGIN * (1 - ratio)) * (1 << 16))

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles, offsets = _shingle_sets(batch["text"], words)
            hash_sums = [
                arrays.segment_sums(x, offsets)
                for x in (shingles, arrays.mix64(shingles))
            ]
            is_sampled = (shingles & 0xFFFF) < sample_cutoff
            profile_columns = {
                "size": np.diff(offsets),
                "digest": arrays.to_binary(
                    np.ravel(hash_sums, "F"), 2 * np.arange(len(offsets))
                ),
                "probes": _to_hash_lists(
                    shingles[is_sampled] >> 16,
                    arrays.counts_to_offsets(is_sampled)[offsets],
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *KEY)} | profile_columns
            )

    schema = f"doc_id long, {KEY_SCHEMA}, size long, digest binary, probes array<long>"
    return texts.mapInArrow(profile_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _meets_threshold(overlap: Column, size: Column, ratio: Fraction) -> Column:
    return overlap * ratio.denominator >= size * ratio.numerator


def _filter_candidates(
    nodes: DataFrame, profiles: DataFrame, ratio: Fraction
) -> DataFrame:
    """Keep nodes that can still meet the threshold without the sampled shingles unique to their row."""
    probes = profiles.select("row", explode("probes").alias("probe"))
    probe_counts = probes.groupBy("probe").agg(
        count("*").alias("rows"), F.max("row").alias("node")
    )
    unique_counts = (
        probe_counts.filter("rows = 1").groupBy("node").agg(count("*").alias("own"))
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    candidates = nodes.join(unique_counts, "node", "left").filter(
        _meets_threshold(max_overlap, col("size"), ratio)
    )
    return candidates.select(
        "node", "size", "copies", *(f"first.{name}" for name in KEY)
    )


def _build_postings(texts: DataFrame, candidates: DataFrame, words: int) -> DataFrame:
    """Return one (`node`, `shingle`) row for each shingle of each candidate node."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles = _to_hash_lists(*_shingle_sets(batch["text"], words))
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    candidate_texts = texts.join(candidates, KEY).select("node", "text").distinct()
    shingle_sets = materialize(
        candidate_texts.mapInArrow(shingle_batches, "node long, shingles array<long>"),
        "shingles",
    )
    return shingle_sets.select("node", explode("shingles").alias("shingle"))


def _build_prefix_paths(
    postings: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Build each node's `path` of shared elements, its `prefix` and its blocking key (`family`).

    The prefix ends where the path's remaining weight cannot meet the threshold. The blocking key is
    the minimum element hash from that point on, which near-duplicates are likely to share. Elements
    far more frequent than those in the prefix are excluded, as they would group unrelated nodes.
    """
    shared_shingles = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), bit_xor(xxhash64("node")).alias("holders")
    )
    shared_shingles = materialize(
        shared_shingles.filter("frequency > 1"), "shared-shingles"
    )
    elements = postings.join(shared_shingles, "shingle").groupBy(
        "node", "frequency", "holders"
    )
    elements = elements.agg(
        F.min("shingle").alias("element"), count("*").alias("weight")
    )

    reverse_window = Window.partitionBy("node").orderBy(
        desc("frequency"), desc("element")
    )
    suffix_weight = F.sum("weight").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    path_elements = elements.join(candidates, "node").withColumn(
        "remaining", suffix_weight
    )
    in_prefix = _meets_threshold(col("remaining"), col("size"), ratio)
    in_tail = ~_meets_threshold(col("remaining") - col("weight"), col("size"), ratio)
    prefix_frequency = F.max(when(in_prefix, col("frequency"))).over(
        Window.partitionBy("node")
    )
    path_elements = path_elements.withColumn(
        "is_typical", in_tail & (col("frequency") <= 2 * prefix_frequency)
    )
    paths = path_elements.groupBy("node", "size", "copies").agg(
        sort_array(collect_list(struct("frequency", "element", "weight"))).alias(
            "path"
        ),
        collect_list(when(in_prefix, struct("element", "remaining", "size"))).alias(
            "prefix"
        ),
        F.min(when(col("is_typical"), col("element"))).alias("family"),
        lit(_UNKNOWN).cast("long").alias("union"),
    )
    return materialize(paths.filter(F.size("prefix") > 0), "paths")


def _build_blocks(paths: DataFrame, block_nodes: int) -> DataFrame:
    """Group nodes into blocks by `family`, collecting their `members` and `prefixes`.

    Oversized groups are salted across several blocks and flagged as `divided`.
    """
    num_blocks = ceil(F.sum(ceil(F.size("path") / _NODE_ELEMENTS)) / block_nodes).alias(
        "parts"
    )
    oversized_groups = broadcast_if_small(
        paths.groupBy("family").agg(num_blocks).filter("parts > 1")
    )
    block_id = xxhash64("family", "union", pmod(xxhash64("node"), "parts")).alias(
        "block"
    )
    sized_paths = paths.join(oversized_groups, "family", "left")
    blocks = sized_paths.groupBy(
        block_id, "family", "union", isnotnull("parts").alias("divided")
    ).agg(
        count("*").alias("nodes"),
        collect_list(struct("node", "size", "copies", "path")).alias("members"),
        flatten(collect_list("prefix")).alias("prefixes"),
    )
    return materialize(blocks, "blocks")


def _compare_blocks(blocks: DataFrame, ratio: Fraction) -> DataFrame:
    """Compare each block with itself and its candidate blocks, and return the link summaries.

    Comparisons within a known connected component (`union`) are skipped.
    """
    is_unassigned = col("union") == _UNKNOWN
    prefix_index = blocks.select("block", "union", "nodes", inline("prefixes"))
    prefix_index = prefix_index.groupBy("block", "union", "nodes", "element").agg(
        F.max("remaining").alias("remaining"), F.min("size").alias("size")
    )
    element_components = prefix_index.select("element", "union").distinct()
    left = prefix_index.select("element", struct("*").alias("a")).join(
        element_components, "element"
    )
    left = left.filter(is_unassigned | (col("union") != col("a.union")))
    right = prefix_index.select("element", "union", struct("*").alias("b"))

    max_overlap = least("a.remaining", "b.remaining")
    total_size = col("a.size") + col("b.size")
    # Put the smaller block first, since only the first block is reshuffled for each pair.
    is_ordered = struct("a.nodes", "a.block") < struct("b.nodes", "b.block")
    pairs = left.join(right, ["element", "union"])
    pairs = pairs.filter(
        is_ordered & _meets_threshold(max_overlap, total_size, ratio / (1 + ratio))
    )
    cross_pairs = _join_block_members(
        pairs.select("a.block", "b.block").distinct(), blocks
    )
    self_pairs = blocks.filter(is_unassigned).select("members")
    return _match_block_pairs(
        cross_pairs.unionByName(self_pairs, allowMissingColumns=True), ratio
    )


def _compare_blocks_until_connected(
    paths: DataFrame, blocks: DataFrame, block_nodes: int, ratio: Fraction
) -> DataFrame:
    """Return link summaries that yield the same components as `_compare_blocks` but may omit links."""
    split_blocks = blocks.filter("divided").select("family", "block")
    representatives = split_blocks.groupBy("family").agg(F.min("block").alias("lead"))
    pairs = (
        split_blocks.join(representatives, "family")
        .filter("block <> lead")
        .select("lead", "block")
    )
    initial_summaries = _match_block_pairs(_join_block_members(pairs, blocks), ratio)

    roots = connected_components(initial_summaries.select("node", "root"))
    large_components = broadcast_if_small(
        roots.groupBy("root").count().filter(col("count") >= block_nodes)
    )
    labeled_paths = paths.join(
        broadcast_if_small(roots.join(large_components, "root", "left_semi")),
        "node",
        "left",
    )
    labeled_paths = labeled_paths.withColumns(
        {name: coalesce("root", name) for name in ("family", "union")}
    )
    return initial_summaries.unionByName(
        _compare_blocks(_build_blocks(labeled_paths, block_nodes), ratio)
    )


def _join_block_members(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Look up each pair's nodes: the first block's as `members` and the second's as `guests`."""
    block_members = blocks.select("block", "members")
    pairs_with_members = pairs.toDF("block", "guest").join(block_members, "block")
    return pairs_with_members.join(
        block_members.toDF("guest", "guests"), "guest"
    ).select("members", "guests")


def _match_block_pairs(block_pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Run the similarity join on each block pair and return `node`, `root` and `links`.

    `members` is joined with `guests`, or with itself if `guests` is null.
    """

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["members"], batch["guests"])
            summaries = [
                _summarize_links(left.values, right.values, ratio)
                for left, right in pairs
            ]
            if summaries:
                yield pa.record_batch(
                    list(np.hstack(summaries)), ["node", "root", "links"]
                )

    return materialize(
        block_pairs.mapInArrow(match_batches, "node long, root long, links long"),
        "links",
    )


def _summarize_links(
    left: pa.StructArray, right: pa.StructArray | None, ratio: Fraction
) -> np.ndarray:
    """Return a 3-row array of linked nodes, each one's minimum connected node, and link counts."""
    combined = left if right is None else pa.concat_arrays([left, right])
    nodes, sizes, doc_counts = (
        combined.field(name).to_numpy() for name in ("node", "size", "copies")
    )
    offsets = arrays.counts_to_offsets(
        combined.field("path").value_lengths().to_numpy()
    )
    frequencies, elements, weights = (
        x.to_numpy() for x in combined.field("path").flatten().flatten()
    )
    _, first_indices, inverse = np.unique(
        elements, return_index=True, return_inverse=True
    )
    order = np.argsort(frequencies[first_indices], kind="stable")
    ranks = np.argsort(order)[inverse]

    def slice_sets(start: int, stop: int) -> SetBatch:
        bounds = offsets[start : stop + 1]
        return SetBatch(
            ranks[bounds[0] : bounds[-1]], bounds - bounds[0], sizes[start:stop]
        )

    probe_start = 0 if right is None else len(left)
    build_sets = slice_sets(0, len(left))
    probe_sets = slice_sets(probe_start, len(combined))
    roots = nodes.copy()
    link_counts = np.zeros_like(nodes)
    for index, matches in find_similar_sets(
        build_sets, probe_sets, weights[first_indices][order], ratio
    ):
        neighbors = matches[matches + probe_start > index] + probe_start
        link_counts[index] += doc_counts[neighbors].sum()
        link_counts[neighbors] += doc_counts[index]
        if (roots[neighbors] != roots[index]).any():
            roots_to_merge = np.append(roots[neighbors], roots[index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack([nodes, roots, link_counts])[:, link_counts > 0]


def _connected_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Return each node's `digest`, its component's `first` document and its per-document `links` count."""
    roots = connected_components(link_summaries.select("node", "root"))
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(roots, "node", "left").join(
        nodes.select("node", "first"), "node"
    )
    linked_nodes = materialize(
        linked_nodes.withColumn("root", coalesce("root", "node")), "linked"
    )
    representatives = broadcast_if_small(
        linked_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    )
    labeled_nodes = linked_nodes.join(representatives, "root").select(
        "node", "leader", "links"
    )
    return nodes.join(labeled_nodes, "node", "left").select(
        "digest",
        coalesce("leader", "first").alias("first"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
    )
