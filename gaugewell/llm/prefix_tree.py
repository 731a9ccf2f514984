"""Set similarity join that indexes one batch in a prefix tree and probes it with the other.

Each set is a path of weighted elements in a global order. Sets with a common prefix share a branch,
so a probe's overlap with that branch is computed once for all of them. A probe is pruned from a
subtree as soon as its remaining weight, or that of the longest set in the subtree, is too small to
reach the required overlap.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from gaugewell.llm.arrays import counts_to_offsets, segment_ids, segment_sums


class SetBatch(NamedTuple):
    """A batch of sets, where set `i` is `elements[offsets[i]:offsets[i + 1]]`, sorted ascending.

    `sizes` also counts elements unique to a set, which are omitted from `elements`.
    """

    elements: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


class _Node(NamedTuple):
    branch: np.ndarray
    ending: list[int]
    children: list
    least_size: int
    most_remaining: int


def find_similar_sets(
    indexed: SetBatch, probes: SetBatch, weights: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set ids, each with the probes whose Jaccard similarity meets the threshold."""
    probe_ids = segment_ids(np.diff(probes.offsets))
    membership = np.zeros((len(weights), len(probes.sizes)), bool)
    membership[probes.elements, probe_ids] = True
    element_keys = probe_ids * len(weights) + probes.elements
    cumulative_weights = counts_to_offsets(weights[probes.elements])
    min_ratio = threshold / (1 + threshold)

    def meets_threshold(
        overlap: np.ndarray, size: int, active: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * min_ratio.denominator
            >= (size + probes.sizes[active]) * min_ratio.numerator
        )

    all_probes = np.arange(len(probes.sizes))
    stack = [
        (node, all_probes, np.zeros_like(all_probes))
        for node in _build_prefix_tree(indexed, weights)
    ]
    while stack:
        node, active, overlap = stack.pop()
        overlap = overlap + np.einsum(
            "e,ep->p", weights[node.branch], membership[node.branch][:, active]
        )
        suffix_starts = np.searchsorted(
            element_keys, active * len(weights) + node.branch[-1], "right"
        )
        remaining = (
            cumulative_weights[probes.offsets[active + 1]]
            - cumulative_weights[suffix_starts]
        )
        max_overlap = overlap + np.minimum(remaining, node.most_remaining)
        is_candidate = meets_threshold(max_overlap, node.least_size, active)
        if is_candidate.any():
            active, overlap = active[is_candidate], overlap[is_candidate]
            for set_id in node.ending:
                yield set_id, active[
                    meets_threshold(overlap, indexed.sizes[set_id], active)
                ]
            stack += [(child, active, overlap) for child in node.children]


def _build_prefix_tree(sets: SetBatch, weights: np.ndarray) -> list[_Node]:
    """Build a path-compressed prefix tree and return the root's children. Sets must be non-empty."""
    paths = np.split(sets.elements, sets.offsets[1:-1])
    path_weights = segment_sums(weights[sets.elements], sets.offsets)
    sorted_ids = sorted(
        range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )
    root_children: list[_Node] = []
    stack = [(root_children, sorted_ids, 0, 0)]
    while stack:
        siblings, subtree_ids, depth, parent_weight = stack.pop()
        for _, group in groupby(subtree_ids, key=lambda set_id: paths[set_id][depth]):
            set_ids = list(group)
            first = paths[set_ids[0]]
            last = paths[set_ids[-1]]
            min_length = min(len(first), len(last))
            end = np.append(first[:min_length] != last[:min_length], True).argmax()
            prefix_weight = parent_weight + weights[first[depth:end]].sum()
            terminal_ids = [set_id for set_id in set_ids if len(paths[set_id]) == end]
            bounds = (
                sets.sizes[set_ids].min(),
                path_weights[set_ids].max() - prefix_weight,
            )
            siblings.append(node := _Node(first[depth:end], terminal_ids, [], *bounds))
            stack.append(
                (node.children, set_ids[len(terminal_ids) :], end, prefix_weight)
            )
    return root_children
