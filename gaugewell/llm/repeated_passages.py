"""Passage-level deduplication using a sparse suffix array over words.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), and Grabowski and
Raniszewski, "Sampling the Suffix Array with Minimizers" (2015).

Each window of `min_words` words is anchored at its minimizer, the n-gram with the smallest hash, so
identical windows have the same anchor. Only suffixes that start at a repeated anchor are kept, and
Spark sorts them. Comparing adjacent suffixes gives the right extent of each match, which is then
extended left word by word. A longer passage is the union of its windows, so none is missed.

Tasks read the suffix array in slices. A very common passage spans many slices, each of which emits
only its earliest occurrence for cross-slice comparison. Words are compared by 32-bit hashes.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, collect_set, struct, when

from gaugewell.llm import arrays
from gaugewell.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    WHITE_SPACE,
    limit_arrow_batch_size,
    select_keyed_texts,
    materialize,
)

MIN_WORDS = 50

_WORD_TYPE = "<u4"
_WORD_AND_GAP = re.compile(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*")
_LOW_32_BITS_MASK = np.uint64(0xFFFF_FFFF)

_MATCH_FIELDS = ["start", "end", "cut_start", "cut_end"]
_MATCH_COLUMNS = [*KEY, *_MATCH_FIELDS, "unsettled", "anchor", "window"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs_df: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove passages of at least `min_words` words that occur earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the document. Words must match exactly;
    whitespace between them is ignored. Returns, for every row: `doc_id`, `repeated_words` (words in
    repeated passages, including first occurrences), `removed_words`, `removed` (character spans in
    the original text, including trailing whitespace) and the remaining `text`.

    Null text is treated as empty, and long texts are never truncated. Null ids rank last. Rows with
    the same id and text count as one document, and each gets the same result. Empty input produces
    an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    ngram_size = max(1, min_words // 3)
    texts_df = select_keyed_texts(limit_arrow_batch_size(docs_df))

    anchors_df = materialize(_find_anchors(texts_df, min_words, ngram_size), "anchors")
    repeated_anchors_df = (
        anchors_df.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates_df = anchors_df.join(
        materialize(repeated_anchors_df, "recurring"), "anchor", "left_semi"
    )
    positions = collect_set(struct("position", "least_left", "most_left")).alias(
        "places"
    )

    # Both joins with `texts_df` are part of one query, which lets them reuse the same shuffle.
    suffixes_df = _extract_suffixes(
        texts_df.join(candidates_df.groupBy(*KEY).agg(positions), KEY), min_words
    )
    sort_cols = ["suffix", *KEY, "position"]
    suffix_array_df = suffixes_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )

    def find_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_matches(batch, min_words, ngram_size)), _MATCH_COLUMNS
            )

    schema = ", ".join(f"`{name}` long" for name in _MATCH_COLUMNS)
    matches_df = _resolve_matches_across_slices(
        suffix_array_df.mapInArrow(find_matches, schema)
    )
    doc_matches_df = matches_df.groupBy(*KEY).agg(
        collect_list(array(*_MATCH_FIELDS)).alias("matches")
    )
    return texts_df.join(doc_matches_df, KEY, "left").mapInArrow(
        _remove_matched_spans,
        "doc_id long, repeated_words long, removed_words long,"
        " removed array<struct<start: long, end: long>>, text string",
    )


def _find_anchors(texts_df: DataFrame, min_words: int, ngram_size: int) -> DataFrame:
    """Return each minimizer's hash, `position`, and min and max offset within its windows."""

    def select_minimizers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.split_words(batch["text"], arrays.build_translation_table())
            starts = np.arange(max(words.offsets[-1] - ngram_size + 1, 0))
            hashes = arrays.span_hashes(words.hashes(), starts, starts + ngram_size)
            minima = _sliding_min(
                (hashes & ~_LOW_32_BITS_MASK) | starts.astype(np.uint64),
                min_words - ngram_size + 1,
            )

            window_counts = np.maximum(np.diff(words.offsets) - min_words + 1, 0)
            window_starts = arrays.ranges(words.offsets[:-1], window_counts)
            window_anchors = (minima[window_starts] & _LOW_32_BITS_MASK).astype(
                np.int64
            )
            run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
            anchor_starts = window_anchors[run_bounds[:-1]]
            doc_indices = np.searchsorted(words.offsets, anchor_starts, "right") - 1
            anchor_columns = {
                "anchor": hashes[anchor_starts].view(np.int64),
                "position": anchor_starts - words.offsets[doc_indices],
                "least_left": anchor_starts - window_starts[run_bounds[1:] - 1],
                "most_left": anchor_starts - window_starts[run_bounds[:-1]],
            }
            yield pa.record_batch(
                {name: batch[name].take(doc_indices) for name in KEY} | anchor_columns
            )

    schema = (
        f"{KEY_SCHEMA}, anchor long, position long, least_left long, most_left long"
    )
    return texts_df.mapInArrow(select_minimizers, schema)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_suffixes(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Extract each anchor's `suffix` and left context (`before`), truncated to its windows."""

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.split_words(batch["text"], arrays.build_translation_table())
            word_hashes = words.hashes().astype(_WORD_TYPE)
            doc_indices = arrays.segment_ids(batch["places"].value_lengths().to_numpy())
            position, min_left, max_left = (
                x.to_numpy() for x in batch["places"].flatten().flatten()
            )
            starts = words.offsets[doc_indices] + position
            columns = {name: batch[name].take(doc_indices) for name in KEY} | {
                "position": position
            }
            spans = {
                "suffix": (starts, min_words - min_left),
                "before": (starts - max_left, max_left),
            }
            for name, (span_starts, lengths) in spans.items():
                span_words = word_hashes[arrays.ranges(span_starts, lengths)]
                columns[name] = arrays.to_binary(
                    span_words, arrays.counts_to_offsets(lengths)
                )
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        extract_batches, f"{KEY_SCHEMA}, position long, suffix binary, before binary"
    )


def _matches(batch: pa.RecordBatch, min_words: int, ngram_size: int) -> np.ndarray:
    """Find the matches in one slice of the suffix array and return them as `_MATCH_COLUMNS`.

    In a resolved match, the words from `start` to `end` are repeated, and those from `cut_start` to
    `cut_end`, if any, occur earlier. An unresolved match (flagged `unsettled`) is the slice's first
    occurrence of a window whose anchor may continue in another slice. It carries `anchor` and
    `window` hashes for cross-slice comparison.
    """
    suffixes, suffix_lengths = _to_padded_matrix(batch["suffix"], min_words)
    left_context, max_left = _to_padded_matrix(
        batch["before"], min_words - ngram_size, backwards=True
    )
    lcp = _common_prefix_lengths(suffixes, suffix_lengths)
    anchor_group = np.cumsum(lcp < ngram_size)
    at_boundary = (anchor_group == anchor_group[0]) | (anchor_group == anchor_group[-1])
    id_key, text_key, position = (batch[name].to_numpy() for name in (*KEY, "position"))
    rank = np.unique(
        np.rec.fromarrays([id_key, text_key, position]), return_inverse=True
    )[1]

    # Left offset range per suffix: row 0 for repeated windows, row 1 for those that occur earlier.
    min_offset = np.full((2, len(rank)), min_words)
    max_offset = np.full((2, len(rank)), -1)
    context_hash = np.zeros(len(rank), np.uint64)
    unresolved = []
    for offset in range(min_words - ngram_size + 1):
        if offset:
            context_hash = arrays.mix64(context_hash + left_context[:, offset - 1] + 1)
        prefix_group = np.cumsum(lcp < min_words - offset)
        indices = np.flatnonzero(
            (offset <= max_left) & (min_words - offset <= suffix_lengths)
        )
        indices, min_rank, max_rank = _matching_suffix_age_bounds(
            indices, prefix_group, context_hash, rank
        )
        for kind, matched in enumerate(
            [indices[min_rank < max_rank], indices[min_rank < rank[indices]]]
        ):
            min_offset[kind, matched] = np.minimum(min_offset[kind, matched], offset)
            max_offset[kind, matched] = offset

        first = indices[(min_rank == rank[indices]) & at_boundary[indices]]
        start = position[first] - offset
        end = position[first] - offset + min_words
        anchor_hash = _row_hashes(suffixes[first, :ngram_size])
        window_hash = _row_hashes(suffixes[first, : min_words - offset]) + context_hash[
            first
        ].view(np.int64)
        span = [start, end, start, end, np.ones_like(start)]
        unresolved.append(
            np.stack([id_key[first], text_key[first], *span, anchor_hash, window_hash])
        )

    starts = position - max_offset
    ends = position - min_offset + min_words
    span = [starts[0], ends[0], starts[1], ends[1], np.zeros_like(position)]
    resolved = np.stack([id_key, text_key, *span, id_key, text_key])[
        :, max_offset[0] >= 0
    ]
    return np.hstack([resolved, *unresolved])


def _to_padded_matrix(
    sequences: pa.Array, width: int, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hash sequences as the rows of a zero-padded matrix, along with their lengths."""
    words, offsets = arrays.from_binary(sequences, _WORD_TYPE)
    lengths = np.diff(offsets)
    step = -1 if backwards else 1
    return arrays.pad_segments(words[::step], lengths[::step], width)[::step], lengths


def _common_prefix_lengths(suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, in words."""
    lcp = np.logical_and.accumulate(suffixes[1:] == suffixes[:-1], axis=1).sum(axis=1)
    return np.append(0, np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1])))


def _matching_suffix_age_bounds(
    indices: np.ndarray,
    prefix_group: np.ndarray,
    context_hash: np.ndarray,
    rank: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `indices` grouped by prefix and left context, each with its group's min and max rank."""
    indices = indices[
        np.lexsort((rank[indices], context_hash[indices], prefix_group[indices]))
    ]
    is_boundary = np.ones(len(indices) + 1, bool)
    is_boundary[1:-1] = (np.diff(prefix_group[indices]) != 0) | (
        np.diff(context_hash[indices]) != 0
    )
    bounds = np.flatnonzero(is_boundary)
    min_rank = rank[indices[bounds[:-1]]]
    max_rank = rank[indices[bounds[1:] - 1]]
    return (
        indices,
        np.repeat(min_rank, np.diff(bounds)),
        np.repeat(max_rank, np.diff(bounds)),
    )


def _row_hashes(words: np.ndarray) -> np.ndarray:
    position_encoded = words + (np.arange(1, words.shape[1] + 1, dtype=np.uint64) << 32)
    return arrays.mix64(position_encoded).sum(axis=1).view(np.int64)


def _resolve_matches_across_slices(matches_df: DataFrame) -> DataFrame:
    """Resolve matches by comparing each window's first occurrences, at most one per slice."""
    location = struct(*KEY, "start")
    window_spec = Window.partitionBy("anchor", "window")
    with_bounds_df = matches_df.withColumns(
        {
            "oldest": F.min(location).over(window_spec),
            "newest": F.max(location).over(window_spec),
        }
    )
    is_resolved = col("unsettled") == 0
    cut_end = when(is_resolved | (location > col("oldest")), col("cut_end")).otherwise(
        0
    )
    repeated_df = with_bounds_df.filter(is_resolved | (col("oldest") < col("newest")))
    return repeated_df.withColumn("cut_end", cut_end).select(*KEY, *_MATCH_FIELDS)


def _remove_matched_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `matches` to each text and yield the output of `remove_repeated_passages`."""
    for batch in arrays.split_batches(batches):
        texts = batch["text"].to_pylist()
        repeated_words, removed_words = np.zeros((2, batch.num_rows), np.int64)
        char_spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for row in np.flatnonzero(batch["matches"].is_valid()):
            matches = (
                batch["matches"][row]
                .values.flatten()
                .to_numpy()
                .reshape(-1, len(_MATCH_FIELDS))
            )
            passages = _merge_spans(matches[:, :2])
            removals = _merge_spans(matches[:, 2:])
            repeated_words[row], removed_words[row] = (
                np.diff(passages).sum(),
                np.diff(removals).sum(),
            )
            if len(removals):
                texts[row], char_spans[row] = _remove_word_spans(texts[row], removals)
        counts = {
            "doc_id": batch["doc_id"],
            "repeated_words": repeated_words,
            "removed_words": removed_words,
        }
        text_columns = {
            "removed": pa.array(char_spans, _SPANS_TYPE),
            "text": pa.array(texts, batch["text"].type),
        }
        yield pa.record_batch(counts | text_columns)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open spans into sorted (start, end) rows."""
    starts, ends = np.sort(spans[spans[:, 0] < spans[:, 1]], axis=0).T
    has_gap = starts[1:] > ends[:-1]
    merged_starts = np.append(starts[:1], starts[1:][has_gap])
    merged_ends = np.append(ends[:-1][has_gap], ends[-1:])
    return np.column_stack([merged_starts, merged_ends])


def _remove_word_spans(
    text: str, word_spans: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove `word_spans` and return the remaining text and the removed character spans."""
    offsets = arrays.counts_to_offsets(list(map(len, _WORD_AND_GAP.findall(text))))
    bounds = (offsets[word_spans.ravel()] + len(text) - offsets[-1]).tolist()
    retained_spans = zip([0, *bounds[1::2]], [*bounds[0::2], len(text)])
    return "".join(text[start:end] for start, end in retained_spans), list(
        zip(bounds[0::2], bounds[1::2])
    )
