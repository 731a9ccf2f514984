"""NumPy helpers for tasks: ragged arrays, 64-bit hashes and the words of a batch of texts."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = ord(" ")

# Working arrays are up to a hundred times as large as the text that they describe.
_BATCH_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with a quarter megabyte of `text` at a time; a longer text comes alone."""
    release_memory()
    for batch in batches:
        bounds = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        first = 0
        while first < batch.num_rows:
            last = max(
                first + 1, np.searchsorted(bounds, bounds[first] + _BATCH_BYTES) - 1
            )
            yield batch.slice(first, last - first)
            first = last


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its tasks and would else keep it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, run after run."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers or booleans; an empty run gives 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def pad_segments(values: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Consecutive runs of these lengths as the rows of a matrix, filled up with zeros."""
    matrix = np.zeros((len(counts), width), values.dtype)
    matrix[np.arange(width) < counts[:, None]] = values
    return matrix


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of `values`."""
    bounds = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """The values in a string or binary column without nulls, and each row's offset among them."""
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the SplitMix64 finalizer)."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A hash of each `symbols[start:end]`, in constant time, from polynomial prefix sums."""
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(symbols), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    sums = np.cumulative_sum(symbols * powers, include_initial=True)
    return mix64((sums[ends] - sums[starts]) * inverses[starts])


class WordBatch(NamedTuple):
    """The words of several texts. Those of text `i` are `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, made from its bytes eight at a time."""
        chunks = (self.ends - self.starts + 7) >> 3
        depth = ranges(np.zeros_like(chunks), chunks) << 3
        at = np.repeat(self.starts, chunks) + depth
        width = np.minimum(np.repeat(self.ends, chunks) - at, 8)
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        content = eights[at] << (64 - 8 * width).astype(np.uint64)
        mixed = mix64(mix64(content) + (depth + width).astype(np.uint64))
        return segment_sums(mixed, counts_to_offsets(chunks))


def build_translation_table(separators: bytes = b"", fold_case: bool = False) -> bytes:
    """A table for `split_words`: what parts words besides white space, and whether A-Z is a-z."""
    blanks = b"\t\n\v\f\r" + separators
    table = bytes.maketrans(blanks, b" " * len(blanks))
    return table.lower() if fold_case else table


def split_words(texts: pa.Array, table: bytes) -> WordBatch:
    """Find the words of texts without nulls. In the resulting `data`, a blank follows each."""
    raw, bounds = from_binary(texts)
    parted = np.insert(raw, bounds[1:], SPACE_BYTE).tobytes().translate(table)
    data = np.frombuffer(parted + b" " * 8, np.uint8)
    edges = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return WordBatch(
        data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
    )
