"""Encoding text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
import string
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gaugewell.llm.arrays import (
    from_binary,
    counts_to_offsets,
    pad_segments,
    release_memory,
    mix64,
    to_binary,
)

# Token ids are serialized between operators as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Per-worker cache size, and each entry's limits on fragment bytes (exclusive) and ids (inclusive).
_CACHE_SLOTS = 1 << 20
_CACHE_SLOT_BYTES = 16
_CACHE_SLOT_IDS = 7
# The tokenizer is fastest on texts of about this many words.
_FRAGMENTS_PER_TEXT = 256


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes documents on executors, appending `end_id` to each and no other special tokens.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy.

    Byte-level BPE never merges across words. For such tokenizers, texts are split into fragments at
    word boundaries, and each worker encodes only those missing from its cache. This produces the
    same ids several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.greatest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._by_fragment = _supports_fragment_encoding(json.loads(tokenizer_json))
        # Workers reuse broadcast values across tasks, so the state that `encode` adds persists too.
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Texts must not be null."""
        state = self._shared.value
        if "encode" not in state:
            # Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encode_uncached = partial(_whole, tokenizer)
            state["encode"] = (
                _CachedTokenizer(tokenizer).encode
                if self._by_fragment
                else encode_uncached
            )
            release_memory()
        ids, offsets = state["encode"](_sanitize_utf8(texts))
        return np.insert(ids, offsets[1:], self.end_id), counts_to_offsets(
            np.diff(offsets) + 1
        )


class _CachedTokenizer:
    """A byte-level tokenizer with a fixed-size, direct-mapped cache indexed by fragment hash."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # Each character of a byte-level token represents one byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        id_type = np.min_scalar_type(len(self._token_bytes))
        # The last column of each table stores the entry's length.
        self._keys = np.zeros((_CACHE_SLOTS, _CACHE_SLOT_BYTES), np.uint8)
        self._ids = np.zeros((_CACHE_SLOTS, _CACHE_SLOT_IDS + 1), id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = from_binary(texts)
        fragment_bounds = _find_fragment_boundaries(data, text_bounds)
        fragments = to_binary(data, fragment_bounds).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary).take(fragments.indices)
        ids, offsets = from_binary(encoded, ID_TYPE)
        return ids, offsets[np.searchsorted(fragment_bounds, text_bounds)]

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        prefixes, bounds = from_binary(pc.binary_slice(fragments, 0, _CACHE_SLOT_BYTES))
        keys = pad_segments(prefixes, np.diff(bounds), _CACHE_SLOT_BYTES)
        keys[:, -1] = np.diff(bounds)
        slots = (
            reduce(lambda acc, x: mix64(acc + x), keys.view("<u8").T, 0) % _CACHE_SLOTS
        )
        is_cached = (
            self._keys.take(slots, axis=0).view("<u8") == keys.view("<u8")
        ).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        entries = self._ids.take(slots[hits], axis=0)
        cached_ids = entries[np.arange(_CACHE_SLOT_IDS + 1) < entries[:, -1:]].astype(
            ID_TYPE
        )
        encoded_misses = self._tokenized(fragments.take(misses))
        self._remember(slots[misses], keys[misses], encoded_misses)
        encoded = pa.concat_arrays(
            [to_binary(cached_ids, counts_to_offsets(entries[:, -1])), encoded_misses]
        )
        return encoded.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    def _tokenized(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's ids, encoding adjacent ones together if no token can span them."""
        data, bounds = from_binary(fragments)
        should_split = ~np.isin(
            bounds, _find_fragment_boundaries(data, bounds[:0]), kind="table"
        )
        should_split[::_FRAGMENTS_PER_TEXT] = should_split[-1] = True
        ids, _ = _whole(
            self._tokenizer, to_binary(data, bounds[should_split]).cast(pa.string())
        )
        return to_binary(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), bounds)
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        counts = np.diff(from_binary(encoded, ID_TYPE)[1])
        cacheable = np.flatnonzero(
            (keys[:, -1] < _CACHE_SLOT_BYTES) & (counts <= _CACHE_SLOT_IDS)
        )
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        entries = pad_segments(
            from_binary(encoded.take(to_cache), ID_TYPE)[0],
            counts[to_cache],
            _CACHE_SLOT_IDS + 1,
        )
        entries[:, -1] = counts[to_cache]
        self._keys[slots[to_cache]], self._ids[slots[to_cache]] = (
            keys[to_cache],
            entries,
        )


def _whole(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = pa.array([encoding.ids for encoding in encodings], pa.large_list(pa.uint32()))
    return ids.values.to_numpy(), ids.offsets.to_numpy()


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [t.decode(errors="replace") for t in texts.cast(pa.binary()).to_pylist()]
        )
    return texts


def _supports_fragment_encoding(config: dict) -> bool:
    """Return whether the tokenizer covers all bytes and encodes split and whole text identically."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[\w<|>/\[\]]+", token["content"], re.ASCII)
            and not any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            for token in config.get("added_tokens", [])
        )
    )


def _find_fragment_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus the byte offsets that no byte-level token can span.

    These are where whitespace follows non-whitespace, and where a period or comma follows a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data[np.maximum(whitespace - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace begins with one of the bytes C2, E1, E2 and E3.
    follows_multibyte = (
        ((prev2 > 0xC2) & (prev2 < 0xE0)) | (prev3 == 0xE0) | (prev3 > 0xE3)
    )
    is_boundary[whitespace[((prev1 > 0x20) & (prev1 < 0x7F)) | follows_multibyte]] = (
        True
    )

    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    letters = np.frombuffer(string.ascii_letters.encode(), np.uint8)
    is_boundary[punctuation[np.isin(data[punctuation - 1], letters)]] = True
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
