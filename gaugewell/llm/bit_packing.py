"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. File layout, in order:

- byte-aligned blocks of token ids, packed least significant bit first
- block offsets in tokens, followed by the total; then the same in bytes (int64)
- document offsets in tokens, followed by the total (int64)
- document ids in ascending order (int64); documents with a null id come last and have no entry
- the bit width and the counts of blocks, documents and document ids (int64), then `MAGIC`
"""

import struct

import numpy as np
import pyarrow as pa

from gaugewell.llm.arrays import counts_to_offsets
from gaugewell.llm.tokenizing import ID_TYPE

MAGIC = b"GWTOKEN1"
BLOCK_IDS = 1 << 16

_TRAILER = "<4q8s"


def pack_bits(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Pack token ids of up to 32 bits each into a contiguous bitstream."""
    # Eight ids fill a whole number of bytes, so the nth id of every group has the same shift.
    groups = np.pad(token_ids, (0, -len(token_ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bit_width + 8), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= (
            groups[:, lane].astype(np.uint64) << shift
        )
    return packed[:, :bit_width].tobytes()[: -(-len(token_ids) * bit_width // 8)]


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` token ids from a bitstream produced by `pack_bits`."""
    groups = np.empty((-(-count // 8), 8), ID_TYPE)
    padded = packed + bytes(bit_width + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        uint64_view = np.ndarray(len(groups), "<u8", padded, byte_offset, bit_width)
        groups[:, lane] = (uint64_view >> shift) & ((1 << bit_width) - 1)
    return groups.ravel()[:count]


class TokenFileWriter:
    """Streams documents into a token file. Documents must be added in ascending id order."""

    def __init__(self, sink: pa.NativeFile, bit_width: int) -> None:
        self._sink, self._bits = sink, bit_width
        self._block_ids: list[int] = []
        self._block_bytes: list[int] = []
        self._lengths: list[int] = []
        self.doc_ids: list[int] = []
        self.total = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, with `offsets` marking their boundaries in `token_ids`."""
        for start in range(0, len(token_ids), BLOCK_IDS):
            block = token_ids[start : start + BLOCK_IDS]
            self._block_ids.append(len(block))
            self._block_bytes.append(self._sink.write(pack_bits(block, self._bits)))
        self._lengths += np.diff(offsets).tolist()
        self.doc_ids += doc_ids.drop_null().to_pylist()
        self.total += len(token_ids)

    def finish(self) -> None:
        """Write the offset tables, document ids and trailer."""
        for counts in (self._block_ids, self._block_bytes, self._lengths):
            self._sink.write(
                counts_to_offsets(np.array(counts, np.int64)).astype("<i8").tobytes()
            )
        self._sink.write(np.array(self.doc_ids, "<i8").tobytes())
        counts = len(self._block_ids), len(self._lengths), len(self.doc_ids)
        self._sink.write(struct.pack(_TRAILER, self._bits, *counts, MAGIC))


class TokenFile:
    """Random-access token file reader. It does not require Spark, so training loops can use it."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER)
        trailer = source.read_at(struct.calcsize(_TRAILER), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.bits, num_blocks, num_docs, num_doc_ids, _ = struct.unpack(
            _TRAILER, trailer
        )
        table_ends = np.cumsum(
            [num_blocks + 1, num_blocks + 1, num_docs + 1, num_doc_ids]
        )
        index_size = 8 * int(table_ends[-1])
        tables = np.split(
            np.frombuffer(
                source.read_at(index_size, trailer_offset - index_size), "<i8"
            ),
            table_ends[:-1],
        )
        self._block_ids, self._block_bytes, self.offsets, self.doc_ids = tables

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [`start`, `stop`), fetching only the enclosing bytes."""
        if not 0 <= start <= stop <= self._block_ids[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        chunks = [np.empty(0, ID_TYPE)]
        while start < stop:
            block_index = np.searchsorted(self._block_ids, start, "right") - 1
            group_index, num_skipped = divmod(
                int(start - self._block_ids[block_index]), 8
            )
            count = int(min(stop, self._block_ids[block_index + 1]) - start)
            byte_offset = int(self._block_bytes[block_index]) + group_index * self.bits
            packed = self._source.read_at(
                -(-(num_skipped + count) * self.bits // 8), byte_offset
            )
            chunks.append(
                unpack_bits(packed, self.bits, num_skipped + count)[num_skipped:]
            )
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`; raise `KeyError` if missing."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.read(self.offsets[doc_index], self.offsets[doc_index + 1])
