"""Tests for token ID parity with the reference tokenizer and round trips through bit-packed files."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugewell.llm import queries
from gaugewell.llm.bit_packing import BLOCK_IDS, TokenFile, pack_bits, unpack_bits
from gaugewell.llm.token_files import read_token_files, write_token_files
from gaugewell.llm.tokenizing import Encoder, default_tokenizer_file
from tests.comparing import to_pandas, to_sorted_tuples
from tests.llm.corpora import END_ID, documents, random_text, token_ids

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sZ7é\x1c\x85\xa0\u1680\u2003\u3000\u0904語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["unread", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_invalid_utf8_is_encoded_as_replacement_character(encoder):
    # The input is synthetic and deliberately invalid UTF-8.
    ids, _ = encoder.encode(pa.array([b"a \xff b"]).view(pa.string()))
    assert ids.tolist() == token_ids("a \ufffd b")


def test_non_default_tokenizer_encodes_full_texts(spark):
    path = str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
    texts = ["Some Words,  and more.", ""]
    assert encode_texts(Encoder(spark, path, END_ID), texts) == [
        token_ids(text, path) for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    for count in (0, 1, 8, 61):
        ids = np.random.default_rng(count).integers(0, 1 << bits, count, np.uint32)
        packed = pack_bits(ids, bits)
        bitstream = sum(int(value) << (bits * n) for n, value in enumerate(ids))
        assert packed == bitstream.to_bytes(-(-bits * count // 8), "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_token_files_round_trip_in_order_and_support_random_access(
    spark, encoder, tmp_path
):
    rng = random.Random(2)
    long_text = random_text(rng, 60_000)
    rows = [(-5, None), (2, ""), (3, "twice"), (3, "twice"), (4, long_text)]
    rows += [(10 + n, random_text(rng, n % 9)) for n in range(400)] + [(None, "no id")]
    output_dir = tmp_path / "odd name é"
    write_token_files(
        documents(spark, rng.sample(rows, len(rows))), str(output_dir), encoder, 200
    )
    (output_dir / "left-by-a-lost-task.tokens").write_bytes(b"made-up remains")

    token_stream, expected = [], []
    for doc_id, text in rows:
        expected.append(
            (doc_id, len(token_stream), np.array(token_ids(text), "<u4").tobytes())
        )
        token_stream += token_ids(text)
    assert (
        sorted(
            to_sorted_tuples(read_token_files(spark, str(output_dir))),
            key=lambda row: row[1],
        )
        == expected
    )

    manifest = to_pandas(spark.read.parquet(str(output_dir / "manifest"))).sort_values(
        "start"
    )
    assert len(manifest) > 4 and manifest.tokens.sum() == len(token_stream)
    first_file = TokenFile(pa.memory_map(str(output_dir / manifest.file.iloc[0])))
    assert first_file.bits == 16 and first_file.document(4).tolist() == token_ids(
        long_text
    )
    start, stop = BLOCK_IDS - 3, BLOCK_IDS + 11
    assert first_file.read(start, stop).tolist() == token_stream[start:stop]
    with pytest.raises(KeyError):
        first_file.document(5)
    with pytest.raises(ValueError):
        TokenFile(pa.memory_map(str(output_dir / "left-by-a-lost-task.tokens")))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), encoder)


def test_empty_input_returns_no_rows(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "none"), encoder)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_token_output_query_matches_reference_tokenizer(spark, data_dir):
    docs = to_pandas(queries.read_table(spark, data_dir, "documents")).sort_values(
        "doc_id"
    )
    start, expected = 0, []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(to_sorted_tuples(queries.token_output(spark, data_dir))) == expected
