"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

import random

import numpy as np

import corpus_pipeline
from tests.comparing import to_pandas
from tests.llm.corpora import documents, random_text, token_ids


def run(spark, input_dir, rows, labels, pipeline=corpus_pipeline.run):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    return to_pandas(pipeline(spark, str(input_dir)))


def test_removes_toxic_and_duplicate_documents_then_mixes_and_packs(spark, tmp_path):
    rng = random.Random(8)
    clean = [(n, random_text(rng, 120), "rare") for n in range(20)] + [
        (None, "no id", "rare")
    ]
    bulk = [(100 + n, random_text(rng, 120), None) for n in range(200)] + [
        (300, None, None)
    ]
    toxic = [(400 + n, random_text(rng, 40) + " blorgface", "rare") for n in range(40)]
    exact_dups = [(500, clean[0][1].replace(" ", "\n"), "rare"), clean[1]]
    near_dups = [
        (501, clean[2][1].upper(), "rare"),
        (502, clean[3][1] + " and more", "rare"),
    ]
    labels = [(row[0], 0) for row in bulk] + [(row[0], 1) for row in toxic[:30]]
    pieces = run(
        spark, tmp_path, clean + bulk + toxic + exact_dups + near_dups, labels
    ).fillna(-1)

    # The small source is upsampled to its three-epoch cap, and the large one is downsampled.
    token_counts = pieces.groupby("doc_id").length.sum()
    expected = {
        -1 if n is None else n: 3 * len(token_ids(text)) for n, text, _ in clean
    }
    assert dict(token_counts[token_counts.index < 100]) == expected
    assert token_counts.index.max() <= 300 and (token_counts.index >= 100).sum() in (
        160,
        161,
    )
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024


def test_training_sequences_contain_tokens_of_all_retained_documents(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        (n, random_text(rng, length), "books")
        for n, length in enumerate([5, 40, 90, 900])
    ]
    duplicate = (9, *rows[1][1:])
    sequences = run(
        spark, tmp_path, [*rows, duplicate], [], corpus_pipeline.training_sequences
    )

    unpacked = []
    for ids, pieces in zip(sequences.ids, sequences.pieces):
        chunks = np.split(
            np.frombuffer(ids, "<u4"), [piece["offset"] for piece in pieces[1:]]
        )
        unpacked += [
            (x["doc_id"], x["start"], list(chunk)) for x, chunk in zip(pieces, chunks)
        ]
    tokens = [
        (doc_id, token) for doc_id, _, chunk in sorted(unpacked) for token in chunk
    ]
    assert tokens == [
        (doc_id, token) for doc_id, text, _ in rows for token in token_ids(text)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, [], []).empty
