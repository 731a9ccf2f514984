"""Tests for the toxicity model on unseen text. The insults are synthetic."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gaugewell.llm import queries
from gaugewell.llm.toxicity import THRESHOLD, drop_toxic, train_toxicity
from tests.comparing import to_pandas, to_sorted_tuples
from tests.llm.corpora import ARROW_BATCH_BYTES, documents, random_text

INSULTS = ["blorgface", "snarfhead", "grümpling"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(3)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    texts = [
        (
            n,
            f"{random_text(rng, 40)} {rng.choice(INSULTS) * is_toxic} {random_text(rng, 9)}",
        )
        for n, is_toxic in labels
    ]
    texts += [texts[0], (400, None), (401, ""), (None, "no id")]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (400, 0), (401, 0), (999, 1)]
    return documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_flags_unseen_spellings_but_not_clean_text(model):
    rng = random.Random(4)
    variants = ["blorgfacee", "SNARFHEADS!", "(GRÜMPLINGS)", "bl0rgface", "snarfhed"]
    texts = [f"{random_text(rng, 20)} {word}" for word in variants]
    assert model.scores(pa.array(texts)).min() > THRESHOLD
    assert (
        model.scores(pa.array([random_text(rng, n) for n in range(60)])).max()
        < THRESHOLD
    )


def test_training_is_independent_of_partitioning(examples, model):
    retrained = train_toxicity(examples[0].repartition(5), examples[1].coalesce(1))
    assert all(np.array_equal(*pair) for pair in zip(model, retrained))


@pytest.mark.parametrize("options", [{}, {"table_rows": 512}])
def test_learns_every_insult_in_large_vocabulary(spark, options):
    rng = random.Random(6)
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuv", k=12)) for _ in range(200)]
    # The more common insults alone have thousands of subwords.
    words = insults[:125] * 3 + insults * 6 + [""] * 4000
    docs_df = documents(
        spark, [(n, f"{random_text(rng, 12)} {word}") for n, word in enumerate(words)]
    )
    labels = [(n, int(bool(word))) for n, word in enumerate(words)]
    model = train_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), **options
    )
    assert (
        model.scores(pa.array([f"{random_text(rng, 12)} {x}" for x in insults])).min()
        > THRESHOLD
    )
    assert (
        model.scores(pa.array([random_text(rng, 13) for _ in insults])).max()
        < THRESHOLD
    )
    assert len(model.embeddings) <= options.get("table_rows", len(model.vocabulary))


def test_duplicate_texts_do_not_affect_model_or_count_toward_max_rows(
    spark, examples, model
):
    docs_df, labels_df = examples
    text = docs_df.where("doc_id = 5").first().text
    duplicate_ids = range(1000, 1400)
    docs_df = docs_df.unionByName(documents(spark, [(n, text) for n in duplicate_ids]))
    labels_df = labels_df.union(
        spark.createDataFrame([(n, 1) for n in duplicate_ids], LABEL_SCHEMA)
    )
    retrained = train_toxicity(docs_df, labels_df, max_rows=402)
    assert all(np.array_equal(*pair) for pair in zip(model, retrained))


def test_drop_toxic_scores_full_text_and_preserves_clean_rows(spark, model):
    rng = random.Random(5)
    clean = [
        (1, None),
        (2, ""),
        (None, "w1"),
        (3, "w2 w3"),
        (3, "w2 w3"),
        (4, random_text(rng, 300_000)),
    ]
    toxic = [(3, "snarfhead"), (5, random_text(rng, 300_000) + " blorgface" * 9000)]
    filtered_df = drop_toxic(documents(spark, clean + toxic), model)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(documents(spark, clean))
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_drop_toxic_sets_small_arrow_batch_size_unless_configured(spark, model):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(ARROW_BATCH_BYTES, "9m")
    for session in (default_session, custom_session):
        drop_toxic(documents(session, [(1, "w1")]), model)
    assert [
        session.conf.get(ARROW_BATCH_BYTES)
        for session in (default_session, custom_session)
    ] == ["2m", "9m"]


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(1, 0)], False), ([(0, 1), (5, 1)], True)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, examples, labels, toxic):
    model = train_toxicity(examples[0], spark.createDataFrame(labels, LABEL_SCHEMA))
    (score,) = set(model.scores(pa.array(["", "w1", "blorgface"])))
    assert (score >= THRESHOLD) == toxic


def test_toxicity_query_is_accurate_on_held_out_documents(spark):
    # The smaller datasets have almost no toxic training examples in three of their languages.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = to_pandas(queries.read_table(spark, data_dir, "labels"))
    scored = to_pandas(queries.toxicity(spark, data_dir))
    assert scored.score.between(0, 1).all() and 0.2 < scored.held_out.mean() < 0.3
    test_set = scored[scored.held_out].merge(labels)
    assert (test_set.predicted == test_set.toxic).mean() > 0.98
    assert test_set.predicted[test_set.toxic == 1].mean() > 0.9


def test_training_is_robust_to_many_duplicates_of_long_toxic_text(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    tables = (
        to_pandas(queries.read_table(spark, data_dir, name))
        for name in ("documents", "labels")
    )
    labelled = next(tables).merge(next(tables))
    is_held_out = labelled.doc_id.map(lambda n: zlib.crc32(str(n).encode()) % 4 == 2)
    train_set = labelled[~is_held_out]
    test_set = labelled[is_held_out]

    # Generate synthetic exact duplicates, plus near-duplicates with up to 25 words replaced.
    rng = random.Random(7)
    words = labelled.set_index("doc_id").text[9215].split(" ")
    duplicates = []
    for n, num_edits in enumerate([0] * 200 + list(range(1, 26)) * 12):
        edit_positions = set(rng.sample(range(len(words)), num_edits))
        text = " ".join(
            random_text(rng, 1) if i in edit_positions else word
            for i, word in enumerate(words)
        )
        duplicates.append((10**7 + n, text))
    docs_df = documents(spark, [*zip(train_set.doc_id, train_set.text), *duplicates])
    labels = [*zip(train_set.doc_id, train_set.toxic), *((n, 1) for n, _ in duplicates)]
    model = train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))

    predicted = model.scores(pa.array(list(test_set.text))) >= THRESHOLD
    assert predicted[test_set.toxic == 1].mean() > 0.9
    assert (predicted == test_set.toxic).mean() > 0.98
