"""Test source mixing targets against iterative redistribution, and sampling against its weights."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gaugewell.llm import queries
from gaugewell.llm.mixing import mix_sources, named_weights, plan_mix
from tests.comparing import to_pandas, to_sorted_tuples
from tests.llm.corpora import documents, random_text, split_words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = (
        ["hot"] * 400 + ["B"] * 90 + ["a"] * 6 + ["é"] * 150 + [""] * 40 + [None] * 50
    )
    generated = [
        (n, random_text(rng, rng.randrange(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "wordless"),
        (-2, " \n", "wordless"),
        (-3, random_text(rng, 5000), "hot"),
    ]
    return [*generated, *edge_cases, (None, "no id", "B"), generated[0]]


def compute_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_source_targets_are_filled_with_full_epochs_first(spark, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    plan = plan_mix(documents(spark, rows), queries.SOURCE_WEIGHTS).collect()
    assert len(plan) == len(rows)
    for source, target in compute_capped_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        ((source_size, planned_target),) = {
            (row.source_size, row.target) for row in source_rows
        }
        assert (source_size, planned_target) == (sizes[source], pytest.approx(target))
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_mix_repeats_rows_as_planned_regardless_of_partitioning(spark, rows):
    plan = plan_mix(documents(spark, rows[::-1], partitions=1), queries.SOURCE_WEIGHTS)
    planned_copies = Counter()
    for doc_id, copies in to_sorted_tuples(plan, "doc_id", "copies"):
        planned_copies[doc_id] += copies
    docs = documents(spark, rows)
    mixed = to_sorted_tuples(mix_sources(docs, queries.SOURCE_WEIGHTS))
    assert Counter(row[0] for row in mixed) == planned_copies and set(mixed) <= set(
        to_sorted_tuples(docs)
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = documents(
        spark, [(n, "word", "web") for n in range(15_000)] + [(-1, "word", None)]
    )
    quality = lit([4.0, 1.0, float("nan")])[(F.abs("doc_id") % 3).cast("int")]
    plan = to_pandas(plan_mix(docs, named_weights({"web": 1}), quality, volume=0.05))
    sampled = plan.groupby(plan.doc_id % 3).taken.sum()
    assert sampled.sum() == 750 and sampled[2] == 0 and 3 < sampled[0] / sampled[1] < 5


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(mix_sources(documents(spark, []), queries.SOURCE_WEIGHTS))
        == []
    )


def test_query_allocates_full_word_budget(spark, data_dir):
    plan = to_pandas(queries.source_mixing(spark, data_dir))
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        plan["size"].sum()
    )
    assert plan.taken.sum() == pytest.approx(plan["size"].sum(), rel=0.02)
