"""Test repeated passage removal against a brute-force index of all word n-grams."""

import random
from collections import defaultdict

import pytest

from gaugewell.llm import queries
from gaugewell.llm.repeated_passages import remove_repeated_passages
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, random_text, split_words


def brute_force(rows, min_words):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    ngram_index = defaultdict(list)
    for row in distinct_rows:
        words = split_words(row[1])
        for start in range(len(words) - min_words + 1):
            ngram_index[hash(tuple(words[start : start + min_words]))].append(
                (row, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for matches in (matches for matches in ngram_index.values() if len(matches) > 1):
        for i, (row, start) in enumerate(matches):
            repeated[row].update(range(start, start + min_words))
            removed[row].update(range(start, start + min_words * (i > 0)))
    for row in rows:
        removed_indices = removed[row]
        remaining = [
            word
            for i, word in enumerate(split_words(row[1]))
            if i not in removed_indices
        ]
        yield row[0], len(repeated[row]), len(removed_indices), remaining


def assert_matches_brute_force(result_df, rows, min_words):
    actual = to_sorted_tuples(
        result_df, "doc_id", "repeated_words", "removed_words", "text"
    )
    actual = [(*fields, split_words(text)) for *fields, text in actual]
    assert sorted(actual, key=str) == sorted(brute_force(rows, min_words), key=str)


@pytest.mark.parametrize(
    "min_words, vocabulary", [(1, 3000), (7, 3), (12, 2), (50, 5000)]
)
def test_finds_all_repeated_ngrams(spark, min_words, vocabulary):
    rng = random.Random(min_words)
    passage = random_text(rng, 2 * min_words, vocabulary).split()
    rows = [(-1, None), (-2, ""), (-3, "again " * 200), (None, " ".join(passage))]
    rows += [(-4, random_text(rng, 80))] * 2
    for doc_id in range(200):
        excerpt = " ".join(
            passage[rng.randrange(min_words) : -rng.randrange(min_words) or None]
        )
        context = [random_text(rng, rng.randrange(20), vocabulary) for _ in range(2)]
        rows.append((doc_id, f" {excerpt} ".join(context)))
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), min_words), rows, min_words
    )


def test_removes_only_repeated_passage_from_long_text_regardless_of_whitespace(spark):
    rng = random.Random(0)
    passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    prefix = f"\n é {random_text(rng, 200_000, vocabulary=10**6)} {short_passage} x\t"
    respaced = passage.replace(" ", " \n") + "  "
    rows = [(1, f"{passage} y {short_passage}"), (2, f"{prefix}{respaced}end ")]
    span = {"start": len(prefix), "end": len(prefix + respaced)}
    expected = [(1, 50, 0, [], rows[0][1]), (2, 50, 50, [span], f"{prefix}end ")]
    assert (
        to_sorted_tuples(remove_repeated_passages(documents(spark, rows))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    rows = to_sorted_tuples(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert_matches_brute_force(queries.suffix_array_dedup(spark, data_dir), rows, 50)
