"""Toxicity scoring with a bag-of-subwords (fastText-style) classifier.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Each text is
represented by the mean embedding of its words' character n-grams and classified by a linear softmax
layer. The embeddings and the classifier are trained jointly. Misspelt and inflected words are
handled because they share most of their n-grams with the form seen in training.

A few words in a hundred can make a text toxic, and averaging over the rest would dilute the signal.
Only subwords significantly associated with toxic texts therefore get an embedding; all others count
as zero. Selected subwords are hashed into a fixed-size embedding table, whatever their number.

Duplicates of a toxic text would make its ordinary words look predictive too. Exact duplicates are
therefore removed, and near duplicates are downweighted to a combined weight of about one text.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, log, when, xxhash64

from gaugewell.llm import arrays
from gaugewell.llm.corpus import limit_arrow_batch_size, materialize, text_or_empty

MAX_TRAINING_ROWS = 20_000
TABLE_ROWS = 1 << 18
THRESHOLD = 0.3

_NGRAM_SIZES = (3, 4, 5, 6)
# Feature selection thresholds: minimum G statistic, and minimum lift in toxic over clean texts.
_SIGNIFICANCE = 12.0
_MIN_LIFT = 10.0

# MinHash sketch size and words per shingle for near-duplicate detection.
_SKETCH_SIZE = 32
_SHINGLE_WORDS = 3

_DIMENSIONS = 16
_STEPS = 300
_LEARNING_RATE = 0.02
_DECAY = 1e-5
# Scale factor for the learned embeddings, since each subword is a tiny fraction of a text.
_UNIT = 1000.0
# Pseudocount for the toxic class, which keeps the log-odds finite when no example is toxic.
_PRIOR = 0.01


class ToxicityModel(NamedTuple):
    """Sorted subword hashes, their `rows` in `embeddings`, and a softmax layer over (clean, toxic).

    Unused rows of the hashed embedding table are not stored.
    """

    vocabulary: np.ndarray
    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _bags_from_texts(texts, self.vocabulary, self.rows)
        return _softmax(bags, len(texts), self.embeddings @ self.output, self.bias)[
            :, 1
        ]


class _Subwords(NamedTuple):
    """Subword hashes for a batch of texts, stored once per distinct word.

    Token `i` belongs to text `text[i]` and is an occurrence of distinct word `word[i]`.
    The subword hashes of distinct word `w` are `hashes[offsets[w]:offsets[w + 1]]`.
    """

    text: np.ndarray
    word: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class _SubwordBags(NamedTuple):
    """Sparse COO matrix where `share` is the relative frequency of table `entry` in `text`."""

    text: np.ndarray
    entry: np.ndarray
    share: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    table_rows: int = TABLE_ROWS,
) -> ToxicityModel:
    """Train on the full text of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_rows` distinct texts are sampled by hash. Subwords are counted in Spark, and each
    predictive subword is hashed to one of `table_rows` embeddings. Only their per-text frequencies
    are collected to the driver as training features.

    Labels with a null id or any other value are ignored. Texts are deduplicated across ids, and a
    text with conflicting labels is treated as toxic. Near duplicates with the same label are all
    kept, with a combined weight of about one text. If a class is absent, every text gets the same
    score, which is near 0 when no example is toxic.
    """
    if table_rows < 1:
        raise ValueError("the table must have at least one row")
    examples = _select_training_examples(limit_arrow_batch_size(docs), labels, max_rows)
    sketches = _build_minhash_sketches(examples).toArrow().sort_by("text_key")
    text_keys = sketches["text_key"].to_numpy()
    toxic = sketches["toxic"].to_numpy()
    weights = _near_duplicate_weights(sketches["runs"].combine_chunks())

    def get_weights(batch: pa.RecordBatch) -> np.ndarray:
        return weights[np.searchsorted(text_keys, batch["text_key"].to_numpy())]

    vocabulary = _select_predictive_subwords(
        examples, get_weights, *np.bincount(toxic, weights, 2).tolist()
    )
    _, embedding_rows = np.unique(vocabulary % table_rows, return_inverse=True)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            bags = _bags_from_texts(batch["text"], vocabulary, embedding_rows)
            offsets = np.searchsorted(bags.text, np.arange(batch.num_rows + 1))
            feature_ids = arrays.to_binary(bags.entry.astype("<i4"), offsets)
            frequencies = arrays.to_binary(bags.share.astype("<f4"), offsets)
            columns = {"text_key": batch["text_key"]}
            yield pa.record_batch(
                columns | {"entries": feature_ids, "shares": frequencies}
            )

    schema = "text_key long, entries binary, shares binary"
    features = (
        examples.mapInArrow(extract_features, schema).toArrow().sort_by("text_key")
    )
    feature_ids, offsets = arrays.from_binary(
        features["entries"].combine_chunks(), "<i4"
    )
    frequencies, _ = arrays.from_binary(features["shares"].combine_chunks(), "<f4")
    bags = _SubwordBags(arrays.segment_ids(np.diff(offsets)), feature_ids, frequencies)
    return _fit_model(vocabulary, embedding_rows, bags, toxic, weights)


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that a document is toxic, based only on its full `text`.

    A text that is null or has no words gets the same score as one with no predictive subwords.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return score(text_or_empty())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row independently and keep those below `threshold`, preserving all columns."""
    return limit_arrow_batch_size(docs).filter(toxicity_score(model) < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts, deduplicating first so duplicates do not count towards `max_rows`."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "text_key", xxhash64("text")
    )
    by_text = texts.drop("text").join(doc_labels, "doc_id").groupBy("text_key")
    deduplicated = by_text.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sampled = broadcast(deduplicated.orderBy("text_key").limit(max_rows))
    return materialize(
        texts.join(sampled, ["doc_id", "text_key"]).distinct(), "examples"
    )


def _split_normalized_words(texts: pa.Array) -> arrays.WordBatch:
    return arrays.split_words(
        texts,
        arrays.build_translation_table(string.punctuation.encode(), fold_case=True),
    )


def _build_minhash_sketches(examples: DataFrame) -> DataFrame:
    """Build each text's MinHash sketch (`runs`): the minimum word-shingle hash in each bucket.

    See Li et al., "One Permutation Hashing" (2012). The hashes are salted with the label.
    """

    def build_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = _split_normalized_words(batch["text"])
            text_ids = arrays.segment_ids(np.diff(words.offsets))
            starts = np.arange(len(words.starts))
            ends = np.minimum(starts + _SHINGLE_WORDS, words.offsets[text_ids + 1])
            salted_hashes = (
                words.hashes() + batch["toxic"].to_numpy().astype(np.uint64)[text_ids]
            )
            hashes = arrays.span_hashes(salted_hashes, starts, ends).view(np.int64)
            sentinel = 2**63 - 1
            min_hashes = np.full((batch.num_rows, _SKETCH_SIZE), sentinel)
            np.minimum.at(
                min_hashes.reshape(-1),
                text_ids * _SKETCH_SIZE + hashes % _SKETCH_SIZE,
                hashes,
            )
            is_filled = min_hashes < sentinel
            sketches = arrays.to_binary(
                min_hashes[is_filled], arrays.counts_to_offsets(is_filled.sum(axis=1))
            )
            yield batch.select(["text_key", "toxic"]).append_column("runs", sketches)

    return examples.mapInArrow(build_sketches, "text_key long, toxic int, runs binary")


def _near_duplicate_weights(sketches: pa.Array) -> np.ndarray:
    """Weight each text by the inverse of the median document frequency of its sketch hashes.

    A text with no near duplicates has weight 1.
    """
    hashes, offsets = arrays.from_binary(sketches, "<i8")
    _, hash_ids, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    spans = zip(offsets, offsets[1:])
    median_freqs = [
        np.median(doc_freqs[hash_ids[start:end]]) if start < end else 1
        for start, end in spans
    ]
    # Round up to multiples of a power of two so that floating-point sums are order-independent.
    return np.ceil(2**24 / np.array(median_freqs)) / 2**24


def _hash_subwords(texts: pa.Array) -> _Subwords:
    """Hash each distinct word and its character n-grams, using spaces as word boundary markers."""
    words = _split_normalized_words(texts)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representatives]
    ends = words.ends[representatives]
    word_bytes = words.data[arrays.ranges(starts, ends - starts + 1)].tobytes()
    lowercased = " " + word_bytes.decode(errors="replace").lower()
    chars = np.frombuffer(lowercased.encode("utf-32-le"), "<u4")

    boundaries = np.flatnonzero(chars == arrays.SPACE_BYTE)
    lengths = (np.diff(boundaries) + 1)[:, None]
    full_word_sizes = np.maximum(lengths, max(_NGRAM_SIZES) + 1)
    sizes = np.hstack([np.tile(_NGRAM_SIZES, (len(lengths), 1)), full_word_sizes])
    counts = np.maximum(lengths - sizes + 1, 0)
    ngram_starts = arrays.ranges(
        np.repeat(boundaries[:-1], sizes.shape[1]), counts.ravel()
    )
    ngram_ends = ngram_starts + np.repeat(sizes.ravel(), counts.ravel())
    hashes = arrays.span_hashes(arrays.mix64(chars), ngram_starts, ngram_ends).view(
        np.int64
    )
    text_ids = arrays.segment_ids(np.diff(words.offsets))
    return _Subwords(
        text_ids, word_ids, hashes, arrays.counts_to_offsets(counts.sum(axis=1))
    )


def _bags_from_texts(
    texts: pa.Array, vocabulary: np.ndarray, embedding_rows: np.ndarray
) -> _SubwordBags:
    subwords = _hash_subwords(texts)
    feature_ids = pa.array(embedding_rows).take(
        pc.index_in(subwords.hashes, pa.array(vocabulary))
    )
    return _bags_from_subwords(
        subwords, feature_ids.fill_null(-1).to_numpy(), len(vocabulary)
    )


def _bags_from_subwords(
    subwords: _Subwords, subword_features: np.ndarray, num_features: int
) -> _SubwordBags:
    """Build bags from each subword's feature id (below `num_features`, -1 if out of vocabulary)."""
    in_vocabulary = subword_features >= 0
    offsets = arrays.counts_to_offsets(in_vocabulary)[subwords.offsets]
    counts = np.diff(offsets)[subwords.word]
    feature_ids = subword_features[in_vocabulary][
        arrays.ranges(offsets[subwords.word], counts)
    ]
    flat_ids, term_counts = np.unique(
        np.repeat(subwords.text, counts) * num_features + feature_ids,
        return_counts=True,
    )
    text_ids, feature_ids = np.divmod(flat_ids, max(num_features, 1))
    totals = np.bincount(subwords.text, np.diff(subwords.offsets)[subwords.word])
    return _SubwordBags(text_ids, feature_ids, term_counts / totals[text_ids])


def _select_predictive_subwords(
    examples: DataFrame,
    get_weights: Callable[[pa.RecordBatch], np.ndarray],
    clean_total: float,
    toxic_total: float,
) -> np.ndarray:
    """Return the sorted hashes of the subwords that predict toxicity, by G-test and lift."""

    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            subwords = _hash_subwords(batch["text"])
            encoded = pa.array(subwords.hashes).dictionary_encode()
            bags = _bags_from_subwords(
                subwords, encoded.indices.to_numpy(), len(encoded.dictionary)
            )
            weights_by_class = np.eye(2)[batch["toxic"].to_numpy()].T * get_weights(
                batch
            )
            clean, toxic = (
                np.bincount(bags.entry, x[bags.text]).astype(float)
                for x in weights_by_class
            )
            yield pa.record_batch(
                {"subword": encoded.dictionary, "toxic": toxic, "clean": clean}
            )

    if not toxic_total or not clean_total:
        return np.empty(0, np.int64)
    counts = examples.mapInArrow(
        count_subwords, "subword long, toxic double, clean double"
    )
    counts = counts.groupBy("subword").agg(
        *(F.sum(x).alias(x) for x in ("toxic", "clean"))
    )

    toxic, clean = col("toxic"), col("clean")
    absent_loglik = _log_likelihood(toxic_total - toxic, clean_total - clean)
    null_loglik = _log_likelihood(lit(toxic_total), lit(clean_total))
    g_statistic = 2 * (_log_likelihood(toxic, clean) + absent_loglik - null_loglik)
    meets_min_lift = toxic / toxic_total >= _MIN_LIFT * clean / clean_total
    predictive = counts.filter(meets_min_lift & (g_statistic >= _SIGNIFICANCE)).select(
        "subword"
    )
    return np.sort(predictive.toArrow()["subword"].to_numpy())


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the class counts at their observed proportions."""

    def n_log_n(n: Column) -> Column:
        return when(n > 0, n * log(n)).otherwise(0.0)

    return n_log_n(toxic) + n_log_n(clean) - n_log_n(toxic + clean)


def _softmax(
    bags: _SubwordBags, num_texts: int, feature_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the class probabilities of each text.

    Averaging is linear, so `feature_logits` holds embeddings with the output layer already applied.
    """
    sums = [
        np.bincount(bags.text, bags.share * column[bags.entry], num_texts)
        for column in feature_logits.T
    ]
    logits = np.column_stack(sums) + bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_model(
    vocabulary: np.ndarray,
    embedding_rows: np.ndarray,
    bags: _SubwordBags,
    labels: np.ndarray,
    weights: np.ndarray,
) -> ToxicityModel:
    """Jointly fit the embeddings, output layer and bias by minimizing cross-entropy with Adam."""
    targets = np.eye(2)[labels]
    embeddings = np.zeros((embedding_rows.max(initial=-1) + 1, _DIMENSIONS))
    output = np.random.default_rng(0).normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, 2))
    bias = np.log(weights @ targets + [1, _PRIOR])
    parameters = [embeddings, output, bias]
    moments = [np.zeros((2, *param.shape)) for param in parameters]

    for step in range(1, _STEPS + 1 if len(vocabulary) else 0):
        errors = (
            _softmax(bags, len(labels), _UNIT * embeddings @ output, bias) - targets
        )
        errors *= (weights / weights.sum())[:, None]
        grad_terms = (bags.share * error[bags.text] for error in errors.T)
        class_grads = [
            np.bincount(bags.entry, terms, len(embeddings)) for terms in grad_terms
        ]
        feature_grads = np.column_stack(class_grads) * _UNIT
        gradients = (
            feature_grads @ output.T + _DECAY * embeddings,
            embeddings.T @ feature_grads + _DECAY * output,
            errors.sum(axis=0),
        )
        for param, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    return ToxicityModel(vocabulary, embedding_rows, _UNIT * embeddings, output, bias)
