"""URL filtering with allow and block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of host and path, so it also
recognizes unlisted variants of listed names. Scoring is a column expression.
"""

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from gaugewell.llm.corpus import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

MAX_TRAINING_URLS = 100_000

_NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Magnitude of the intercept when the training data contains only one class.
_SATURATED_LOG_ODDS = 30.0


@dataclass(frozen=True)
class UrlModel:
    """Linear model of the log-odds of blocking: an intercept and one weight per n-gram bucket."""

    intercept: float
    weights: tuple[float, ...]

    def block_score(self, ngrams: Column) -> Column:
        """Return the probability that a URL with these n-grams should be blocked."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")

        def add_weight(acc: Column, ngram: Column) -> Column:
            # Matches the bucket index that `HashingTF` computes for a long.
            return acc + weights[pmod(F.hash(ngram), lit(len(self.weights)))]

        return 1 / (1 + exp(-aggregate(ngrams, lit(self.intercept), add_weight)))


def train_url_model(
    labelled: DataFrame,
    num_buckets: int = 1 << 15,
    l2_penalty: float = 1e-3,
    max_urls: int = MAX_TRAINING_URLS,
) -> UrlModel:
    """Train the classifier on at most `max_urls` (`url`, `verdict`) rows, sampled by hash.

    Rows with a null or unknown verdict are ignored, and duplicate rows are removed. If only one
    verdict occurs, the model always predicts it. With no examples, it allows every URL.
    """
    valid_urls = (
        labelled.select("url", "verdict")
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    sampled = valid_urls.orderBy(xxhash64("url"), "url", "verdict").limit(max_urls)
    label = (col("verdict") == BLOCK).cast("double").alias("label")
    examples = _with_ngram_hashes(
        sampled.select(*_extract_host_and_path(), label)
    ).select("grams", "label")
    examples = materialize(examples, "url-examples")

    block_rate = examples.agg(avg("label")).first()[0]
    if block_rate in (None, 0.0, 1.0):
        return UrlModel(
            _SATURATED_LOG_ODDS if block_rate else -_SATURATED_LOG_ODDS, (0.0,)
        )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_buckets
    )
    estimator = LogisticRegression(
        regParam=l2_penalty, standardization=False, maxIter=50, tol=1e-4
    )
    model = estimator.fit(hashing_tf.transform(examples))
    return UrlModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's `url` as allowed or blocked.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest matching rule applies, and block rules win ties. If no rule
    matches, the URL is blocked when its `block_score` is at least `threshold`.

    Returns one row per input row, including duplicates: `page_id`, `host` (ASCII-lowercased, with
    any port), `path` (without query and fragment), `rule` (or null), `verdict` and `block_score`.
    A URL that is null or lacks `://` has an empty host and path. URLs are never truncated. A rule
    without a host or verdict matches nothing, and a rule without a path matches every path. Empty
    input returns no rows.
    """
    urls = pages.select("page_id", *_extract_host_and_path())
    scored = _with_ngram_hashes(urls).withColumn(
        "block_score", model.block_score(col("grams"))
    )
    with_rules = scored.drop("grams").join(_rules_by_host(urls, rules), "host", "left")

    best_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["prefix"]))
    )
    prediction = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return with_rules.withColumn("winner", best_match).select(
        *("page_id", "host", "path", "winner.rule"),
        coalesce("winner.verdict", prediction).alias("verdict"),
        "block_score",
    )


def _extract_host_and_path() -> list[Column]:
    url = coalesce(col("url"), lit(""))
    return [
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _with_ngram_hashes(urls: DataFrame) -> DataFrame:
    """Add the hashes of the distinct character n-grams of `host` and `path`."""
    chars = split(_ascii_lower(concat(lit("."), "host", "path", lit("/"))), "")

    def hash_ngrams(size: int) -> Column:
        starts = sequence(lit(1), greatest(F.size("chars") - size + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice("chars", start, size)))

    ngrams = array_distinct(concat(*map(hash_ngrams, _NGRAM_SIZES)))
    return urls.withColumn("chars", chars).withColumn("grams", ngrams).drop("chars")


def _rules_by_host(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each host and its parent domains.

    Hosts are deduplicated before the join, so a frequent host is looked up only once.
    """
    domain = _ascii_lower(col("host"))
    prefix = coalesce(col("path"), lit(""))
    rule_name = concat(domain, prefix)
    rule = struct(
        length(rule_name), "verdict", rule_name.alias("rule"), prefix.alias("prefix")
    )
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK))
    valid_rules = valid_rules.select(domain.alias("domain"), rule.alias("rule"))
    max_depth = valid_rules.agg(F.max(F.size(split("domain", r"\.")))).first()[0] or 1

    suffixes = (
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    hosts = urls.select("host").distinct()
    domains = hosts.withColumn("domain", explode(array_distinct(array(*suffixes))))
    host_rules = (
        domains.join(valid_rules, "domain")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
    return materialize(host_rules, "host-rules")
