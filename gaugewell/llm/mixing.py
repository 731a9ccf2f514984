"""Mix sources to target weights using weighted sampling without replacement.

See Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006). Each source first
contributes as many full epochs as fit its target. For the remainder, each document gets an
exponentially distributed key divided by its quality, and documents are selected in key order until
the word budget is filled.

Selection reduces to one cutoff key per source, so the texts are never sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from gaugewell.llm.corpus import WHITE_SPACE, materialize, text_or_empty
from gaugewell.llm.ordering import with_row_number, with_exclusive_prefix_sums

# Adds a `weight` column to a DataFrame of `source` and `source_size`.
SourceWeights = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-9
_RANDOM_BITS = 52


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> SourceWeights:
    """Weight sources by name, using `default_weight` for unlisted and null sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        names = lit(list(weights)).cast("array<string>")
        values = lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        named_weight = try_element_at(map_from_arrays(names, values), "source")
        return sources.withColumn("weight", coalesce(named_weight, lit(default_weight)))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> SourceWeights:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, "weight", [col("source").asc_nulls_last()])
        cycle_index = (col("weight") % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in cycle])[cycle_index]
        )

    return assign_weights


def prose_ratio() -> Column:
    """Return a simple quality score that decreases with the fraction of digits and symbols in `text`."""
    symbol_count = regexp_count(text_or_empty(), lit(r"[!-@\[-`{-~]"))
    return F.pow(1 - symbol_count / (octet_length(text_or_empty()) + 1), 4)


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    A budget of `volume` times the corpus word count is split across sources by weight. Each target
    is capped at `max_epochs` times the source size, and the excess is redistributed by weight. The
    sampled word count is within half a document of the target. `quality` is a document's sampling
    weight in the final, partial epoch and defaults to `prose_ratio`.

    Returns one row per input row with `doc_id`, `source`, `size` (word count), `source_size`,
    `target`, `copies` and `taken` (word count across all copies).

    Null text has zero words, and a null source is treated as its own source. A source with no words
    or no positive weight gets no budget. Null, NaN and non-positive quality scores are clamped to a
    small minimum. Rows with the same ID, text and quality get the same sampling key and are selected
    or skipped together. Empty input produces an empty result.
    """
    sampling_keys = _draw_sampling_keys(docs, quality, seed)
    budgets = _compute_source_budgets(sampling_keys, weights, volume, max_epochs)
    return _with_copy_counts(sampling_keys, budgets).select(
        *("doc_id", "source", "size", "source_size", "target", "copies"),
        (col("size") * col("copies")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` specifies."""
    budgets = _compute_source_budgets(
        _draw_sampling_keys(docs, quality, seed), weights, volume, max_epochs
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "source", _sampling_key(quality, seed)
    )
    repeats = explode(array_repeat(lit(0), "copies"))
    return _with_copy_counts(keyed_docs, budgets).select("row", repeats).select("row.*")


def _sampling_key(quality: Column | None, seed: int) -> Column:
    """Return an exponential sampling key with rate `quality`, hashed from the row for determinism."""
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    uniform = (random_bits + 0.5) / float(1 << _RANDOM_BITS)
    rate = nanvl(
        (prose_ratio() if quality is None else quality).cast("double"), lit(0.0)
    )
    return (-log(uniform) / greatest(rate, lit(_MIN_QUALITY))).alias("key")


def _draw_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    word_count = (
        regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+"))
        .cast("long")
        .alias("size")
    )
    return materialize(
        docs.select("doc_id", "source", word_count, _sampling_key(quality, seed)),
        "draws",
    )


def _compute_source_budgets(
    sampling_keys: DataFrame, weights: SourceWeights, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, `target`, full `epochs` and the `cutoff` key for its partial epoch."""
    sources = materialize(
        sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size")), "sizes"
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    targets = _allocate_targets(weights(sources), volume, max_epochs).withColumn(
        "epochs", epochs
    )
    targets = materialize(targets, "targets")

    key_sizes = sampling_keys.groupBy("source", "key").agg(F.sum("size").alias("size"))
    key_sizes = _join_on_source(
        with_exclusive_prefix_sums(key_sizes, ["size"], ["key"], by=["source"]), targets
    )
    remaining_budget = col("target") - col("epochs") * col("source_size")
    selected_keys = key_sizes.filter(
        col("size_before") + col("size") / 2 < remaining_budget
    )
    cutoffs = selected_keys.groupBy("source").agg(F.max("key").alias("cutoff"))
    return materialize(_join_on_source(targets, cutoffs), "budgets")


def _allocate_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: a common level per unit of weight, up to each source's cap.

    Sources saturate in order of cap-to-weight ratio. Assuming that the first k are saturated gives a
    candidate level for the rest, and the true level is the maximum over all k.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    capped = sources.withColumns(
        {"weight": weight, "cap": col("source_size") * max_epochs}
    )
    total_words, total_weight = capped.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    saturation_order = [col("cap") / col("weight"), "source"]
    prefix_sums = with_exclusive_prefix_sums(
        capped.filter("weight > 0"), ["cap", "weight"], saturation_order
    )
    remaining_budget = volume * (total_words or 0) - col("cap_before")
    candidate_levels = try_divide(
        remaining_budget, (total_weight or 0) - col("weight_before")
    )
    (level,) = prefix_sums.agg(F.max(candidate_levels)).first()
    target = least(col("cap").cast("double"), col("weight") * (level or 0.0))
    return capped.select("source", "source_size", target.alias("target"))


def _with_copy_counts(df: DataFrame, budgets: DataFrame) -> DataFrame:
    is_selected = coalesce(col("key") <= col("cutoff"), lit(False))
    return _join_on_source(df, budgets).withColumn(
        "copies", col("epochs") + is_selected.cast("int")
    )


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join `lookup` on `source`, null-safely. Spark broadcasts it if its files are small."""
    join_condition = col("source").eqNullSafe(col("about"))
    return df.join(
        lookup.withColumnRenamed("source", "about"), join_condition, "left"
    ).drop("about")
