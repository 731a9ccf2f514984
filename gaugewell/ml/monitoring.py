"""Model monitoring: scoring coverage, feature drift and version comparison."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
)

from gaugewell.functions.numbers import is_finite, total
from gaugewell.functions.times import DAY, WEEK, time_before, utc_date
from gaugewell.ml.evaluation import confusion_counts
from gaugewell.ml.forest import Forest
from gaugewell.ml.registry import CHAMPION, has_alias, version_number
from gaugewell.ml.scoring import is_scorable, verdict
from gaugewell.operators.cumulative import running_totals
from gaugewell.operators.frames import literal_rows, union_all
from gaugewell.schemas import METRICS, STRING, WINDOW_KEY, build_schema
from gaugewell.sources.shared import truncate_lineage

# Limits memory use to this many forests plus the champion, however many versions are saved.
_VERSIONS_PER_PASS = 8
_SCORES_BY_VERSION_TYPE = "array<struct<version_id: bigint, score: double>>"


def scoring_coverage(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Count scored, pending, unscorable and orphaned (scored but not in gold) windows per day."""
    gold_df = metrics.select(*WINDOW_KEY, is_scorable().alias("scorable"))
    scored_df = scores.select(*WINDOW_KEY, lit(True).alias("stored"))
    scorable = col("scorable")
    unscored = isnull("stored")
    return (
        gold_df.join(scored_df, list(WINDOW_KEY), "full")
        .groupBy(utc_date("window_end").alias("window_date"))
        .agg(
            count_if(scorable.isNotNull() & ~unscored).alias("scored"),
            count_if(scorable & unscored).alias("pending"),
            count_if(~scorable & unscored).alias("unscorable"),
            count_if(scorable.isNull()).alias("orphaned"),
        )
    )


def feature_drift(
    metrics: DataFrame,
    now: datetime | None = None,
    recent_period: timedelta = DAY,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Compare each metric's finite values in `recent_period` with the rest of `lookback`.

    `ks_distance` is the exact Kolmogorov-Smirnov distance between the two, null if either is empty.
    """
    is_recent = (col("window_end") >= time_before(now, recent_period)).cast("int")
    periods = {"baseline": 1 - is_recent, "recent": is_recent}
    values = (
        metrics.filter(col("window_end") >= time_before(now, lookback))
        .withColumns(periods)
        .unpivot(list(periods), list(METRICS), "metric", "value")
        .filter(is_finite("value"))
    )
    cumulative_counts = running_totals(values, "value", list(periods), by=["metric"])
    cdfs = [try_divide(f"{period}_so_far", f"{period}_total") for period in periods]
    means = {
        period: try_divide(F.sum(col(period) * col("value")), F.sum(period))
        for period in periods
    }
    # Ensure every metric has an output row, even if it has no values.
    metric_rows = [{"metric": name} for name in METRICS]
    placeholder_df = literal_rows(
        metrics.sparkSession, metric_rows, build_schema(metric=STRING)
    )
    return (
        cumulative_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            *(total(period).alias(f"{period}_count") for period in periods),
            *(mean.alias(f"{period}_mean") for period, mean in means.items()),
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("ks_distance"),
        )
    )


def compare_versions(
    labelled_df: DataFrame, versions: DataFrame, nodes: DataFrame, model_name: str
) -> DataFrame:
    """Evaluate each model version that has saved trees on the labelled windows.

    `disagreements` counts predictions that differ from the champion's; it is null if there is no
    champion with saved trees.
    """
    saved_versions = (
        versions.filter(col("model_name") == model_name)
        .join(nodes.select("version_id").distinct(), "version_id")
        .select(
            "version_id",
            version_number().alias("model_version"),
            has_alias(CHAMPION).alias("is_champion"),
        )
    )
    version_rows = saved_versions.collect()
    champion_id = next(
        (row.version_id for row in version_rows if row.is_champion), None
    )
    batches = list(
        batched((row.version_id for row in version_rows), _VERSIONS_PER_PASS)
    ) or [()]
    results = union_all(
        _evaluate_versions(labelled_df, nodes, ids, champion_id) for ids in batches
    )
    # Empty input produces no result rows, so default the counts to zero.
    count_cols = [
        "tp",
        "fp",
        "tn",
        "fn",
        *([] if champion_id is None else ["disagreements"]),
    ]
    return (
        saved_versions.join(results, "version_id", "left")
        .fillna(0, count_cols)
        .drop("version_id")
    )


def _evaluate_versions(
    labelled_df: DataFrame,
    nodes: DataFrame,
    version_ids: Sequence[int],
    champion_id: int | None,
) -> DataFrame:
    """Compute the `compare_versions` metrics for a batch of versions in one scan of the windows."""

    def build_score(version_id: int) -> Column:
        return Forest.load(nodes.filter(col("version_id") == version_id)).score()

    def build_score_struct(version_id: int) -> Column:
        score = (
            col("champion") if version_id == champion_id else build_score(version_id)
        )
        return struct(lit(version_id).cast("long"), score.alias("score"))

    champion_score = (
        lit(None).cast("double") if champion_id is None else build_score(champion_id)
    )
    scores = array(*map(build_score_struct, version_ids)).cast(_SCORES_BY_VERSION_TYPE)
    prediction = verdict(col("score"))
    return truncate_lineage(
        labelled_df.withColumn("champion", champion_score)
        .select("label", "champion", inline(scores))
        .groupBy("version_id")
        .agg(
            *confusion_counts(prediction),
            avg("score").alias("mean_score"),
            F.sum(F.abs(prediction - verdict(col("champion")))).alias("disagreements"),
        )
    )
