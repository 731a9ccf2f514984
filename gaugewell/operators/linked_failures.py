"""Group devices whose anomalies repeatedly start in the same minute.

An *onset* is the start of an anomaly episode, and two devices are linked if they share at least two
onsets. A power outage gives a third of the fleet the same onset, so only *rare* onsets, shared by
few devices, are self-joined. A device's remaining onsets form its *core*, and identical cores are
deduplicated:

* All cores containing the same onset pair (a *key*) are linked; one edge per core connects them.
* Short cores count their links by inclusion-exclusion over their subsets, with no pairwise join.
* Long cores have too many subsets. They are joined to other cores by key or, where that would
  produce too many duplicate matches, compared once with every other core.

Exact counting is therefore quadratic in the number of distinct long cores in the worst case. The
pairwise joins are split into tiles to balance the load.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gaugewell.operators.components import connected_components
from gaugewell.operators.frames import broadcast_if_small, union_all
from gaugewell.operators.incidents import merge_anomaly_episodes
from gaugewell.sources.shared import truncate_lineage

# These thresholds select the counting strategy and do not affect the result.
MAX_RARE_ONSET_DEVICES = 16
MAX_SHORT_CORE_SIZE = 6

_CORES_PER_TILE = 500


def find_linked_failure_groups(scores: DataFrame) -> DataFrame:
    """Return `group_id`, `group_size` and the direct link count (`links`) per linked device."""
    onsets = merge_anomaly_episodes(scores).select(
        "device_id", col("episode_start").alias("onset")
    )
    return group_by_shared_onsets(truncate_lineage(onsets))


def group_by_shared_onsets(
    onsets: DataFrame,
    quiet_devices: int = MAX_RARE_ONSET_DEVICES,
    short_core: int = MAX_SHORT_CORE_SIZE,
) -> DataFrame:
    """Group devices as in `find_linked_failure_groups`, from distinct (device_id, onset) rows."""
    onset_counts = (
        onsets.groupBy("onset").agg(count("*").alias("crowd")).filter(col("crowd") > 1)
    )
    shared_onsets = onsets.join(broadcast_if_small(onset_counts), "onset")
    is_rare = col("crowd") <= quiet_devices
    # Episodes start at least six minutes apart, so a core has at most 240 onsets per day.
    core = sort_array(collect_list("onset")).alias("core")
    device_cores = truncate_lineage(
        shared_onsets.filter(~is_rare).groupBy("device_id").agg(core)
    )

    # Each edge points to a device in the same group and contributes to the source's link count.
    rare_edges = _links_from_rare_onsets(shared_onsets.filter(is_rare), device_cores)
    edges = truncate_lineage(
        rare_edges.unionByName(_links_from_cores(device_cores, short_core))
    )
    components = connected_components(edges.select("device_id", "other"))
    linked_devices = truncate_lineage(
        edges.groupBy("device_id")
        .agg(F.sum("links").alias("links"))
        .filter(col("links") > 0)
        .join(components.withColumnRenamed("node", "device_id"), "device_id", "left")
        .select("device_id", coalesce("root", "device_id").alias("group_id"), "links")
    )
    group_sizes = truncate_lineage(
        linked_devices.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return linked_devices.join(group_sizes, "group_id").select(
        "device_id", "group_id", "group_size", "links"
    )


def _links_from_rare_onsets(
    rare_onsets: DataFrame, device_cores: DataFrame
) -> DataFrame:
    """Return edges for device pairs that are linked only when rare onsets are counted."""
    other_onsets = rare_onsets.select("onset", col("device_id").alias("other"))
    cooccurrences = rare_onsets.join(other_onsets, "onset").filter(
        col("device_id") != col("other")
    )
    pairs = cooccurrences.groupBy("device_id", "other").agg(count("*").alias("quiet"))
    with_cores = pairs.join(device_cores, "device_id", "left")
    with_cores = with_cores.join(
        device_cores.toDF("other", "other_core"), "other", "left"
    )
    core_overlap = coalesce(array_size(array_intersect("core", "other_core")), lit(0))
    linked_pairs = with_cores.filter(
        (core_overlap < 2) & (core_overlap + col("quiet") >= 2)
    )
    return linked_pairs.select("device_id", "other", lit(1).alias("links"))


def _links_from_cores(device_cores: DataFrame, short_core: int) -> DataFrame:
    """Return edges and link counts for devices whose cores share at least two onsets."""
    members = device_cores.filter(size("core") > 1)
    core_id = F.min("device_id").alias("name")
    cores = truncate_lineage(
        members.groupBy("core").agg(core_id, count("*").alias("devices"))
    )
    cores = cores.withColumn("is_long", size("core") > short_core)

    exploded = cores.select("*", posexplode("core").alias("position", "second"))
    onset_pairs = exploded.withColumn(
        "first", explode(F.slice("core", 1, col("position")))
    )
    keyed = onset_pairs.select(
        struct("first", "second").alias("key"), "name", "devices", "is_long"
    )
    key_stats = keyed.groupBy("key").agg(
        F.min("name").alias("least"), count("*").alias("present")
    )
    shared_keys = truncate_lineage(
        keyed.join(truncate_lineage(key_stats.filter(col("present") > 1)), "key")
    )

    same_core_counts = cores.select("name", (col("devices") - 1).alias("links"))
    partial_counts = [
        same_core_counts,
        _count_short_core_links(cores.filter(~col("is_long"))),
        _count_long_core_links(cores, shared_keys),
    ]
    link_counts = (
        union_all(partial_counts).groupBy("name").agg(F.sum("links").alias("links"))
    )
    device_links = members.join(
        truncate_lineage(link_counts.join(cores, "name")), "core"
    )
    core_edges = shared_keys.select("name", "least", lit(0)).distinct()
    return device_links.select("device_id", col("name").alias("other"), "links").union(
        core_edges
    )


def _count_short_core_links(cores: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms that sum to each core's links to devices in other `cores`.

    Weighting every shared subset of k onsets by (-1)^k (k - 1) counts each linked device once.
    """
    masks = cores.withColumn(
        "mask", explode(expr("sequence(1, shiftleft(1, size(core)) - 1)"))
    )
    subset = F.filter("core", lambda _, position: getbit("mask", position) == 1).alias(
        "subset"
    )
    subsets = masks.filter(bit_count("mask") > 1).select("name", "devices", subset)
    subset_counts = truncate_lineage(
        subsets.groupBy("subset").agg(F.sum("devices").alias("holders"))
    )
    weight = (size("subset") - 1) * (1 - 2 * (size("subset") % 2))
    links = weight * (col("holders") - col("devices"))
    return subsets.join(subset_counts, "subset").select("name", links.alias("links"))


def _count_long_core_links(cores: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """For each linked pair involving a long core, emit each core with the other's device count."""
    match_counts = shared_keys.groupBy("name").agg(
        F.sum(col("present") - 1).alias("meetings")
    )
    candidates = truncate_lineage(cores.join(match_counts, "name"))
    num_candidates = candidates.count()
    candidates = candidates.withColumn(
        "scans", col("is_long") & (col("meetings") > num_candidates)
    )

    scan_pairs = _join_core_pairs(
        candidates, "scans", lit(math.ceil(num_candidates / _CORES_PER_TILE)), []
    )
    scan_matches = scan_pairs.filter(
        size(array_intersect("one.core", "other.core")) > 1
    )
    remaining_keys = shared_keys.join(candidates.filter("scans"), "name", "left_anti")
    key_matches = _join_core_pairs(
        remaining_keys, "is_long", ceil(col("present") / _CORES_PER_TILE), ["key"]
    )

    endpoints = array(
        struct("one.name", col("other.devices").alias("links")),
        struct("other.name", col("one.devices").alias("links")),
    ).alias("ends")
    return (
        scan_matches.select(endpoints)
        .union(key_matches.select(endpoints).distinct())
        .select(inline("ends"))
    )


def _join_core_pairs(
    cores: DataFrame, flag_col: str, num_tiles: Column, join_keys: list[str]
) -> DataFrame:
    """Self-join on `join_keys`, emitting each (`one`, `other`) pair once if either is flagged."""
    hashed_tile = pmod(xxhash64("name"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    row_struct = struct(*cores.columns)
    left = cores.filter(flag_col).select(
        *join_keys,
        row_struct.alias("one"),
        hashed_tile.alias("x"),
        all_tiles.alias("y"),
    )
    right = cores.select(
        *join_keys,
        row_struct.alias("other"),
        all_tiles.alias("x"),
        hashed_tile.alias("y"),
    )
    # The input is small but expensive to join, so fix the partition count to stop AQE coalescing.
    num_partitions = int(cores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(num_partitions, *join_keys, "x", "y").join(
        right, [*join_keys, "x", "y"]
    )
    return pairs.filter(
        ~col(f"other.{flag_col}") | (col("one.name") < col("other.name"))
    )
