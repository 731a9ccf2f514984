"""Route messages to topics and partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    split,
    struct,
    when,
)

from gaugewell.functions.mqtt import (
    has_misplaced_wildcard,
    is_wildcard,
    levels_match,
    topic_matches,
)
from gaugewell.operators.frames import evaluate_once
from gaugewell.operators.json_objects import with_json_object
from gaugewell.schemas import STRING, build_schema
from gaugewell.sources.shared import truncate_lineage

SENSOR_TOPICS = "sensors/#"
TOPIC_PARTITIONS = 12
MAX_BROADCAST_RULE_BYTES = 64 << 20

_MATCHES_SCHEMA = "array<struct<target: string, least_id: bigint, rules: bigint, wanted: array<string>>>"
# Each indexed topic level costs a join. Deeper levels are matched but not used as lookup keys.
_INDEXED_LEVELS = 8
# Memory overhead per rule, excluding its strings.
_RULE_BYTES = 256


def forward(messages: DataFrame, topic_filter: str = SENSOR_TOPICS) -> DataFrame:
    """Return the MQTT messages that match `topic_filter` as records keyed by topic."""
    return messages.filter(topic_matches(col("topic"), topic_filter)).select(
        *_topic_record_columns()
    )


def route(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the enabled routing rules, returning one record per message and `target_topic`.

    `matching_rules` counts the rules that match for that target, and `rule_id` is their lowest id.
    """
    target = explode(array_distinct("hits.target"))
    target_matches = F.filter(
        "hits", lambda entry: entry["target"] == col("target_topic")
    )
    rule_count = aggregate("hits.rules", lit(0).cast("long"), lambda acc, x: acc + x)
    routed = _with_rule_matches(messages, rules).withColumn("target_topic", target)
    return routed.withColumn("hits", target_matches).select(
        *_topic_record_columns(),
        array_min("hits.least_id").alias("rule_id"),
        rule_count.alias("matching_rules"),
        "target_topic",
    )


def find_unrouted_topics(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the topics that match no enabled rule, with statistics on their dropped traffic."""
    return (
        _with_rule_matches(messages, rules)
        .filter(size("hits") == 0)
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            count_distinct("client_id").alias("clients"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def key_by_device(records: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Key enriched records by device id and hash that key to a `target_partition`.

    Records without a parsable id get a null key and are distributed across all partitions.
    """
    payload = col("msg_value").cast("string")
    parsed = with_json_object(records, "event", payload, build_schema(device_id=STRING))
    keyed = parsed.withColumn("msg_key", col("event.device_id").cast("binary")).drop(
        "event"
    )
    null_key_hash = when(col("msg_key").isNull(), F.hash("partition_no", "msg_offset"))
    return keyed.withColumn(
        "target_partition",
        pmod(null_key_hash.otherwise(F.hash("msg_key")), lit(partitions)),
    )


def _topic_record_columns() -> list[Column]:
    """Return the topic record columns for an MQTT message, using its id as the offset."""
    return [
        pmod(F.hash("topic"), lit(TOPIC_PARTITIONS)).alias("partition_no"),
        col("message_id").alias("msg_offset"),
        col("received_at").alias("broker_ts"),
        col("topic").cast("binary").alias("msg_key"),
        col("payload").alias("msg_value"),
    ]


def _with_rule_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a `hits` array summarizing the enabled rules for each matching filter and target.

    Each topic level is joined to a filter index, and only the resulting candidates are matched in
    full. Messages are never aggregated, so this also works on a streaming DataFrame.
    """
    enabled_rules = rules.filter("enabled")
    rule_bytes = (
        octet_length("topic_filter") + octet_length("target_topic") + _RULE_BYTES
    )
    invalid_filter_col = when(
        has_misplaced_wildcard(col("topic_filter")), col("topic_filter")
    )
    total_bytes, invalid_filter = enabled_rules.select(
        F.sum(rule_bytes), F.min(invalid_filter_col)
    ).first()
    if invalid_filter is not None:
        raise ValueError(f"misplaced wildcard in topic filter {invalid_filter!r}")
    index = truncate_lineage(_index_by_rarest_level(enabled_rules))
    positions = sorted(index.select(collect_set("position")).first()[0])
    if (total_bytes or 0) <= MAX_BROADCAST_RULE_BYTES:
        index = broadcast(index)

    joined = messages.withColumn("levels", split("topic", "/"))
    for position in positions:
        lookup = index.filter(col("position") == position)
        lookup = lookup.select("level", col("filters").alias(f"filters_{position}"))
        join_key = get(array_prepend("levels", ""), position)
        joined = joined.withColumn("level", join_key).join(lookup, "level", "left")
    filters_by_position = array(
        *(f"filters_{position}" for position in positions)
    ).cast(f"array<{_MATCHES_SCHEMA}>")
    candidates = flatten(array_compact(filters_by_position))
    matches = F.filter(
        candidates, lambda entry: levels_match(col("levels"), entry["wanted"])
    )
    return evaluate_once(joined, "hits", matches).select(*messages.columns, "hits")


def _index_by_rarest_level(rules: DataFrame) -> DataFrame:
    """Build an index of `filters`, keying each by its most selective `position` and `level`.

    Positions are 1-based. Wildcard-only filters are indexed under an empty level at position 0,
    which every topic implicitly has.
    """
    filter_levels = split("topic_filter", "/")
    entry = struct("target_topic", F.min("rule_id"), count("*"), filter_levels).alias(
        "entry"
    )
    entries = rules.groupBy("topic_filter", "target_topic").agg(entry)
    exploded_levels = entries.select(
        "entry", posexplode(F.slice(filter_levels, 1, _INDEXED_LEVELS))
    )
    is_literal = ~is_wildcard(col("col"))
    index_keys = exploded_levels.select(
        "entry",
        when(is_literal, col("pos") + 1).otherwise(0).alias("position"),
        when(is_literal, col("col")).otherwise("").alias("level"),
    )
    with_counts = index_keys.join(
        index_keys.groupBy("position", "level").count(), ["position", "level"]
    )
    rarest_key = F.min(
        struct(col("position") == 0, "count", "position", "level")
    ).alias("place")
    grouped_by_key = (
        with_counts.groupBy("entry")
        .agg(rarest_key)
        .groupBy("place.position", "place.level")
    )
    return grouped_by_key.agg(
        collect_list("entry").cast(_MATCHES_SCHEMA).alias("filters")
    )
