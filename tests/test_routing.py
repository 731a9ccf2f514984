"""Tests for MQTT topic filters, routing rules and keyed publishing."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from gaugewell.functions.mqtt import topic_matches
from gaugewell.operators.routing import (
    forward,
    key_by_device,
    route,
    find_unrouted_topics,
)
from gaugewell.queries.common_sql import TYPED_RECORDS
from gaugewell.queries.ingest import publish_keyed_by_device
from gaugewell.schemas import MQTT_MESSAGE, TOPIC_RECORD, TOPIC_RULE
from tests.comparing import assert_rows_equal, to_pandas, run_sql, to_sorted_tuples
from tests.rows import messages, payload, records, table

LEVELS = ["a", "A", "", "$a", "a.", "ab", "a\n"]
TOPICS = [
    t
    for n in (1, 2, 3)
    for levels in product(LEVELS, repeat=n)
    if (t := "/".join(levels))
]
FILTERS = [
    "#",
    "+",
    "a",
    "a/#",
    "a/+",
    "+/a",
    "+/#",
    "a//+",
    "/+/#",
    "$a/+",
    "+/a./#",
    "a/+",
]


def matches(topic, topic_filter):
    levels, patterns = topic.split("/"), topic_filter.split("/")
    if patterns[0] in ("+", "#") and topic.startswith("$"):
        return False
    if patterns[-1] == "#":
        patterns.pop()
        levels = levels[: len(patterns)]
    return len(levels) == len(patterns) and all(
        p in ("+", level) for level, p in zip(levels, patterns)
    )


def rules(spark, filters, enabled=True):
    rows = (
        {
            "rule_id": -n,
            "topic_filter": topic_filter,
            "target_topic": f"t{n % 7}",
            "enabled": enabled,
        }
        for n, topic_filter in enumerate(filters)
    )
    return table(spark, TOPIC_RULE, rows)


def random_filters(count):
    rng = random.Random(4)
    levels = [*LEVELS, "+", "+", *map(str, range(20))]
    prefixes = (rng.choices(levels, k=rng.randint(2, 4)) for _ in range(count))
    return ["/".join(prefix + ["#"] * (prefix[0] == "a")) for prefix in prefixes]


@pytest.mark.parametrize(
    "filters", [FILTERS, random_filters(10_000)], ids=["few", "many"]
)
def test_routing_matches_reference_implementation(spark, filters):
    matched_rule_ids = defaultdict(list)
    for (offset, topic), (n, topic_filter) in product(
        enumerate(TOPICS), enumerate(filters)
    ):
        if matches(topic, topic_filter):
            matched_rule_ids[offset, f"t{n % 7}"].append(-n)
    messages_df = table(spark, MQTT_MESSAGE, messages(TOPICS))
    routed_df = route(messages_df, rules(spark, filters))
    assert_rows_equal(
        routed_df.select("msg_offset", "target_topic", "rule_id", "matching_rules"),
        [
            (*route_key, min(ids), len(ids))
            for route_key, ids in matched_rule_ids.items()
        ],
    )
    unrouted = set(TOPICS) - {TOPICS[offset] for offset, _ in matched_rule_ids}
    assert_rows_equal(
        find_unrouted_topics(messages_df, rules(spark, filters)).select("topic"),
        [(t,) for t in unrouted],
    )


def test_routing_checks_levels_beyond_index_depth(spark):
    messages_df = table(
        spark, MQTT_MESSAGE, messages(["a/" * 20 + "b", "a/" * 20 + "c"])
    )
    assert to_sorted_tuples(
        route(messages_df, rules(spark, ["+/" * 20 + "c"])), "msg_offset"
    ) == [(1,)]


def test_single_filter_matches_reference_implementation(spark):
    messages_df = table(spark, MQTT_MESSAGE, messages(TOPICS))
    actual_df = messages_df.select(
        "topic", array(*(topic_matches(col("topic"), f) for f in FILTERS))
    )
    assert_rows_equal(
        actual_df, [(topic, [matches(topic, f) for f in FILTERS]) for topic in TOPICS]
    )


def test_all_topics_are_unrouted_without_enabled_rules(spark):
    messages_df = table(spark, MQTT_MESSAGE, messages(["a", "a", "b"]))
    disabled_rules = rules(spark, ["#"], enabled=False)
    assert route(messages_df, disabled_rules).isEmpty()
    unrouted_df = find_unrouted_topics(messages_df, disabled_rules)
    assert to_sorted_tuples(unrouted_df, "topic", "messages", "clients") == [
        ("a", 2, 0),
        ("b", 1, 0),
    ]


@pytest.mark.parametrize("topic_filter", ["#/a", "a#", "a/b+"])
def test_rejects_misplaced_wildcard(spark, topic_filter):
    with pytest.raises(ValueError, match="misplaced wildcard"):
        topic_matches(col("topic"), topic_filter)
    with pytest.raises(ValueError, match="misplaced wildcard"):
        route(table(spark, MQTT_MESSAGE, []), rules(spark, [topic_filter]))


def test_forwarding_keys_by_topic_and_preserves_payload_bytes(spark):
    matching_topics = ["sensors", "sensors/", "sensors//泵"]
    near_misses = ["Sensors/a", "/sensors/a", "sensors /a", "sensors_lab/a"]
    # The dummy payload is deliberately invalid UTF-8.
    forwarded_df = forward(
        table(spark, MQTT_MESSAGE, messages(matching_topics + near_misses, b"\xfe"))
    )
    assert_rows_equal(
        forwarded_df.select("msg_key", "msg_value"),
        [(t.encode(), b"\xfe") for t in matching_topics],
    )


def test_message_key_is_raw_device_id(spark):
    key_by_payload = {
        payload(device_id=" Pümp"): " Pümp".encode(),
        payload(device_id=17, pressure="low"): b"17",
        payload(device_id=None): None,
        payload()[:-1]: None,
        None: None,
    }
    keyed_df = key_by_device(table(spark, TOPIC_RECORD, records(key_by_payload)))
    assert_rows_equal(
        keyed_df.select("msg_offset", "msg_key"),
        list(enumerate(key_by_payload.values())),
    )


def test_published_records_are_partitioned_by_device(spark, data_dir):
    published_df = publish_keyed_by_device(spark, data_dir)
    expected_sql = f"""
        SELECT partition_no, msg_offset, encode(device_id) AS msg_key, msg_value
        FROM {TYPED_RECORDS} JOIN enriched_topic USING (partition_no, msg_offset)
    """
    assert_rows_equal(
        published_df.drop("target_partition"), run_sql(data_dir, expected_sql)
    )
    rows = to_pandas(published_df)
    assert set(rows.target_partition) == set(range(12))
    assert rows.groupby("msg_key").target_partition.nunique().max() == 1
