"""Tests for grouping devices that fail together, checked against brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from gaugewell.operators.components import connected_components
from gaugewell.operators.linked_failures import group_by_shared_onsets
from gaugewell.schemas import STRING, TIMESTAMP, build_schema
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.rows import at, table


def make_onsets(spark, minutes_by_device):
    rows = (
        {"device_id": d, "onset": at(m)}
        for d, ms in minutes_by_device.items()
        for m in ms
    )
    return table(spark, build_schema(device_id=STRING, onset=TIMESTAMP), rows)


def brute_force_components(onsets):
    neighbours = {
        a: {b for b in onsets if a != b and len(onsets[a] & onsets[b]) > 1}
        for a in onsets
    }
    for device in filter(neighbours.get, onsets):
        component, frontier = set(), {device}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.get, frontier)) - component
        yield device, min(component), len(component), len(neighbours[device])


@pytest.mark.parametrize("ways", [{}, {"quiet_devices": 3, "short_core": 3}])
def test_groups_match_brute_force_with_skewed_onsets(spark, ways):
    rng = random.Random(11)

    def sample_onset_minutes():
        hot_minutes = rng.sample(range(6), rng.choice([0, 0, 1, 1, 2, 3, 5]))
        return {*hot_minutes, *rng.sample(range(10, 300), rng.choice([0, 1, 2, 3, 25]))}

    onsets = {f"pump-{n}": sample_onset_minutes() for n in range(120)}
    onsets |= {"twin": {900, 901}, "Twin": {900, 901}, "near": {900, 902}}
    expected = list(brute_force_components(onsets))
    assert len({group_id for _, group_id, _, _ in expected}) > 1
    assert_rows_equal(
        group_by_shared_onsets(make_onsets(spark, onsets), **ways), expected
    )


def test_counts_are_exact_for_devices_in_different_fleet_wide_events(spark):
    rng = random.Random(12)
    onsets = {
        f"pump-{n}": {m for m in range(30) if rng.random() < 1 / 3} for n in range(700)
    }
    assert_rows_equal(
        group_by_shared_onsets(make_onsets(spark, onsets)),
        list(brute_force_components(onsets)),
    )


def test_two_fleet_wide_onsets_link_large_fleet_without_pairwise_join(spark):
    num_devices = 60_000
    # Devices also share a third onset in pairs, so there are half as many onset patterns as devices.
    minutes = array(lit(-1), lit(-2), floor(col("id") / 2))
    onsets_df = spark.range(num_devices).select(
        col("id").cast("string").alias("device_id"), explode(minutes).alias("onset")
    )
    groups = (
        group_by_shared_onsets(onsets_df)
        .groupBy("group_id", "group_size", "links")
        .count()
    )
    assert to_sorted_tuples(groups) == [
        ("0", num_devices, num_devices - 1, num_devices)
    ]


def test_chain_forms_single_connected_component(spark):
    nodes = random.Random(2).sample(range(24), 24)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (50, 51), (60, 60)], "a int, b int"
    )
    assert_rows_equal(
        connected_components(edges), [*((node, 0) for node in range(1, 24)), (51, 50)]
    )
