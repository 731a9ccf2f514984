"""Tests for vibration trends against hand-calculated expected values."""

from gaugewell.operators.wear import compute_vibration_trends
from gaugewell.schemas import READING
from tests.comparing import assert_rows_equal
from tests.rows import MINUTES_PER_DAY, INF, NAN, at, reading, table


def test_trends_use_daily_lower_medians_over_last_week(spark):
    vibration_by_device = {
        "rising": {
            -1: [9.0],
            0: [1.0, 5.0],
            2: [2.0, 2.0, NAN, 8.0],
            3: [9.0],
            6: [4.0],
            7: [9.0],
        },
        "worn": {1: [9.0], 2: [8.0], 3: [7.0]},
        "steady": {1: [0.0], 2: [0.0], 3: [0.0]},
        "new": {4: [INF], 5: [1.0], 6: [2.0]},
    }
    rows = [
        reading(device, day * MINUTES_PER_DAY, vibration=value)
        for device, vibration_by_day in vibration_by_device.items()
        for day, values in vibration_by_day.items()
        for value in values
    ]
    assert_rows_equal(
        compute_vibration_trends(
            table(spark, READING, rows), now=at(7 * MINUTES_PER_DAY)
        ),
        [
            ("rising", 4, at(6 * MINUTES_PER_DAY).date(), 4.0, 0.5, 6.0),
            ("worn", 3, at(3 * MINUTES_PER_DAY).date(), 7.0, -1.0, 0.0),
            ("steady", 3, at(3 * MINUTES_PER_DAY).date(), 0.0, 0.0, None),
        ],
    )
    assert compute_vibration_trends(table(spark, READING, [])).isEmpty()
