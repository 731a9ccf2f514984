"""The time span covered by a batch, used to prune a large table before joining with it."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from gaugewell.functions.times import HOUR, day_of, floor_time, to_micros, format_period


@dataclass(frozen=True)
class TimeSpan:
    """A set of UTC hours, as formatted strings (`hours`) and epoch microseconds (`starts`)."""

    column: str
    hours: frozenset[str]
    starts: frozenset[int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Collect a timestamp column's distinct hours. Size grows with time range, not row count."""
        hours_df = df.select(floor_time(column, HOUR).alias("hour")).dropna().distinct()
        formatted_df = hours_df.select(
            format_period("hour", hourly=True), unix_micros("hour")
        )
        start_by_hour = dict(formatted_df.collect())
        return cls(column, frozenset(start_by_hour), frozenset(start_by_hour.values()))

    def holds(self) -> Column:
        """Return a predicate matching the span's hours. The min/max bounds enable data skipping."""
        if not self.starts:
            return lit(False)
        bounds = (min(self.starts), max(self.starts) + to_micros(HOUR))
        in_bounds = col(self.column).between(
            *(timestamp_micros(lit(n)) for n in bounds)
        )
        return in_bounds & unix_micros(floor_time(self.column, HOUR)).isin(*self.starts)

    def has_day(self, day: Column) -> Column:
        """Return an IN predicate on the span's dates, so a reset device clock adds only one day."""
        return day.isin(
            [
                lit(date_str).cast("date")
                for date_str in sorted(set(map(day_of, self.hours)))
            ]
        )
