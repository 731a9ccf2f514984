"""Numeric column helpers that safely handle dirty sensor data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

SEED = 42

_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_SPACE = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = rf"(?i)\A{_SPACE}([+-]?(?:{_DECIMAL}|infinity|inf|nan)){_SPACE}\z"


def is_finite(value: Column | str) -> Column:
    """Check whether `value` is finite: false for NaN and infinity, null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite(name: str) -> Column:
    """Replace NaN and infinity in the column with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or null."""
    return when(denominator != 0, numerator / denominator).otherwise(0.0)


def probability_bin(name: str) -> Column:
    """Bucket values in [0, 1] into equal-width bins 0 to 9; a value of 1 falls in the last bin."""
    return least(floor(col(name) * 10), lit(9)).cast("int")


def parse_number(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is invalid.

    Accepts surrounding whitespace, a sign, an exponent, single underscores between digits and the
    literals inf, infinity and nan. A plain cast would also accept `1.5f` and `0x1p3`.
    """
    number_text = lower(regexp_extract(text, _NUMBER_PATTERN, 1))
    return regexp_replace(number_text, r"_|[+-](?=nan)", "").try_cast("double")


def uniform(*key: Column | str, seed: int = SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on `key` and `seed`.

    Unlike `rand`, it is deterministic regardless of row order, file layout or task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(1 << 53)
