"""Helpers for combining and negating boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def fails(condition: Column) -> Column:
    """Return true where `condition` is false or null, i.e. for rows a filter on it would drop."""
    return ~condition.eqNullSafe(True)
