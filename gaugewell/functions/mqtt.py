"""MQTT topic filters as column predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, get, size, when

_REGEX_SYMBOLS = frozenset(r"\.^$*?()[]{}|")


def topic_matches(topic: Column, topic_filter: str) -> Column:
    """Check whether `topic` matches an MQTT topic filter.

    Levels are separated by `/` and may be empty. `+` matches one level and a trailing `#` matches
    zero or more remaining levels. A filter with a leading wildcard excludes broker system topics,
    which start with `$`. Filters without `+` compile to comparisons that allow predicate pushdown.
    """
    levels = topic_filter.split("/")
    is_multilevel = levels[-1] == "#"
    prefix_levels = levels[:-1] if is_multilevel else levels
    if any("#" in level or ("+" in level and level != "+") for level in prefix_levels):
        raise ValueError(f"misplaced wildcard in topic filter {topic_filter!r}")

    if not prefix_levels:
        return ~topic.startswith("$")
    if "+" not in prefix_levels:
        prefix = "/".join(prefix_levels)
        return (
            (topic == prefix) | topic.startswith(f"{prefix}/")
            if is_multilevel
            else topic == prefix
        )

    anchor = r"\A(?!\$)" if prefix_levels[0] == "+" else r"\A"
    pattern = "/".join(
        "[^/]*+" if level == "+" else _escape_regex(level) for level in prefix_levels
    )
    return topic.rlike(anchor + pattern + (r"(?:/|\z)" if is_multilevel else r"\z"))


def is_wildcard(level: Column) -> Column:
    """Check whether a filter level is `+` or `#`."""
    return level.isin("+", "#")


def has_misplaced_wildcard(topic_filter: Column) -> Column:
    """Check whether a wildcard occupies only part of a level, or anything follows a `#`."""
    return topic_filter.rlike(r"(?s)[^/][+#]|\+[^/]|#.")


def levels_match(topic_levels: Column, filter_levels: Column) -> Column:
    """Like `topic_matches`, but with the topic and filter both given as array columns of levels."""
    is_multilevel = element_at(filter_levels, -1) == "#"
    depth_diff = size(topic_levels) - size(filter_levels)
    is_excluded = is_wildcard(filter_levels[0]) & topic_levels[0].startswith("$")
    mismatches = F.filter(
        filter_levels,
        lambda level, i: ~is_wildcard(level) & (level != get(topic_levels, i)),
    )
    return (
        when(is_multilevel, depth_diff >= -1).otherwise(depth_diff == 0)
        & ~is_excluded
        & (size(mismatches) == 0)
    )


def _escape_regex(level: str) -> str:
    return "".join(f"\\{char}" if char in _REGEX_SYMBOLS else char for char in level)
