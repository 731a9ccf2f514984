"""Strict parsing of payloads that should contain exactly one JSON object."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from gaugewell.functions.json_values import (
    JSON_STRING,
    STRING_TAG,
    as_text,
    tag_strings,
    extract_raw_fields,
)
from gaugewell.functions.logic import any_of
from gaugewell.operators.frames import evaluate_once
from gaugewell.schemas import STRING, build_schema

_SENTINEL_FIELD = "_seal"
# Prefixes of values the parser may have normalized: decimals, -0, NaN, Infinity, arrays, objects.
_MAYBE_NORMALIZED_PATTERN = r'\A(?:-?\d++\.|-0|["\[{])'
# Infinity literals that only Spark's parser accepts as numbers.
_SPARK_ONLY_INFINITIES = ("+INF", "-INF", "+Infinity")


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` with `schema` into `output_col`; null unless it is exactly one JSON object.

    Unquoted NaN, Infinity and -Infinity are allowed. A struct schema may contain string and double
    fields; a number in a string field keeps its original digits.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array and
    followed by a sentinel object containing its hash. The sentinel is parsed as the second element
    only if the text was a single value.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        build_schema(schema, **{_SENTINEL_FIELD: STRING}) if is_struct else schema
    )
    json, parsed = col("_json"), col("_parsed")
    sentinel = xxhash64(json).cast("string")
    wrapped = concat(
        lit("["), json, lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}]')
    )
    df = evaluate_once(
        df.withColumn("_json", text),
        "_parsed",
        from_json(wrapped, ArrayType(element_type), {"allowSingleQuotes": "false"}),
    )
    is_valid = (
        get(parsed, 1)[_SENTINEL_FIELD] == sentinel
    ) & ~_has_spark_only_infinity(json)
    value = get(parsed, 0).dropFields(_SENTINEL_FIELD) if is_struct else get(parsed, 0)
    df = df.withColumn(output_col, when(is_valid, value))
    return (
        _restore_raw_values(df, output_col, json, schema) if is_struct else df
    ).drop("_json", "_parsed")


def with_json_fields(df: DataFrame, payload_col: str) -> DataFrame:
    """Add the top-level fields of a binary payload as the arrays `field_names` and `field_values`.

    Both hold tagged values in reverse field order, so looking up a duplicate key finds its last
    occurrence. They are null unless the payload is a single JSON object in valid UTF-8.
    """
    text = col("_text")
    decoded = df.withColumn("_text", try_validate_utf8(col(payload_col).cast("string")))
    parsed = with_json_object(
        decoded, "_fields", tag_strings(text), MapType(STRING, STRING)
    )
    return parsed.select(
        *df.columns,
        reverse(map_keys("_fields")).alias("field_names"),
        reverse(map_values("_fields")).alias("field_values"),
    )


def has_field(name: str) -> Column:
    """Return whether the payload parsed by `with_json_fields` has a field with this exact name."""
    return array_contains("field_names", STRING_TAG + name)


def field_value(name: str) -> Column:
    """Return a field's tagged value, or null if the field is missing or null."""
    position = array_position("field_names", STRING_TAG + name)
    return get("field_values", (position - 1).cast("int"))


def _restore_raw_values(
    df: DataFrame, struct_col: str, json: Column, schema: StructType
) -> DataFrame:
    """Undo parser normalization in a struct, reparsing only the rare rows that may be affected."""
    reparse_conditions, fields = [], []
    for field in schema:
        value = col(struct_col)[field.name]
        raw_value = as_text(col("_verbatim")[field.name])
        if field.dataType == STRING:
            reparse_conditions.append(value.rlike(_MAYBE_NORMALIZED_PATTERN))
            restored = raw_value
        else:
            reparse_conditions.append(F.abs(value) == math.inf)
            restored = when(~raw_value.isin(*_SPARK_ONLY_INFINITIES), value)
        fields.append(
            when(isnull("_verbatim"), value).otherwise(restored).alias(field.name)
        )
    raw_fields = when(
        any_of(reparse_conditions), extract_raw_fields(json, schema.names)
    )
    restored_struct = when(isnotnull(struct_col), struct(*fields))
    return (
        evaluate_once(df, "_verbatim", raw_fields)
        .withColumn(struct_col, restored_struct)
        .drop("_verbatim")
    )


def _has_spark_only_infinity(json: Column) -> Column:
    """Check for an unquoted +INF, -INF or +Infinity, which only Spark's parser accepts."""
    is_candidate = json.contains("INF") | json.contains("+I")
    return is_candidate & regexp_replace(json, JSON_STRING, "").rlike(r"INF|\+I")
