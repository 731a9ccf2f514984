"""Type-preserving string representations of JSON values.

Parsing a JSON object as `map<string, string>` keeps every field but cannot distinguish `1` from
`"1"`. Inserting a space after every quote before parsing preserves the distinction without
affecting validity: the space is ordinary whitespace after a closing quote, and becomes the first
character of the string after an opening quote. The first character of such a *tagged* value
identifies its type, so a schemaless payload needs only one parse. JSON null maps to SQL null.

The parser reformats numbers, e.g. `12345678.5` becomes `1.23456785E7`. When the original text is
needed, `extract_raw_fields` reparses the payload with every number quoted and given a separate tag.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    from_json,
    lit,
    regexp_replace,
    replace,
    substr,
    when,
)

from gaugewell.functions.numbers import parse_number
from gaugewell.schemas import STRING, build_schema

STRING_TAG = " "
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_NUMBER_TAG = "#"
# Group 1: text before the next number outside a string. Group 2: that number, NaN or Infinity.
_NEXT_NUMBER = rf'\G((?:[^"0-9NI-]++|{JSON_STRING})*+)([-+.\w]++)'

# The empty string, false, empty containers and every representation of zero the parser emits.
_BLANK_VALUES = (STRING_TAG, "false", "[]", "{}", "0", "0.0", "-0.0")


def tag_strings(json: Column) -> Column:
    """Tag every string in the JSON text, including object keys."""
    # Normalize quotes escaped as \u0022 to \" so that one replacement can remove the tags later.
    reescaped = _replace(_replace(json, r"\\", r"\u005c"), r"\u0022", r"\"")
    normalized = when(json.contains(r"\u0022"), reescaped).otherwise(json)
    return _replace(normalized, '"', f'"{STRING_TAG}')


def json_type(value: Column) -> Column:
    """Return the type of a tagged value: string, number, boolean, null, array or object."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(STRING_TAG), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_blank(value: Column) -> Column:
    """Check whether a tagged value is falsy: null, "", 0, false, [] or {}."""
    return value.isNull() | value.isin(*_BLANK_VALUES)


def extract_raw_fields(json: Column, field_names: Sequence[str]) -> Column:
    """Extract fields of a valid JSON object as a struct, keeping raw number text for `as_text`."""
    quoted = regexp_replace(tag_strings(json), _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    fields = from_json(
        quoted, build_schema(**{STRING_TAG + name: STRING for name in field_names})
    )
    return fields.cast(build_schema(**dict.fromkeys(field_names, STRING)))


def as_text(value: Column) -> Column:
    """Return the content of a tagged string, or the JSON text of any other value."""
    unquoted = regexp_replace(value, rf'\A{_NUMBER_TAG}|"{_NUMBER_TAG}([^"]*)"', "$1")
    text = when(value.startswith(STRING_TAG), substr(value, lit(2))).otherwise(unquoted)
    return _replace(text, f'"{STRING_TAG}', '"')


def as_number(value: Column) -> Column:
    """Convert a tagged number, boolean or numeric string to a double; otherwise return null."""
    return (
        when(value.startswith(STRING_TAG), parse_number(value))
        .when(value == "true", 1.0)
        .when(value == "false", 0.0)
        .otherwise(_unquote_non_finite(value).try_cast("double"))
    )


def _unquote_non_finite(value: Column) -> Column:
    """Strip the quotes the parser adds to NaN and Infinity. Expects a non-string JSON value."""
    return when(value.startswith('"'), btrim(value, lit('"'))).otherwise(value)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
