"""Strict JSON parsing that accepts exactly one standard JSON value.

Spark's parser stops after the first value and ignores trailing content. To detect this, the input
is wrapped in an array whose second element is a sentinel: the hash of the input. The sentinel is
parsed as the second element only if the input was a single complete value.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    substring,
    trim,
    when,
    xxhash64,
)

from creditloom.functions.literals import literal_map

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps each Spark type that a parsed variant can have to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _parse_with_sentinel(
    text: Column,
    element_type: str,
    sentinel_format: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    sentinel = xxhash64(text)
    prefix, suffix = sentinel_format.split("SEAL")
    wrapped = concat(lit("["), text, lit(f",{prefix}"), sentinel, lit(f"{suffix}]"))
    pair = from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)
    return when(
        (size(pair) == 2) & (get_sentinel(get(pair, 1)) == sentinel), get(pair, 0)
    )


def object_type(fields: str) -> str:
    """Return the struct type for parsed objects: the DDL ``fields`` plus a sentinel field."""
    return f"struct<{fields}, _seal bigint>"


def is_json(text: Column) -> Column:
    """Check whether the text is valid JSON of any type; false for null input."""
    value = _parse_with_sentinel(text, "string", "SEAL", lambda x: x.try_cast("bigint"))
    return value.isNotNull() | trim(text, lit(" \t\r\n")).eqNullSafe("null")


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse a single JSON object into a struct with the DDL ``fields``; null for other input.

    Spark treats a malformed field value as missing. Use ``is_json`` to distinguish the two.
    """
    return _parse_with_sentinel(
        text, object_type(fields), '{"_seal":SEAL}', lambda x: x["_seal"]
    )


def parse_json_object_array(text: Column, fields: str) -> Column:
    """Parse a single JSON array of objects and nulls into a struct array; null for other input."""
    array_type = f"array<{object_type(fields)}>"
    return _parse_with_sentinel(
        text, array_type, '[{"_seal":SEAL}]', lambda x: get(x, 0)["_seal"]
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    types_by_prefix = {
        spark_type[:4]: type_name for spark_type, type_name in _JSON_TYPES.items()
    }
    return literal_map(types_by_prefix, "string")[
        substring(schema_of_variant(value), 1, 4)
    ]


def extract_json_scalar(text: Column, *path: str) -> Column:
    """Extract the scalar at a key path as a string; null if missing, non-scalar or invalid JSON."""

    def extract_as(value_type: str) -> Column:
        fields = f"{path[-1]} {value_type}"
        for key in reversed(path[:-1]):
            fields = f"{key} struct<{fields}>"
        return reduce(Column.getField, path, parse_json_object(text, fields))

    # An array or object read as text looks like a string. Reparse only these ambiguous values.
    value = extract_as("string")
    may_be_nested = value.startswith("[") | value.startswith("{")
    return when(~may_be_nested, value).when(
        json_type(extract_as("variant")) == "string", value
    )
