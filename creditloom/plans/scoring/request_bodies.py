"""Decoding and validating the JSON bodies of scoring requests.

A body is either record-oriented (an array of objects) or columnar (an object of equal-length
arrays). Both are normalized to records with variant values, so that missing keys, JSON nulls and
type mismatches can be distinguished.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    forall,
    from_json,
    get,
    json_array_length,
    lit,
    map_filter,
    map_keys,
    map_values,
    nullifzero,
    nvl,
    octet_length,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from creditloom.functions.strict_json import (
    is_json,
    parse_json_object,
    parse_json_object_array,
    json_type,
    object_type,
)
from creditloom.functions.text import all_of, any_of
from creditloom.model.features import REQUEST_KEYS, TEXT_FEATURES, feature_type
from creditloom.operators.shaping import evaluate_once

ACCEPTED = "ok"

_VARIANT_FIELDS_DDL = ", ".join(f"{key} variant" for key in REQUEST_KEYS.values())
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Add the validation ``verdict`` for each ``xml_in`` body and, if accepted, its ``records``.

    The verdict is the first that applies: 'bad_json', 'bad_shape', 'missing_feature', 'bad_value'
    or 'ok'. Records are structs of the eleven raw features, in body order.
    """
    body = col("xml_in")
    is_array = _is_array(body)
    parsed = requests.withColumns(
        {
            "by_records": parse_json_object_array(
                when(is_array, body), _VARIANT_FIELDS_DDL
            ),
            "by_columns": parse_json_object(when(~is_array, body), _VARIANT_FIELDS_DDL),
        }
    )
    parsed = parsed.withColumn("arrays", _extract_feature_arrays(col("by_columns")))
    parsed = evaluate_once(
        parsed, "raw", coalesce("by_records", _zip_feature_arrays(col("arrays")))
    )
    validated = evaluate_once(parsed, "verdict", _validation_verdict(body, col("raw")))
    records = when(col("verdict") == ACCEPTED, _parse_typed_records(body, col("raw")))
    return validated.select(*requests.columns, "verdict", records.alias("records"))


def _is_array(body: Column) -> Column:
    return body.rlike(r"\A\s*\[")


def _extract_feature_arrays(columnar_body: Column) -> Column:
    """Extract each feature's array: null if its key is missing, empty if it is not an array."""
    values = array(*(columnar_body[key] for key in REQUEST_KEYS.values()))
    return transform(
        when(columnar_body.isNotNull(), values),
        lambda value: when(
            value.isNotNull(), nvl(value.try_cast("array<variant>"), array())
        ),
    )


def _zip_feature_arrays(arrays: Column) -> Column:
    """Zip feature arrays into records, or return null if they are empty or differ in length."""
    lengths = transform(arrays, array_size)
    has_valid_lengths = array_min(lengths).eqNullSafe(nullifzero(array_max(lengths)))
    null_placeholder = expr("array(cast(null as variant))")
    features = [
        coalesce(arrays[position], null_placeholder)
        for position in range(len(REQUEST_KEYS))
    ]
    empty_sentinels = array()
    records = arrays_zip(*features, empty_sentinels).cast(
        f"array<{object_type(_VARIANT_FIELDS_DDL)}>"
    )
    return when(arrays.isNotNull() & has_valid_lengths, records)


def _validation_verdict(body: Column, records: Column) -> Column:
    keys = REQUEST_KEYS.values()
    has_records = (zeroifnull(array_size(records)) > 0) & forall(
        records, Column.isNotNull
    )
    has_all_keys = all_of(exists(records[key], Column.isNotNull) for key in keys)
    # If every value was parsed, the body is valid JSON and needs no separate syntax check.
    is_complete = has_records & forall(
        records, lambda r: all_of(r[k].isNotNull() for k in keys)
    )
    # Keep the first condition simple: Spark evaluates its common subexpressions for every row.
    return (
        when((array_size(records) > 0) & forall(records, _has_valid_types), ACCEPTED)
        .when(~is_complete & ~is_json(body), "bad_json")
        .when(
            ~is_complete & _has_unparsed_value(body), _verdict_for_unparsed_value(body)
        )
        .when(~has_records, "bad_shape")
        .when(~is_complete & ~has_all_keys, "missing_feature")
        .when(~forall(records, _has_valid_types), "bad_value")
        .otherwise(ACCEPTED)
    )


def _features_as_text(body: Column) -> Column:
    """Parse the body into an array with one map of feature keys to string values per object."""
    json_array = when(_is_array(body), body).otherwise(concat(lit("["), body, lit("]")))
    return transform(
        from_json(json_array, "array<map<string, string>>"),
        lambda entries: map_filter(
            entries, lambda key, _: key.isin(*REQUEST_KEYS.values())
        ),
    )


def _has_unparsed_value(body: Column) -> Column:
    """Check for a value that failed to parse as a variant, e.g. an object with duplicate keys."""
    parsed = coalesce("by_records", array("by_columns"))
    is_unparsed = zip_with(
        _features_as_text(body),
        parsed,
        lambda strings, variants: any_of(
            strings[key].isNotNull() & variants[key].isNull()
            for key in REQUEST_KEYS.values()
        ),
    )
    return array_contains(is_unparsed, True)


def _verdict_for_unparsed_value(body: Column) -> Column:
    """Return 'bad_value', unless 'bad_shape' or 'missing_feature' takes precedence."""
    objects = _features_as_text(body)
    lengths = transform(
        map_values(get(objects, 0)), lambda text: zeroifnull(json_array_length(text))
    )
    has_valid_lengths = array_min(lengths).eqNullSafe(nullifzero(array_max(lengths)))
    has_valid_shape = when(
        _is_array(body), forall(objects, Column.isNotNull)
    ).otherwise(has_valid_lengths)
    keys = array_distinct(flatten(transform(objects, map_keys)))
    return (
        when(~has_valid_shape, "bad_shape")
        .when(size(keys) < len(REQUEST_KEYS), "missing_feature")
        .otherwise("bad_value")
    )


def _has_valid_types(record: Column) -> Column:
    """Return false if any value has the wrong type, else null if any is missing, else true."""

    def is_valid_value(feature: str, value: Column) -> Column:
        expected_type = "string" if feature in TEXT_FEATURES else "number"
        has_expected_type = json_type(value).isin("null", expected_type)
        if feature == "pti":
            return has_expected_type | value.cast("string").rlike(_DECIMAL_PATTERN)
        return has_expected_type

    return all_of(
        is_valid_value(feature, record[key]) for feature, key in REQUEST_KEYS.items()
    )


def _parse_typed_records(body: Column, records: Column) -> Column:
    """Convert the ``records`` of an accepted body to typed feature structs.

    For an array of flat objects, reparsing with a typed schema is cheaper than casting each variant.
    """
    # Payment-to-income may be a string. Parsed as a string, an overflow is "Infinity" in quotes.
    pti_key = REQUEST_KEYS["pti"]
    field_types = {key: feature_type(name) for name, key in REQUEST_KEYS.items()} | {
        pti_key: "string"
    }
    fields_ddl = ", ".join(
        f"{key} {data_type}" for key, data_type in field_types.items()
    )
    parsed = transform(
        from_json(body, f"array<struct<{fields_ddl}>>"),
        lambda record: _cast_record(
            record.withField(pti_key, trim(record[pti_key], lit('"')))
        ),
    )
    n_braces = octet_length(body) - octet_length(replace(body, lit("{")))
    is_flat_array = _is_array(body) & (n_braces == array_size(records))
    return coalesce(when(is_flat_array, parsed), transform(records, _cast_record))


def _cast_record(record: Column) -> Column:
    return struct(
        *(
            record[key].cast(feature_type(name)).alias(name)
            for name, key in REQUEST_KEYS.items()
        )
    )
