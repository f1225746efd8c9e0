"""Strict JSON parsing and type checks for VARIANT values.

Spark's parsers stop after the first value and ignore trailing content, so two concatenated payloads
would be accepted as one. To detect this, the input is parsed as the first element of an array,
followed by its own hash as a sentinel. The sentinel is the second element only if the input was
exactly one value.

VARIANT preserves information that typed fields lose: whether a key was missing or null, and whether
its value was sent as `1`, `1.0` or `"1"`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.binding import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    "maxStringLen": str(2**31 - 1),
}

# Maps Spark type names to JSON type names. All other Spark types are JSON numbers.
_JSON_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def _wrap_with_sentinel(
    text: Column, prefix: str, separator: str, suffix: str
) -> Column:
    sentinel = F.xxhash64(text).cast("string")
    return F.concat(F.lit(prefix), text, F.lit(separator), sentinel, F.lit(suffix))


def parse_json_value(text: Column, data_type: str = "variant") -> Column:
    """Parse exactly one JSON value as `data_type`. Return null for any other input."""

    def unwrap(items: Column) -> Column:
        is_single_value = F.try_variant_get(items, "$[1]", "bigint") == F.xxhash64(text)
        return F.when(is_single_value, F.try_variant_get(items, "$[0]", data_type))

    return bind_once(F.try_parse_json(_wrap_with_sentinel(text, "[", ",", "]")), unwrap)


def with_parsed_object(
    df: DataFrame, column_name: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Add a struct column by parsing `text` as a single JSON object with schema `fields_ddl`.

    The column is null for any other input, or if a declared field has the wrong type. This is
    several times faster than `parse_json_value`.
    """
    schema = f"items array<struct<{fields_ddl}, _end bigint>>, unreadable string"
    envelope = F.from_json(
        _wrap_with_sentinel(text, '{"items":[', ',{"_end":', "}]}"),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = F.get("_frame.items", 1)["_end"] == F.xxhash64(text)
    value = F.when(
        F.col("_frame.unreadable").isNull() & is_single_value, F.get("_frame.items", 0)
    )
    return (
        df.withColumn("_frame", envelope).withColumn(column_name, value).drop("_frame")
    )


def is_key_definitely_absent(text: Column, key: str) -> Column:
    """Check without parsing that `key`, made of lowercase letters, cannot occur in a JSON string.

    False is inconclusive: the text contains the key or a Unicode escape that could be part of it.
    """
    substrings = (f'"{key}"', r"\u006", r"\u007")
    return ~reduce(or_, map(text.contains, substrings))


def has_value(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean. Return null for anything else, including the string "true"."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_integer(value: Column, data_type: str) -> Column:
    """Extract a JSON integer that fits `data_type`. Return null otherwise, including for 1.0."""
    spark_type = F.schema_of_variant(value)
    overflows_bigint = (
        spark_type.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
    )
    return F.when(
        (spark_type == "BIGINT") | overflows_bigint, value.try_cast(data_type)
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type name of a VARIANT value."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
