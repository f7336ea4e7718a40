"""JSON parsing with strict type checks that returns null instead of raising errors.

A field of the wrong type becomes null without affecting other fields. Input that is
not exactly one object (or one array of objects) is rejected as a whole. Parsing uses
Spark's JSON parser, with workarounds for two of its permissive behaviours:

* It coerces any value to a string for string fields, so these are read as variants
  and accepted only if they are JSON strings.
* It ignores trailing content after the first value, so the input is wrapped in an array
  ending in a sentinel and accepted only if the sentinel directly follows the first value.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    named_struct,
    regexp_extract,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import DataType, NumericType

from pitwall.schemas import COLUMN_TYPES, DOUBLE

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized per process so that input data cannot contain the sentinel.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_FIELD}":true}}'

_QUOTED_INTEGER = r"\A-?[0-9]+\z"
_QUOTED_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive column per reference.

    The condition is always true. It only makes the column non-deterministic, like ``asNondeterministic`` on a UDF.
    """
    return when(expr("spark_partition_id() >= 0"), column)


def with_parsed_object(
    df: DataFrame,
    output_col: str,
    json_col: str,
    fields: Sequence[str],
    untyped: bool = False,
) -> DataFrame:
    """Parse the given top-level fields into the struct ``output_col``; null unless the input is one JSON object.

    Read fields with :func:`get_typed_field`. With ``untyped``, all fields remain variants and missing ones are null.
    """
    parsed_df = _parse_with_sentinel(
        df, json_col, _SENTINEL_OBJECT, _build_struct_ddl(fields, untyped)
    )
    is_valid = f"size(_framed) = 2 AND get(_framed, 1).{_SENTINEL_FIELD}"
    return parsed_df.withColumn(
        output_col, expr(f"if({is_valid}, get(_framed, 0), NULL)")
    ).drop("_framed")


def with_parsed_object_array(
    df: DataFrame, output_col: str, json_col: str, fields: Sequence[str]
) -> DataFrame:
    """Parse JSON into the struct array ``output_col``; null unless the input is one array containing only objects."""
    return _with_parsed_array(df, output_col, json_col, _build_struct_ddl(fields))


def with_json_field_types(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add the array ``output_col`` with each field's ``member_name`` and ``json_type`` per object in a JSON array.

    The result is null unless the input is one array containing only objects. Duplicate keys use the last value.
    Strings are prefixed with ``s`` before parsing, so the first character of a stringified value identifies its type.
    """
    prefixed_df = df.withColumn(
        output_col, regexp_replace(json_col, _STRING_LITERAL, '"s$1"')
    )
    parsed_df = _with_parsed_array(
        prefixed_df, output_col, output_col, "map<string, string>"
    )
    is_last = "(entry, index) -> NOT array_contains(slice(map_keys(object), index + 2, size(object)), entry.key)"
    has_duplicate_keys = "size(array_distinct(map_keys(object))) < size(object)"
    entries = f"if({has_duplicate_keys}, filter(map_entries(object), {is_last}), map_entries(object))"
    json_type = """CASE coalesce(left(entry.value, 1), 'n')
        WHEN 's' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE if(entry.value RLIKE '^-?[0-9]+$', 'integer', 'number')
    END"""
    to_typed_entry = f"entry -> struct(substring(entry.key, 2) AS member_name, {json_type} AS json_type)"
    return parsed_df.withColumn(
        output_col,
        with_pushdown_barrier(
            expr(
                f"transform({output_col}, object -> transform({entries}, {to_typed_entry}))"
            )
        ),
    )


def get_typed_field(struct_col: str, field: str) -> Column:
    """Return a field as its declared numeric type, or as a string for text and time fields; null on type mismatch."""
    field_path = f"{struct_col}.{field}"
    return expr(field_path) if is_numeric(field) else as_text(field_path)


def is_numeric(field: str) -> bool:
    """Return whether a field's declared type is numeric."""
    return isinstance(COLUMN_TYPES[field], NumericType)


def as_text(variant_col: str) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return expr(
        f"if(schema_of_variant({variant_col}) = 'STRING', string({variant_col}), NULL)"
    )


def as_number(variant_col: str, data_type: DataType) -> Column:
    """Cast a variant if it is any JSON number (for doubles) or an in-range integer literal; otherwise return null."""
    type_check = (
        "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'" if data_type == DOUBLE else "= 'BIGINT'"
    )
    return expr(
        f"if(schema_of_variant({variant_col}) {type_check}, try_cast({variant_col} AS {data_type.simpleString()}), NULL)"
    )


def as_quoted_number(variant_col: str, data_type: DataType) -> Column:
    """Parse a plain numeric JSON string such as ``"44"`` or ``"91.4"``; return null for anything else."""
    digits = regexp_extract(
        as_text(variant_col),
        _QUOTED_DECIMAL if data_type == DOUBLE else _QUOTED_INTEGER,
        0,
    )
    return digits.try_cast(data_type.simpleString())


def build_struct(**fields: Column) -> Column:
    """Build a struct with the fields in the given order."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def to_json_object(**fields: Column) -> Column:
    """Serialize the fields as a single-line JSON object, preserving field order and nulls."""
    return to_json(build_struct(**fields), {"ignoreNullFields": "false"})


def finite_or_null(numeric_col: str) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return expr(f"if(abs({numeric_col}) < double('inf'), {numeric_col}, NULL)")


def _with_parsed_array(
    df: DataFrame, output_col: str, json_col: str, element_ddl: str
) -> DataFrame:
    parsed_df = _parse_with_sentinel(
        df, json_col, f"[{_SENTINEL_OBJECT}]", f"array<{element_ddl}>"
    )
    has_sentinel = (
        f"size(_framed) = 2 AND get(get(_framed, 1), 0).{_SENTINEL_FIELD} IS NOT NULL"
    )
    is_valid = f"{has_sentinel} AND forall(get(_framed, 0), x -> x IS NOT NULL)"
    return parsed_df.withColumn(
        output_col, expr(f"if({is_valid}, get(_framed, 0), NULL)")
    ).drop("_framed")


def _parse_with_sentinel(
    df: DataFrame, json_col: str, sentinel: str, schema: str
) -> DataFrame:
    """Parse the input and a trailing sentinel into the two-element array column ``_framed``."""
    wrapped_json = expr(f"concat('[', {json_col}, ',{sentinel}]')")
    return df.withColumn(
        "_framed",
        with_pushdown_barrier(
            from_json(wrapped_json, f"array<{schema}>", _STANDARD_JSON)
        ),
    )


def _build_struct_ddl(fields: Sequence[str], untyped: bool = False) -> str:
    numeric_types = {
        field: COLUMN_TYPES[field].simpleString()
        for field in fields
        if is_numeric(field) and not untyped
    }
    fields_ddl = "".join(
        f"`{field}`: {numeric_types.get(field, 'variant')}, " for field in fields
    )
    return f"struct<{fields_ddl}{_SENTINEL_FIELD}: boolean>"
