"""Strictly typed JSON parsing.

Spark's JSON functions coerce the number 5 to the string '5' and ignore trailing content after the
first value, yet null out an entire array if one element has the wrong type. In this module, a type
mismatch nulls only the affected value, and input that is not exactly one JSON value parses to null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    col,
    map_entries,
    map_keys,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from lootlake.functions.columns import any_of, as_column, inline_struct_once, let
from lootlake.functions.times import iso_instant

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""

# Variant types accepted for each target type. An int must have no fraction or exponent.
_VARIANT_TYPE_PATTERNS = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "int": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}

# Matches strings that Spark's parser may have coerced from non-string values.
_AMBIGUOUS_STRING_PATTERN = r'^(?:["\[{]|(?:true|false|-?\d[\d.eE+-]*)$)'


# The `parse_json_strict` helpers generate SQL strings because building the same expression from
# Column objects would take a thousand JVM calls.
def _let(name: str, expr: str, body: str) -> str:
    return f"transform(array({expr}), {name} -> {body})[0]"


def _from_json(column: str, ddl: str) -> str:
    """Build SQL that parses JSON in an envelope to reject trailing content; errors yield null.

    The envelope ends with a checksum of the input, so the input cannot close the envelope early.
    """
    checksum = f"xxhash64(`{column}`)"
    envelope = (
        f"""concat('{{"items":[', `{column}`, '],"seal":', string({checksum}), '}}')"""
    )
    schema = f"items array<{ddl}>, seal bigint, corrupt string"
    is_valid = f"parsed.corrupt IS NULL AND parsed.seal = {checksum} AND size(parsed.items) = 1"
    parsed = f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"
    return _let("parsed", parsed, f"if({is_valid}, get(parsed.items, 0), NULL)")


def _with_variant_leaves(dtype: DataType) -> str:
    match dtype:
        case ArrayType():
            return f"array<{_with_variant_leaves(dtype.elementType)}>"
        case MapType():
            return f"map<string, {_with_variant_leaves(dtype.valueType)}>"
        case StructType():
            fields = (
                f"`{field.name}` {_with_variant_leaves(field.dataType)}"
                for field in dtype
            )
            return f"struct<{', '.join(fields)}>"
    return "variant"


def _cast_variant_leaves(expr: str, dtype: DataType) -> str:
    """Build SQL that casts each variant leaf to its declared type, or null on a type mismatch."""
    match dtype:
        case ArrayType():
            return f"transform({expr}, entry -> {_cast_variant_leaves('entry', dtype.elementType)})"
        case MapType():
            return f"transform_values({expr}, (_, entry) -> {_cast_variant_leaves('entry', dtype.valueType)})"
        case StructType():
            fields = (
                f"'{f.name}', {_cast_variant_leaves(f'{expr}.`{f.name}`', f.dataType)}"
                for f in dtype
            )
            return f"if({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    leaf_type = dtype.simpleString()
    type_matches = (
        f"schema_of_variant({expr}) RLIKE '{_VARIANT_TYPE_PATTERNS[leaf_type]}'"
    )
    return f"if({type_matches}, try_cast({expr} AS {leaf_type}), NULL)"


def _has_ambiguous_string(expr: str, dtype: DataType) -> str | None:
    """Build a SQL check for possibly coerced strings; None or empty if the type has no strings."""
    match dtype:
        case StringType():
            return f"{expr} RLIKE r'{_AMBIGUOUS_STRING_PATTERN}'"
        case ArrayType():
            element_check = _has_ambiguous_string("entry", dtype.elementType)
            return element_check and f"exists({expr}, entry -> {element_check})"
        case MapType():
            return _has_ambiguous_string(
                f"map_values({expr})", ArrayType(dtype.valueType)
            )
        case StructType():
            field_checks = (
                _has_ambiguous_string(f"{expr}.`{f.name}`", f.dataType) for f in dtype
            )
            return " OR ".join(filter(None, field_checks))
    return None


def parse_json_strict(column: str, ddl: str) -> Column:
    """Strictly parse JSON into a struct, map or array of strings, booleans, ints and doubles.

    Most inputs match the schema and take the `from_json` fast path. An input is reparsed through
    variants only if it does not match, or has a string that may have been coerced from another type.
    """
    dtype = DataType.fromDDL(ddl)
    variant_ddl = _with_variant_leaves(dtype)
    # Variants reject duplicate keys, so parse the whole input as a variant only as a last resort.
    fallback = f"try_cast({_from_json(column, 'variant')} AS {variant_ddl})"
    leaves = f"coalesce({_from_json(column, variant_ddl)}, {fallback})"
    slow_path = _let("leaves", leaves, _cast_variant_leaves("leaves", dtype))
    needs_reparse = " OR ".join(
        filter(None, ["quick IS NULL", _has_ambiguous_string("quick", dtype)])
    )
    parsed = _let(
        "quick", _from_json(column, ddl), f"if({needs_reparse}, {slow_path}, quick)"
    )
    # Parse failures are expensive, so skip plain text and truncated JSON up front.
    end_bracket = "]" if isinstance(dtype, ArrayType) else "}"
    has_end_bracket = rf"endswith(`{column}`, '{end_bracket}') OR `{column}` RLIKE r'\{end_bracket}\s+\z'"
    return F.expr(f"if({has_end_bracket}, {parsed}, NULL)")


class JsonType(NamedTuple):
    """The expected type of a JSON value and the conversion to apply after parsing."""

    ddl: str
    finish: Callable[[Column], Column] = as_column


def _to_int_entries(members: Column) -> Column:
    keys = map_keys(members)
    pairs = map_entries(members)
    deduplicated = when(size(array_distinct(keys)) == size(keys), pairs).otherwise(
        F.filter(pairs, lambda pair, index: array_position(keys, pair.key) > index)
    )
    return deduplicated.try_cast("array<struct<name string, value int>>")


def entries_of(value_type: JsonType) -> JsonType:
    """Return a type that parses an object of integers or quantities into a (name, value) array.

    Duplicate keys keep their first value.
    """
    return JsonType(f"map<string, {value_type.ddl}>", _to_int_entries)


STRING = JsonType("string")
BOOLEAN = JsonType("boolean")
INTEGER = JsonType("int")
NUMBER = JsonType("double")
STRINGS = JsonType("array<string>")
INSTANT = JsonType("string", iso_instant)
# Any number, truncated toward zero; null if it overflows a 32-bit integer.
QUANTITY = JsonType("double", lambda number: number.try_cast("int"))


class JsonField(NamedTuple):
    """A top-level field of a JSON object."""

    name: str
    kind: JsonType = STRING


def parse_json_object(column: str, /, **members: JsonField) -> Column:
    """Parse the given fields into a struct, or return null if the input is not a JSON object."""

    def build_struct(parsed: Column) -> Column:
        fields = (
            json_type.finish(parsed[name]).alias(alias)
            for alias, (name, json_type) in members.items()
        )
        return when(parsed.isNotNull(), struct(*fields))

    ddl = ", ".join(f"`{name}` {json_type.ddl}" for name, json_type in members.values())
    return let(parse_json_strict(column, f"struct<{ddl}>"), build_struct)


def with_json_fields(
    rows: DataFrame, column: str, /, **members: JsonField
) -> DataFrame:
    """Add or replace one column per JSON field, parsing each row only once."""
    passthrough_cols = [name for name in rows.columns if name not in members]
    return rows.select(
        *passthrough_cols, inline_struct_once(parse_json_object(column, **members))
    )


def entries(column: str, value_type: JsonType) -> Column:
    """Parse all fields of a JSON object into a (name, value) array; see `entries_of`."""
    object_type = entries_of(value_type)
    return let(parse_json_strict(column, object_type.ddl), object_type.finish)


def is_object(column: str) -> Column:
    return F.expr(_from_json(column, "struct<>")).isNotNull()


def json_array_size(column: str) -> Column:
    """Return the number of elements in a JSON array, regardless of their types."""
    return array_size(F.expr(_from_json(column, "array<string>")))


def may_contain(column: str, substrings: Iterable[str]) -> Column:
    """Build a cheap prefilter to skip parsing: false only if no substring can occur, even escaped."""
    return any_of(col(column).contains(substring) for substring in (*substrings, "\\"))
