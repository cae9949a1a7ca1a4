"""String predicates and conversions. Inputs are not implicitly trimmed or normalised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    md5,
    regexp_extract,
    transform,
    translate,
    when,
)

from lootlake.functions.columns import ColumnOrName, as_column


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def default_if_blank(text: ColumnOrName, default: str) -> Column:
    return when(is_non_empty(text), as_column(text)).otherwise(default)


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches. Avoids `$`, which allows a trailing newline."""
    return as_column(text).rlike(rf"\A(?s:{pattern})\z")


def decode_enum(code: ColumnOrName, names: Sequence[str]) -> Column:
    """Map a zero-based enum code to its name, defaulting to 'unknown'."""
    return coalesce(get(lit(list(names)), as_column(code)), lit("unknown"))


def slugify(name: ColumnOrName) -> Column:
    """Convert a display name to an id, e.g. 'Lamp Oil' to 'lamp_oil'."""
    return translate(lower(name), " ", "_")


def folder_name(text: ColumnOrName) -> Column:
    """Return a portable directory name: the input if safe, else a sanitised form plus its hash."""
    sanitised = regexp_extract(text, r"[A-Za-z0-9][\w.-]{0,99}", 0)
    digest = md5(as_column(text).cast("binary"))
    is_safe = is_non_empty(text) & (sanitised == as_column(text))
    return when(is_safe, sanitised).otherwise(concat(sanitised, lit("~"), digest))


def format_pairs(pairs: Column) -> Column:
    """Format a (name, value) array as 'a=1,b=2'. Nulls at any level become empty strings."""

    def to_string(field: Column) -> Column:
        return coalesce(field.cast("string"), lit(""))

    def format_pair(pair: Column) -> Column:
        return concat_ws("=", to_string(pair["name"]), to_string(pair["value"]))

    return concat_ws(",", transform(pairs, format_pair))
