"""Helpers for metric series labels, stored as a JSON array in the `label_pairs` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, when

from lootlake.functions.columns import let
from lootlake.functions.json_text import parse_json_strict
from lootlake.functions.text import full_match

DECIMAL_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def label_pairs() -> Column:
    return parse_json_strict("label_pairs", "array<struct<name string, value string>>")


def label(name: str) -> Column:
    """Return the value of the first label with the given name, or '' if it is missing."""
    matches = F.filter(label_pairs(), lambda pair: pair["name"] == name)
    return coalesce(get(matches, 0)["value"], lit(""))


def bucket_upper_bound() -> Column:
    """Return a histogram bucket's upper bound; null unless the `le` label is a number or '+Inf'."""
    return let(
        label("le"),
        lambda le: when(
            full_match(le, rf"{DECIMAL_NUMBER}|\+Inf"), le.try_cast("double")
        ),
    )
