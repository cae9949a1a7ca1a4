"""Samples out of scraped metric pages, whose lines read `name{label="value",...} number [ms]`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    to_json,
    transform,
    when,
)

from lootlake.functions.columns import with_columns_once
from lootlake.functions.labels import DECIMAL_NUMBER
from lootlake.functions.text import format_pairs
from lootlake.functions.times import time_bucket
from lootlake.operators.timeseries import BUNDLE_WIDTH

# The scraper assigns these labels itself, so a page's own labels of these names get a prefix.
TARGET_LABELS = ("job", "instance")
EXPORTED_PREFIX = "exported_"

# A timestamp counts microseconds in 64 bits.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def _build_integer_range_pattern(bound: int) -> str:
    """A pattern for the integers from -bound to bound, with any number of leading zeros."""
    digits = str(bound)
    smaller = (
        rf"{digits[:place]}[0-{int(digit) - 1}]\d{{{len(digits) - place - 1}}}"
        for place, digit in enumerate(digits)
        if digit != "0"
    )
    return rf"-?0*(?:\d{{1,{len(digits) - 1}}}|{'|'.join(smaller)}|{digits})"


# Possessive quantifiers keep the regex engine from recursing on long values and pages.
_NAME = r"[A-Za-z_:][A-Za-z0-9_:]*+"
_QUOTED = r'"[^"\\\n]*+(?:\\["\\n][^"\\\n]*+)*+"'
_LABEL = rf"{_NAME}={_QUOTED}"
_LABELS = rf"\{{(?:{_LABEL}(?:,{_LABEL})*+,?)?\}}"
_MILLIS = _build_integer_range_pattern(MAX_EPOCH_MILLIS)
_SAMPLE = rf"{_NAME}(?:{_LABELS})?[ \t]++(?:{DECIMAL_NUMBER}|NaN|[+-]Inf)(?:[ \t]++{_MILLIS})?"
_PAGE = rf"\A(?:[ \t]*+(?:#[^\n]*+|{_SAMPLE})?[ \t]*+\n)*+\z"


def _unescape(text: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        return replace(replace(part, lit("\\n"), lit("\n")), lit('\\"'), lit('"'))

    # Splitting at escaped backslashes keeps them from pairing up with the character after them.
    return array_join(transform(split(text, r"\\\\"), unescape_part), "\\")


def _parse_label(assignment: Column) -> Column:
    name = substring_index(assignment, "=", 1)
    quoted = substr(assignment, length(name) + 3, length(assignment) - length(name) - 3)
    stored_name = when(name.isin(*TARGET_LABELS), concat(lit(EXPORTED_PREFIX), name))
    return struct(
        stored_name.otherwise(name).alias("name"), _unescape(quoted).alias("value")
    )


def _extract_samples(scrapes: DataFrame) -> DataFrame:
    """One row per sample, with its `series` still written as on the page."""
    page = concat("body", lit("\n"))
    accepted = when(page.rlike(_PAGE), concat(page, lit("up 1"))).otherwise("up 0")
    line = col("line")
    # The value and the time hold no brace, so the last brace ends the labels.
    tail = substring_index(line, "}", -1)
    labelled = left(line, length(line) - length(tail))
    own_time = timestamp_millis(get("words", 2).try_cast("bigint"))
    return (
        scrapes.withColumn("line", explode(split(accepted, "\n")))
        .withColumn("line", btrim(line, lit(" \t")))
        .filter((line != "") & ~line.startswith("#"))
        .withColumn("words", split(tail, r"[ \t]+"))
        .select(
            "instance",
            "job",
            when(line.contains("}"), labelled)
            .otherwise(get("words", 0))
            .alias("series"),
            time_bucket("scraped_at", BUNDLE_WIDTH).alias("bundle"),
            coalesce(own_time, col("scraped_at")).alias("ts"),
            get("words", 1).try_cast("double").alias("value"),
        )
    )


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """The samples of each page in the layout of `metric_samples`, plus their `labels` as text.

    A page that is missing or has a malformed line yields none of its own samples. Every page also
    yields the sample `up`, which is 0 in that case and 1 otherwise. Successive pages spell a series
    the same way, so its readings are bundled and its labels are parsed once per bundle.
    """
    bundles = (
        _extract_samples(scrapes)
        .groupBy("instance", "job", "series", "bundle")
        .agg(collect_list(struct("ts", "value")).alias("readings"))
    )
    labels = transform(regexp_extract_all("series", lit(_LABEL), 0), _parse_label)
    pairs = sort_array(F.filter(labels, lambda pair: pair["value"] != ""))
    named = with_columns_once(bundles, pairs=pairs).select(
        "instance",
        "job",
        substring_index("series", "{", 1).alias("metric"),
        to_json("pairs").alias("label_pairs"),
        format_pairs(col("pairs")).alias("labels"),
        "readings",
    )
    return named.select("*", inline("readings")).drop("readings")
