"""Business rules and encodings shared by the game's services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    greatest,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from lootlake.functions.columns import ColumnOrName, as_column, let
from lootlake.functions.json_text import parse_json_strict
from lootlake.functions.numbers import array_sum, ceil_div, floor_div
from lootlake.functions.text import full_match

# XP per level, and enum names indexed by the services' zero-based integer codes.
XP_PER_LEVEL = 200
SESSION_STATUSES = ("lobby", "active", "finished")
ACTION_TYPES = ("chop", "scavenge", "clear", "barricade", "repair", "upgrade")
ACTION_STATUSES = ("in_progress", "completed", "cancelled", "completing")

# The two sides of a trade.
OFFERED, REQUESTED = 0, 1

# Publishers may include or omit this suffix in topic names.
TOPIC_SUFFIX = "Event"


def level_from_xp(xp: ColumnOrName) -> Column:
    """Return the player's level (at least 1), or null if `xp` is null."""
    return when(
        as_column(xp).isNotNull(), greatest(floor_div(xp, XP_PER_LEVEL), lit(1))
    )


def started_minutes(seconds: ColumnOrName) -> Column:
    return greatest(ceil_div(seconds, 60), lit(0))


def is_valid_topic(topic: ColumnOrName) -> Column:
    return full_match(topic, "[A-Za-z][A-Za-z0-9._-]{0,99}")


def event_name(topic: ColumnOrName) -> Column:
    """Normalise a topic name by stripping the optional `TOPIC_SUFFIX`."""
    return regexp_replace(topic, rf"{TOPIC_SUFFIX}\z", "")


def parse_exam_questions(column: ColumnOrName = "questions") -> Column:
    """Parse exam questions into an array of (id, text, options, correct_option_id) structs."""
    question_schema = (
        "struct<id string, text string, options array<string>, correct_option_id int>"
    )
    return parse_json_strict(column, f"array<{question_schema}>")


def answer_key(questions: Column) -> Column:
    """Return (name=id, value=correct_option_id) for each question that has both, in order."""
    return transform(
        F.filter(
            questions,
            lambda q: q["id"].isNotNull() & q["correct_option_id"].isNotNull(),
        ),
        lambda q: struct(q["id"].alias("name"), q["correct_option_id"].alias("value")),
    )


def parse_recipe_ingredients(column: ColumnOrName = "ingredients") -> Column:
    """Parse (resource_type, amount, position) ingredients, dropping any with no type or amount."""
    items = parse_json_strict(
        column, "array<struct<resource_type string, amount int, position int>>"
    )
    return F.filter(
        items, lambda item: item.resource_type.isNotNull() & item.amount.isNotNull()
    )


def sum_per_resource(line_items: Column) -> Column:
    """Sum (resource_type, amount) items by resource, sorted so equivalent costs compare equal."""

    def aggregate_items(items: Column) -> Column:
        def sum_resource(resource: Column) -> Column:
            amounts = F.filter(items, lambda item: item.resource_type == resource)[
                "amount"
            ]
            return struct(
                resource.alias("resource_type"), array_sum(amounts).alias("amount")
            )

        return transform(
            sort_array(array_distinct(items["resource_type"])), sum_resource
        )

    return let(line_items, aggregate_items)
