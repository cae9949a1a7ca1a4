"""Row-level validation rules and violation reporting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import StructField, StructType


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of rules whose condition is true, in order; '' if none."""
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def schema_rules(
    actual_schema: StructType, expected_fields: Iterable[StructField]
) -> dict[str, Column]:
    """Build rules that flag nulls in required columns and values that cannot be cast."""
    rules = {}
    for field in expected_fields:
        value = col(field.name)
        if not field.nullable:
            rules[f"missing_{field.name}"] = value.isNull()
        if actual_schema[field.name].dataType != field.dataType:
            cast_failed = value.isNotNull() & value.try_cast(field.dataType).isNull()
            rules[f"{field.name}_out_of_range"] = cast_failed
    return rules
