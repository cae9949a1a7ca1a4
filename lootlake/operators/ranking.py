"""Top-k rows per key and offset pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from lootlake.functions.columns import ColumnOrName
from lootlake.operators.history import with_row_number
from lootlake.operators.joins import salt

MAX_TOP_ROWS = 10_000
_NUM_SALTS = 64


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based `rank`.

    Rows are first ranked within salted groups, which bounds the rows per key in the final ranking.
    """
    for partition_cols in ([*keys, salt(df, _NUM_SALTS)], keys):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        df = df.withColumn("rank", rank).filter(col("rank") <= limit)
    return df


def paginate(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    skip: int,
    take: int,
    max_top_rows: int = MAX_TOP_ROWS,
) -> DataFrame:
    """Return one page of rows, with global row numbers in `place`. `order_by` must have no ties.

    Early pages use a top-k, which avoids a full sort. Deep pages use a distributed sort, so the
    skipped rows are never collected in a single task.
    """
    if skip < 0 or take < 0:
        raise ValueError("skip and take must not be negative")
    if skip + take <= max_top_rows:
        top = df.orderBy(*order_by).limit(skip + take)
        numbered = top.withColumn(
            "place", row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    else:
        numbered = with_row_number(df, order_by)
    return numbered.filter(col("place").between(skip + 1, skip + take)).orderBy("place")
