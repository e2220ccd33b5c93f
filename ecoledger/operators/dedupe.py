"""First-wins and last-wins deduplication as aggregates.

Both keep one row per key by taking the min (or max) of a struct that starts
with the ordering columns. Unlike ``row_number`` over a window, the
aggregate is combined map-side, so a key holding a third of all rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_wins(rows: DataFrame, keys: list[str], order_by: list[str], values: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order_by``; carries ``order_by`` and ``values``."""
    best = F.min(F.struct(*order_by, *values)).alias("_w")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order_by + values])


def last_values_first_position(
    rows: DataFrame, key: str, order_column: str, values: list[str]
) -> DataFrame:
    """Per key: first and last position, and the values of the last row.

    A later NULL replaces an earlier value, as a re-assessment does.
    """
    last = F.max(F.struct(order_column, *values)).alias("_last")
    return rows.groupBy(key).agg(F.min(order_column).alias("first_seq"), last).select(
        key,
        "first_seq",
        F.col(f"_last.{order_column}").alias("last_seq"),
        *[F.col(f"_last.{c}").alias(c) for c in values],
    )
