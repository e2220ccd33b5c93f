"""Dense surrogate ids and high-water marks.

A global ``row_number`` would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead rows are bucketed by a
monotone numeric key, ranked inside each bucket in parallel, and shifted by
the running total of the bucket sizes; only the small bucket-size table is
ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def high_water_mark(table: DataFrame, id_column: str = "id") -> Column:
    """MAX(id), or 0 for an empty table, as an aggregate expression."""
    return F.coalesce(F.max(table[id_column]), F.lit(0)).cast("long")


def stored_max(table: DataFrame, id_column: str = "id") -> int:
    """The table's high-water mark as a number (a single scalar reaches the driver)."""
    return int(table.agg(high_water_mark(table, id_column)).first()[0])


def assign_dense_ids(
    rows: DataFrame,
    order_by: list[str],
    start: int = 0,
    id_column: str = "id",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    sections: tuple[str, ...] = (),
) -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order, plus ``start``.

    ``sections`` are columns without nulls that come before ``order_by`` in the
    order; every bucket lies within one section.

    ``order_by[0]`` must be numeric; buckets are its value divided by
    ``bucket_width``, so bucket order agrees with row order. ``start`` is
    the stored high-water mark (see stored_max).
    """
    lead = order_by[0]
    bucketed = rows.withColumn("_bucket", F.expr(f"`{lead}` div {int(bucket_width)}"))
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*sections, "_bucket").orderBy(*order_by))
    )
    offsets = (
        bucketed.groupBy(*sections, "_bucket")
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_size").over(
                    Window.orderBy(*sections, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*sections, "_bucket", "_offset")
    )
    return (
        ranked.join(offsets, [*sections, "_bucket"])
        .withColumn(id_column, (F.lit(int(start)) + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )


def running_total(
    rows: DataFrame,
    order_by: list[str],
    weight: str,
    out: str = "running_total",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Exclusive running sum of ``weight`` in ``order_by`` order (0 for the first row).

    Same bucketing as assign_dense_ids: each bucket is summed in parallel and
    shifted by the total of the buckets before it.
    """
    lead = order_by[0]
    bucketed = rows.withColumn("_bucket", F.expr(f"`{lead}` div {int(bucket_width)}"))
    within = bucketed.withColumn(
        "_within",
        F.coalesce(
            F.sum(weight).over(
                Window.partitionBy("_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    offsets = (
        bucketed.groupBy("_bucket")
        .agg(F.sum(weight).alias("_size"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_bucket", "_offset")
    )
    return (
        within.join(offsets, "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_offset")
    )
