"""Comparing rows with the ones before them, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoledger.operators.ids import DEFAULT_BUCKET_WIDTH


def with_previous(rows: DataFrame, key: str, order: str, value: str, out: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``, the ``value`` of the row before, by ``order``, among those with the same ``key``.

    ``order`` is an integer column and ``value`` has no nulls. Rows are compared within buckets of
    ``order``; the first of a bucket takes the last value of the bucket before.
    """
    bucketed = rows.withColumn("_bucket", F.expr(f"`{order}` div {int(bucket_width)}"))
    lasts = bucketed.groupBy(key, "_bucket").agg(F.max_by(value, order).alias("_last"))
    before = lasts.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_before"))
    within = bucketed.withColumn("_within", F.lag(value).over(Window.partitionBy(key, "_bucket").orderBy(order)))
    return within.join(before, [key, "_bucket"]).withColumn(out, F.coalesce("_within", "_before")).drop("_bucket", "_within", "_before")
