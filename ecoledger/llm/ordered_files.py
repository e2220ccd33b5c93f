"""Positions and running totals over tables written in order.

When a table is written range-partitioned and sorted, its files are numbered in
that order, so a row's global position follows from the file it is in and its
place there. Only one row per file is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def place() -> list[Column]:
    """``file`` and ``row``: where a row of a Parquet table stands."""
    return [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]


def file_order() -> list[Column]:
    """Columns that sort ``file`` by the number in its name, which is padded to five digits only."""
    return [F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long"), F.col("file")]


def with_running_total(spark: SparkSession, path: str, rows: DataFrame, size: str, total: str) -> DataFrame:
    """Replace ``file`` and ``row`` by ``total``, the sum of ``size`` over all rows before.

    ``rows`` holds every row written to ``path``, with the columns of place().
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    files = (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(F.sum(size).alias("file_size"))
        .select("file", F.coalesce(F.sum("file_size").over(before(Window.orderBy(*file_order()))), F.lit(0)).alias("shift"))
    )
    within = F.coalesce(F.sum(size).over(before(Window.partitionBy("file").orderBy("row"))), F.lit(0))
    summed = rows.withColumn("within", within).join(files, "file")
    return summed.withColumn(total, F.col("shift") + F.col("within")).drop("file", "row", "within", "shift")
