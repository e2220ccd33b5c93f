"""Reading the saved region-by-category counts CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import vocab
from ecoledger.operators.ids import assign_dense_ids
from ecoledger.sinks.csv import PARTITION_SPAN


def read_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the counts CSV found by header name, seven matrix categories only.

    Columns: line_no (1 for the first data line, in read order, which is file
    order for a file read as one split), region, red_list_name, species_count
    cast to an integer. Fields are not trimmed.
    """
    raw = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    positioned = raw.select(
        F.monotonically_increasing_id().alias("_pos"),
        F.col("`Region`").alias("region"),
        F.col("`Red List Name`").alias("red_list_name"),
        F.col("`Species Count`").alias("species_count"),
    )
    numbered = assign_dense_ids(positioned, ["_pos"], id_column="line_no", bucket_width=PARTITION_SPAN)
    return numbered.where(F.col("red_list_name").isin(vocab.MATRIX_CATEGORIES)).select(
        "line_no", "region", "red_list_name", F.col("species_count").try_cast("long").alias("species_count")
    )
