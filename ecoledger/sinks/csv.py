"""The region-by-category counts as a CSV file.

The file is headed ``Region,Red List Name,Species Count`` with CRLF line ends;
fields holding a comma, a quote or a line break are quoted with inner quotes
doubled, and nothing is trimmed. The counts are at most one row per region
and category, so the single output file is written by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.operators.ids import assign_dense_ids

# monotonically_increasing_id puts the partition index above bit 33, so
# buckets of this width are exactly the read partitions.
PARTITION_SPAN = 1 << 33

COUNTS_HEADER = ["Region", "Red List Name", "Species Count"]

CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_counts_csv(region_status: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the counts ordered by region id, then category position."""
    rows = region_status.repartition(1).sortWithinPartitions("geo_key", "red_list_key").select(
        F.col("region").alias(COUNTS_HEADER[0]),
        F.col("red_list_category").alias(COUNTS_HEADER[1]),
        F.col("species_count").cast("string").alias(COUNTS_HEADER[2]),
    )
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_lines(spark: SparkSession, path: str, line_sep: str = "\r\n") -> DataFrame:
    """The file's lines as (line_no, line), numbered from 1 in file order.

    Meant for report-sized files written as one part file.
    """
    text = spark.read.option("lineSep", line_sep).text(path)
    ordered = text.select(F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    return assign_dense_ids(ordered, ["_pos"], id_column="line_no", bucket_width=PARTITION_SPAN).select("line_no", "line")
