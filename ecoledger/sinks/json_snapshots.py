"""JSON Lines snapshots of landed and scraped tables.

Each snapshot is rewritten whole on every run. NULLs are written as JSON
null (not dropped) and timestamps keep microseconds, so parsing a snapshot
gives back exactly the source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per row."""
    rows.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_snapshot_records(spark: SparkSession, snapshot: str, path: str, key: str) -> DataFrame:
    """(snapshot, seq, record) per line, seq being the record's ``key`` field."""
    lines = spark.read.text(path)
    return lines.select(
        F.lit(snapshot).alias("snapshot"),
        F.get_json_object("value", f"$.{key}").cast("long").alias("seq"),
        F.col("value").alias("record"),
    )


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """A snapshot parsed back to typed rows."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)
