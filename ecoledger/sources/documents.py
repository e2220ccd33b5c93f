"""Readers for single-document JSON files: forecast caches, anomaly arrays and
species objects.

Each file holds one JSON document, read whole (``wholetext``) and parsed with
a declared schema. Source order matters for these documents, so every row
carries its position: files are taken in path order and entries in document
order, and positions are numbered across files with the bucketed dense-id
operator. Large inputs should be split over many files; one file is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ecoledger import schemas
from ecoledger.operators.ids import assign_dense_ids


def _documents(spark: SparkSession, path: str) -> DataFrame | None:
    """(file_path, value) per file under ``path``, or None when it is missing."""
    try:
        text = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    except AnalysisException:
        return None
    return text.select(F.col("_metadata.file_path").alias("file_path"), "value")


# Entries per document are far below 2^32, so (file rank, position) folds into
# one numeric ordering key and dense-id buckets can split a large document.
FILE_SHIFT = 1 << 32


def _order_key(position: str) -> F.Column:
    return F.col("file_rank") * F.lit(FILE_SHIFT) + F.col(position)


def _file_ranks(docs: DataFrame) -> DataFrame:
    """Files ranked by path; one row per file, so the ordered window stays small."""
    return docs.select("file_path").distinct().select(
        "file_path", F.row_number().over(Window.orderBy("file_path")).cast("long").alias("file_rank")
    )


def read_anomaly_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rows (seq, region, year, anomaly) from JSON arrays of string triples.

    seq is the 0-based position across files in path order, then within the
    file. Strings are kept exactly; a file that is not such an array gives no rows.
    """
    docs = _documents(spark, path)
    if docs is None:
        return spark.createDataFrame([], "seq bigint, region string, year string, anomaly string")
    parsed = docs.select("file_path", F.from_json("value", schemas.ANOMALY_DOCUMENT).alias("doc")).where(
        F.col("doc").isNotNull()
    )
    triples = parsed.select("file_path", F.posexplode("doc").alias("position", "t")).join(_file_ranks(docs), "file_path")
    numbered = assign_dense_ids(triples.withColumn("_order", _order_key("position")), ["_order"], start=-1, id_column="seq")
    return numbered.select(
        "seq",
        F.col("t")[0].alias("region"),
        F.col("t")[1].alias("year"),
        F.col("t")[2].alias("anomaly"),
    )


def read_species_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per scientific name from objects of name -> four attributes.

    A repeated name keeps the position of its first appearance and the values
    of its last, across files in path order. position is 0-based.
    """
    empty = "position bigint, scientific_name string, common_name string, population_status string, red_list_category string, location string"
    docs = _documents(spark, path)
    if docs is None:
        return spark.createDataFrame([], empty)
    parsed = docs.select("file_path", F.from_json("value", schemas.SPECIES_DOCUMENT).alias("doc")).where(
        F.col("doc").isNotNull()
    )
    entries = parsed.select("file_path", F.posexplode(F.map_entries("doc")).alias("pos", "e")).join(
        _file_ranks(docs), "file_path"
    )
    values = [
        F.col("e.value.`Common Name`").alias("common_name"),
        F.col("e.value.`Population Status`").alias("population_status"),
        F.col("e.value.`Red List Category`").alias("red_list_category"),
        F.col("e.value.Location").alias("location"),
    ]
    flat = entries.select("file_rank", "pos", F.col("e.key").alias("scientific_name"), *values)
    merged = flat.groupBy("scientific_name").agg(
        F.min(F.struct("file_rank", "pos")).alias("first"),
        F.max(F.struct("file_rank", "pos", "common_name", "population_status", "red_list_category", "location")).alias("last"),
    )
    firsts = merged.select(
        "scientific_name",
        F.col("first.file_rank").alias("file_rank"),
        F.col("first.pos").alias("pos"),
        *[F.col(f"last.{c}").alias(c) for c in ("common_name", "population_status", "red_list_category", "location")],
    )
    numbered = assign_dense_ids(firsts.withColumn("_order", _order_key("pos")), ["_order"], start=-1, id_column="position")
    return numbered.select("position", "scientific_name", "common_name", "population_status", "red_list_category", "location")
