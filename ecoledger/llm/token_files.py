"""Tokenised corpora as Parquet files for selective reads.

One row per document in ascending id order: ``doc_id``, ``n_tokens`` and the
token ids as a list column. Token ids are dictionary-encoded, ids and counts
delta-encoded; small row groups and pages with page indexes let a reader fetch
a range of documents, or only their metadata, without the rest of the tokens.
Files are numbered in id order, so the position of a document in the whole
token stream follows from the counts alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm import word_bpe
from ecoledger.llm.batches import slices
from ecoledger.llm.ordered_files import place, with_running_total
from ecoledger.session import new_run_dir, small_batches
from ecoledger.tables import materialise, read_table
from ecoledger.workers import ship_package

END_OF_DOCUMENT = 1

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def list_column(parts: list[bytes]) -> pa.Array:
    """Token ids given as little-endian 32-bit integers, as one list per document."""
    ends = np.cumsum([0, *[len(p) // 4 for p in parts]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT, id_column: str = "doc_id", text: str = "text"
) -> None:
    """Encode every row and write the files to ``path``.

    Null and empty texts consist of the end id alone. Rows with equal ids stand
    next to each other in an order fixed by their texts; null ids come first. An
    empty table gives files without rows. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        bpe = word_bpe.load(tokenizer_path)
        for batch in slices(batches):
            parts = [bpe.encode(t or "") + end for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(p) // 4 for p in parts], pa.int64()), list_column(parts)],
                ["doc_id", "n_tokens", "tokens"],
            )

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("tie"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # Texts are put in order before they are encoded: drawing the ranges reads the rows once more.
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    encoded = ordered.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, n_tokens long, tokens array<int>")
    with small_batches(docs.sparkSession):
        encoded.write.options(**LAYOUT).mode("errorifexists").parquet(path)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``start``, the tokens of all documents before, from the metadata columns."""
    return with_running_total(spark, path, spark.read.parquet(path).select("doc_id", "n_tokens", *place()), "n_tokens", "start")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def digest(batches):
        # Workers that wrote the files serve here, too, and would hold their encoders' memory to the end.
        word_bpe.forget_runs()
        for batch in batches:
            tokens = batch.column("tokens")
            ids = np.asarray(tokens.values, "<u4")
            ends = np.asarray(tokens.offsets)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64()), batch.column("file"), batch.column("row")],
                ["doc_id", "n_tokens", "ids_crc32", "file", "row"],
            )

    rows = spark.read.parquet(path).select("doc_id", "tokens", *place())
    id_type = rows.schema["doc_id"].dataType.simpleString()
    summed = rows.mapInArrow(digest, f"doc_id {id_type}, n_tokens long, ids_crc32 long, file string, row long")
    with small_batches(spark):
        summed = materialise(spark, summed, new_run_dir(spark, "checksums"))
    return with_running_total(spark, path, summed, "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed documents as token files and read back each one's place, length and checksum."""
    path = new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, word_bpe.tokenizer_file())
    return read_checksums(spark, path)
