"""Exact token counts at every prefix of every document.

A document's table holds, per character, how much the token count of the prefix
that ends there differs from the prefix before. Truncation and budget questions
("how much of this text fits into 2,048 tokens?") are then sums over the table;
nothing is encoded again. Tables are built by dynamic programming per distinct
run of characters (see word_bpe).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm import word_bpe
from ecoledger.llm.batches import slices
from ecoledger.tables import read_table
from ecoledger.workers import ship_package

CONTEXT_TOKENS = 2048


def prefix_tokens(deltas: bytes, n_chars: int) -> int:
    """Token count of the first ``n_chars`` characters."""
    return int(np.frombuffer(deltas, "<i2", count=n_chars).sum(dtype=np.int64))


def longest_prefix(deltas: bytes, budget: int) -> int:
    """Characters in the longest prefix of at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(deltas, "<i2"), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def count_tokens(
    docs: DataFrame, tokenizer_path: str, budget: int = CONTEXT_TOKENS, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``prefix_deltas`` (the prefix table) and
    ``fitting_chars``, the longest prefix within ``budget`` tokens.

    Null and empty texts have no tokens and an empty table. Rows are counted one
    by one, repeated ids included; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        bpe = word_bpe.load(tokenizer_path)
        for batch in slices(batches):
            tables = [bpe.prefix_deltas(t or "") for t in batch.column("text").to_pylist()]
            totals = [prefix_tokens(t, len(t) // 2) for t in tables]
            fits = [len(t) // 2 if n <= budget else longest_prefix(t, budget) for t, n in zip(tables, totals)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(fits, pa.int64()), pa.array(tables, pa.binary())],
                ["doc_id", "n_tokens", "fitting_chars", "prefix_deltas"],
            )

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_tokens long, fitting_chars long, prefix_deltas binary")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every landed document, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    # The byte length travels in the id, so that the texts are read once.
    keyed = docs.select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc_id"), "text"
    )
    counted = count_tokens(keyed, word_bpe.tokenizer_file())
    return counted.select(
        "doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fitting_chars"
    )
