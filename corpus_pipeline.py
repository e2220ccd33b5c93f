"""A training corpus from raw documents: five stages, each written before the next reads it.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``
and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm import decontamination, language_id, simhash_dedup, source_mixing, token_files, word_bpe
from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language; without labels to learn languages from, those without letters."""
    filters = language_id.learn_languages(docs)
    if not filters.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    # Rows travel whole, so that a column named like a prediction keeps its values.
    judged = language_id.identify_languages(docs.select(F.struct("*").alias("row"), "text"), filters)
    return judged.where(judged["lang_pred"] != language_id.UNKNOWN).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(spark, docs)


def keep_untested(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaks(spark, docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return source_mixing.take_mix(spark, docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and list each document's place in them."""
    path = new_run_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, word_bpe.tokenizer_file())
    return token_files.read_checksums(spark, path)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_untested),
    ("source mixing", mix),
    ("token files", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents; the result lists the tokenised documents."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialise(spark, stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
