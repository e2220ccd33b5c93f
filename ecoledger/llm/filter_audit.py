"""What each document filter removes, on its own and behind others, in every order.

Filters interact: what one removes, a later one no longer sees. Every document is
therefore judged by all filters once, and documents are counted by the set of
filters that they fail. Those few counts add up to the figures of any order.

One filter removes repeated texts. To find them without moving all texts, the
texts' hashes are first counted in a counting Bloom filter: each task counts its
own slots, and the counts are added up. A text with a slot to itself is unique;
only the others are compared in full.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm.expressions import let, words_of
from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table

# Slots of the counting filter for every text, up to a fixed size: 128 MB as bits. Beyond that more unique texts are compared.
SLOTS_PER_TEXT = 16
MAX_SLOTS = 1 << 30
# A text's slots are the low ends of its 64-bit hash after these shifts.
SHIFTS = (0, 33)

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def too_short(words: Column) -> Column:
    return F.size(words) < MIN_WORDS


def too_repetitive(words: Column) -> Column:
    return 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words)


def too_many_capitals(text: Column) -> Column:
    return 100 * (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) > MAX_CAPITALS_PERCENT * F.length(text)


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: short, repetitive, many capitals, symbols."""
    bit = lambda n, failed: F.when(failed, F.lit(1 << n)).otherwise(F.lit(0))
    by_words = let(words_of(text), lambda words: bit(0, too_short(words)) + bit(1, too_repetitive(words)))
    return by_words + bit(2, too_many_capitals(text)) + bit(3, text.rlike(SYMBOLS))


TEXT_FILTERS = 4
FILTERS = "ABCDE"


def shared_slots(spark: SparkSession, hashes: DataFrame, hash_column: str):
    """A test, for columns of hashes, of whether the text may occur more than once among ``hashes``.

    It never says no to a repeated text.
    """
    slots = 1 << min(MAX_SLOTS, max(64, SLOTS_PER_TEXT * hashes.count()) - 1).bit_length()
    slots = min(slots, MAX_SLOTS)
    own = F.array(*[F.shiftright(hash_column, n).bitwiseAND(F.lit(slots - 1)) for n in SHIFTS])
    counts = hashes.select(F.explode(own).alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    words = counts.where("n > 1").groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    )
    found = words.toArrow()
    bits = np.zeros(slots // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def may_repeat(hashed: pd.Series) -> pd.Series:
        values, repeated = hashed.to_numpy(), np.ones(len(hashed), bool)
        for n in SHIFTS:
            slot = values >> n & slots - 1
            repeated &= (shared.value[slot >> 6] >> (slot & 63) & 1).astype(bool)
        return pd.Series(repeated)

    return may_repeat


def count_failures(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """Documents by ``part`` and ``failures``, the set of filters they fail as bits, with those labelled good and toxic.

    The last filter, E, fails texts that a document with a smaller id has too. A
    null id is neither smaller nor greater than others. Null texts count as empty
    and null parts as the empty string; a document counts as good or toxic if any
    of its labels says so. Texts may have any length, and other columns are
    ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        docs[id_column].alias("doc_id"),
        F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
        F.coalesce(docs[text], F.lit("")).alias("text"),
    ).withColumn("hashed", F.xxhash64("text"))
    judged = materialise(
        spark, texts.select("doc_id", "part", "hashed", text_failures(F.col("text")).alias("failures")), new_run_dir(spark, "judged")
    )
    may_repeat = shared_slots(spark, judged, "hashed")
    firsts = (
        texts.where(may_repeat("hashed")).groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("hashed").alias("hashed"))
        .select("doc_id", "hashed", F.lit(True).alias("is_first")).distinct()
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    known = (
        judged.withColumn("may_repeat", may_repeat("hashed")).join(marks, "doc_id", "left").join(firsts, ["doc_id", "hashed"], "left")
    )
    repeats = F.col("may_repeat") & F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    failures = F.col("failures") + F.when(repeats, 1 << TEXT_FILTERS).otherwise(0)
    return known.groupBy("part", failures.alias("failures")).agg(
        F.count(F.lit(1)).alias("documents"), F.count("good").alias("good"), F.count("toxic").alias("toxic")
    )


def filter_steps(filters: str = FILTERS) -> list[dict]:
    """Every step of every order, with the bits of its own filter and of those before."""
    return [
        {"filter_order": "".join(order), "step": step + 1, "own": 1 << filters.index(name),
         "before": sum(1 << filters.index(earlier) for earlier in order[:step])}
        for order in permutations(filters)
        for step, name in enumerate(order)
    ]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Figures of every step of every order of the filters, from the result of ``count_failures``.

    Per part, order and step: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing it, but gone already), ``unique_fails`` (failing this
    filter alone), good and toxic ones lost to it, and ``shapley``: what its
    filter removes, added up over all orders.
    """
    steps = F.from_json(
        F.lit(json.dumps(filter_steps(filters))), "array<struct<filter_order: string, step: int, own: int, before: int>>"
    )
    rows = counts.withColumn("at", F.explode(steps)).select("*", "at.*")
    fails = F.col("failures").bitwiseAND(F.col("own")) != 0
    present = F.col("failures").bitwiseAND(F.col("before")) == 0
    total = lambda condition, of="documents": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")
    # Of the filters that a document fails, each comes first in equally many orders.
    share = F.expr(f"documents * {factorial(len(filters))} div bit_count(failures)")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(present & ~fails).alias("kept"),
        total(present & fails).alias("removed"),
        total(~present & fails).alias("redundant"),
        total(F.col("failures") == F.col("own")).alias("unique_fails"),
        total(present & fails, "good").alias("good_lost"),
        total(present & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"),
    )


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters over all landed documents, by language."""
    return audit_orders(count_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
