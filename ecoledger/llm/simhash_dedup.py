"""Near-duplicate documents by SimHash, found through an index of byte positions.

Two 64-bit fingerprints that differ in at most four bits agree in at least four
of their eight bytes. The index therefore lists fingerprints by the bytes they
have at three positions; twenty triples of positions are enough for every four
positions to contain one of them. Fingerprints that meet in the index are
tallied by the bytes they share, pairs below four are dropped, and the rest is
verified bit by bit.

Copies share one fingerprint and enter the index once, however many there are.
Where many similar fingerprints meet, links are found by flooding: each
fingerprint reached is compared with those not reached yet, which gives the
links that hold the group together instead of all its pairs.

Long lists of the index are split by a fourth byte. As linked fingerprints share
four, each pair still meets in one of the parts. Of all fingerprints within four
bits of a given one, at most 41,449 have four given bytes in common with it, so
altered copies of one text give parts of bounded size, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm.components import connected_components
from ecoledger.llm.simhash import SHINGLE_WORDS, fingerprint_documents
from ecoledger.session import new_run_dir, small_batches
from ecoledger.tables import materialise, read_table
from ecoledger.workers import ship_package

MAX_BITS = 4
BYTES = 8
# Longer lists of the index are split.
LONG_LIST = 1000


def position_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions contain at least one.

    Positions are dealt to three rows; a triple lies within a row, or has two
    positions in one row and one in the next.
    """
    row = lambda i: i % 3
    chosen = []
    for triple in combinations(range(BYTES), 3):
        rows = sorted(map(row, triple))
        twice = next((r for r in rows if rows.count(r) == 2), None)
        if rows[0] == rows[2] or twice is not None and (twice + 1) % 3 in rows:
            chosen.append(triple)
    return chosen


def split_long_lists(index: DataFrame) -> DataFrame:
    """The index with each list of over ``LONG_LIST`` fingerprints dealt to lists that share a fourth byte, at any position left."""
    long = index.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LONG_LIST).select("posting", F.lit(True).alias("long"))
    others = F.array(*[F.array(*[F.lit(p) for p in range(BYTES) if p not in triple]) for triple in position_triples()])
    byte = lambda p: F.call_function("shiftrightunsigned", F.col("fingerprint"), p * 8).bitwiseAND(F.lit(255))
    # Negative, so that parts are never taken for whole lists.
    parts = F.transform(F.get(others, (F.col("posting") % 32).cast("int")), lambda p: -1 - ((F.col("posting") * BYTES + p) * 256 + byte(p)))
    lists = F.when(F.col("long"), parts).otherwise(F.array("posting"))
    return index.join(long, "posting", "left").select(F.explode(lists).alias("posting"), "fingerprint")


def _linked(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough bytes and differ in few enough bits."""
    differing = one ^ other
    shared = (differing[:, None].view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    linked = shared >= BYTES - max_bits
    linked[linked] = np.bitwise_count(differing[linked]) <= max_bits
    return linked


def _flood(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a list that are connected."""
    links = []
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _linked(left, np.full(len(left), at), max_bits)
            links += [(at, x) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever fingerprints are within ``max_bits`` (4 at most) of one another.

    ``prints`` has the distinct values of one long column ``fingerprint``.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the index guarantees matches up to {MAX_BITS} bits")
    ship_package(prints.sparkSession)
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))
    postings = [
        ((byte(i) * 256 + byte(j)) * 256 + byte(k)) * 32 + n for n, (i, j, k) in enumerate(position_triples())
    ]

    def meet(batches):
        rest_keys, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([rest_keys, batch.column("posting").to_numpy()])
            prints = np.concatenate([rest, batch.column("fingerprint").to_numpy().view(np.uint64)])
            ends = np.flatnonzero(np.diff(keys)) + 1
            whole = ends[-1] if len(ends) else 0
            yield _links_batch(keys[:whole], prints[:whole], max_bits)
            rest_keys, rest = keys[whole:], prints[whole:]
        yield _links_batch(rest_keys, rest, max_bits)

    index = prints.select(F.explode(F.array(*postings)).alias("posting"), "fingerprint")
    ordered = split_long_lists(index).repartition("posting").sortWithinPartitions("posting")
    return ordered.mapInArrow(meet, "a long, b long").distinct()


def _links_batch(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each posting list; lists follow one another in ``keys``."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    sizes = np.diff([*starts, len(keys)])
    pairs = starts[sizes == 2]
    near = pairs[_linked(prints[pairs], prints[pairs + 1], max_bits)]
    links = [np.stack([prints[near], prints[near + 1]], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        links.append(np.array(_flood(prints[start : start + size], max_bits), np.uint64).reshape(-1, 2))
    found = np.concatenate(links).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def group_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Texts without words, null ones too, have fingerprint 0 and are
    linked like any other. Null ids never name a group unless it has no other;
    repeated rows stay. An empty table gives no rows; other columns are ignored.
    """
    folder = new_run_dir(spark, "simhash")
    with small_batches(spark):
        printed = materialise(spark, fingerprint_documents(docs, shingle_words, id_column, text), f"{folder}/prints")
    groups = materialise(spark, printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/groups")
    roots = connected_components(spark, link_fingerprints(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = materialise(spark, rooted.join(named, "root").select("fingerprint", "component_id"), f"{folder}/members")
    return printed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest id.

    Among rows that share that id, the one whose text has the smallest hash
    stays, and of rows that agree in both, any one.
    """
    keyed = docs.select(F.struct(docs[id_column].isNull().alias("none"), docs[id_column].alias("id"), F.xxhash64(docs[text]).alias("hash")).alias("key"), docs[text].alias("text"))
    grouped = group_near_duplicates(spark, keyed, id_column="key", text="text")
    kept = grouped.select(F.col("component_id.id").alias("kept_id"), F.col("component_id.hash").alias("kept_hash")).distinct()
    # Rows travel whole, so that none of their columns can clash with the key's.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_column].alias("id"), F.xxhash64(docs[text]).alias("hash"))
    same = rows["id"].eqNullSafe(kept["kept_id"]) & (rows["hash"] == kept["kept_hash"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every landed document."""
    grouped = group_near_duplicates(spark, read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
