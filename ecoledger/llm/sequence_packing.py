"""Packing of tokenised documents into training sequences of a fixed length.

Which document goes where is planned over lengths, not documents: the counts of
all lengths (at most as many as a sequence has tokens) are packed best-fit, longest
first, and the plan says where the first, second, ... piece of each length goes.
Pieces then take their places by joining on their rank within their length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoledger.llm import word_bpe
from ecoledger.llm.batches import slices
from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table
from ecoledger.workers import ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class Places(NamedTuple):
    """Places for pieces of one length whose ranks follow each other: ``each`` of them in every sequence from ``sequence`` on."""

    length: int
    first_rank: int
    last_rank: int
    each: int
    sequence: int
    offset: int


def plan_places(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Places]:
    """Best-fit packing, longest first, of ``counts[length]`` pieces of each length.

    Sequences with equal room left are handled together. A group's room at least
    halves whenever it is used, so the plan has at most some ten entries for
    every group, and groups are at most three for every length.
    """
    plan: list[Places] = []
    by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, length
        while left:
            while room < capacity and not by_room[room]:
                room += 1
            if not by_room[room]:
                opened = -(-left // (capacity // length))
                by_room[room].append((sequences, opened))
                sequences += opened
            first, size = by_room[room].pop()
            each = min(left, room // length)
            used = min(size, left // each)
            plan.append(Places(length, rank, rank + used * each - 1, each, first, capacity - room))
            by_room[room - each * length].append((first, used))
            if used < size:
                by_room[room].append((first + used, size - used))
            rank += used * each
            left -= used * each
    return plan


def write_pieces(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode every row once and write it to ``path``, cut into pieces of ``capacity`` tokens where it is longer.

    Columns: ``doc_id``, ``piece``, ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). ``part`` and
    ``nth`` number the pieces of equal length: ``nth`` of its length in its part.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        bpe = word_bpe.load(tokenizer_path)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            of, places, ids, nth = [], [], [], []
            for row, content in enumerate(batch.column("text").to_pylist()):
                encoded = bpe.encode(content or "") + end
                for place, at in enumerate(range(0, len(encoded), 4 * capacity)):
                    piece = encoded[at : at + 4 * capacity]
                    of.append(row)
                    places.append(place)
                    ids.append(piece)
                    nth.append(seen[len(piece) // 4])
                    seen[len(piece) // 4] += 1
            place = np.array(places, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(of, pa.int32())), pa.array(place), pa.array(place.astype(np.int64) * capacity),
                    pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([part] * len(ids), pa.int32()), pa.array(nth, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids", "part", "nth"],
            )

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary, part int, nth long"
    return materialise(docs.sparkSession, rows.mapInArrow(cut, schema), path)


def place_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Replace ``part`` and ``nth`` by ``sequence_id`` and ``offset``, the piece's place in the sequence."""
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_places(counts, capacity), "length long, first_rank long, last_rank long, each long, sequence long, room_used long"
    )
    ranked = pieces.join(shifts, ["length", "part"]).withColumn("rank", F.col("shift") + F.col("nth"))
    # The plan's size depends on the length of a sequence alone.
    placed = ranked.join(F.broadcast(plan), "length").where("rank between first_rank and last_rank")
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *[c for c in pieces.columns if c not in ("part", "nth")],
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("room_used") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place every document, closed by ``end_id``, in as few sequences of ``capacity`` tokens as best-fit finds.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset``. Only documents longer than a sequence are cut.
    Null and empty texts consist of the end id alone; rows with repeated or null
    ids are packed like any other. Texts may have any length; other columns are
    ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = write_pieces(docs, new_run_dir(spark, "pieces"), tokenizer_path, capacity, end_id, id_column, text)
    return place_pieces(spark, pieces, capacity)


def join_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``length`` and ``ids`` of all its pieces in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), pieces.alias("pieces"))
    return joined.select("sequence_id", "length", F.unhex(F.array_join(F.col("pieces.ids"), "")).alias("ids"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the landed documents and list each piece's place and the checksum of its tokens."""
    path = new_run_dir(spark, "pieces")
    pieces = write_pieces(read_table(spark, data_dir, "documents"), path, word_bpe.tokenizer_file())
    # Checksums replace the tokens first, so that only those travel to the plan.
    return place_pieces(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
