"""Benchmark items that leaked into a corpus, paraphrases included.

Documents are cut into overlapping passages, and a randomised singular value
decomposition of their TF-IDF matrix gives a latent space in which passages and
benchmark items are compared by cosine. Candidates are then read word by word:
the longest common subsequence of item and passage must cover most of the item,
and where the item has an answer in words, that of the answer half of it.

Only words of the benchmark matter to any of these measures, so documents are
first reduced to the ids of those words; their texts are read once, however many
items there are. The benchmark is the query set: it is taken in blocks of bounded
size, each held against all reduced documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm.batches import slices
from ecoledger.session import new_run_dir, small_batches
from ecoledger.tables import materialise, read_table
from ecoledger.workers import ship_package

BLOCK_ITEMS = 224
DIMENSIONS = 256
PASSAGE_WORDS, STRIDE = 64, 32
# Words in more than this share of passages say little; an item's rarest words count all the same.
MAX_COMMON_SHARE = 0.001
RAREST_WORDS = 8
MIN_COSINE = 0.25
MIN_ITEM_SHARE = 0.7
MIN_ANSWER_SHARE = 0.5

WORDS = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def common_subsequence(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, one bit per element of ``one``."""
    masks: dict[int, int] = {}
    for i, w in enumerate(one):
        masks[w] = masks.get(w, 0) | 1 << i
    full = open_bits = (1 << len(one)) - 1
    for w in other:
        if hit := open_bits & masks.get(w, 0):
            open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return len(one) - open_bits.bit_count()


@dataclass
class Block:
    """A bounded part of the benchmark; its words are numbered from 1, and 0 stands for any other.

    ``local`` holds these numbers by the word's id in the whole benchmark.
    """

    ids: list
    items: list[list[int]]
    answers: list[list[int]]
    local: np.ndarray
    size: int

    @classmethod
    def of(cls, rows: list, vocabulary: dict[str, int]) -> Block:
        numbers: dict[int, int] = {}
        numbered = lambda text: [numbers.setdefault(vocabulary[w], len(numbers) + 1) for w in words(text)]
        items = [numbered(r.text) for r in rows]
        answers = [numbered(r.answer) for r in rows]
        local = np.zeros(len(vocabulary) + 1, np.int32)
        local[list(numbers)] = list(numbers.values())
        return cls([r.item_id for r in rows], items, answers, local, len(numbers) + 1)


def vocabulary_of(items: DataFrame) -> dict[str, int]:
    """All words of the benchmark and its answers, numbered from 1; it grows with the language, not with the corpus."""
    vocabulary: dict[str, int] = {}
    for row in items.select("text", "answer").toLocalIterator():
        for word in [*words(row.text), *words(row.answer)]:
            vocabulary.setdefault(word, len(vocabulary) + 1)
    return vocabulary


@dataclass
class Passages:
    """The telling words of some documents, passage by passage.

    ``term`` and ``value`` are each word's id and weight, normalised within its
    passage; ``begins`` are where the ``held`` passages start in them. Document
    ``d`` has the passages from ``first[d]`` on.
    """

    term: np.ndarray
    value: np.ndarray
    begins: np.ndarray
    held: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> Passages:
        at, passage, first = cls.places(ids, ends, weights > 0)
        order = np.argsort(passage, kind="stable")
        term, passage = ids[at[order]], passage[order]
        begins = np.flatnonzero(np.diff(passage, prepend=-1))
        value = weights[term]
        if len(term):
            norms = np.sqrt(np.add.reduceat(value**2, begins))
            value = value / np.repeat(norms, np.diff([*begins, len(term)]))
        return cls(term, value.astype(np.float32), begins, passage[begins], first)

    @staticmethod
    def places(ids: np.ndarray, ends: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where telling words stand and in which passage, once for each passage a word is in."""
        counts = np.maximum(1, -(-(np.diff(ends) - (PASSAGE_WORDS - STRIDE)) // STRIDE))
        first = np.cumsum([0, *counts])
        at = np.flatnonzero(telling[ids])
        document = np.searchsorted(ends, at, side="right") - 1
        step = (at - ends[document]) // STRIDE
        later, earlier = step < counts[document], step > 0
        passage = first[document] + step
        return np.concatenate([at[later], at[earlier]]), np.concatenate([passage[later], passage[earlier] - 1]), first

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """For each held passage, the weighted sum of its words' rows."""
        return np.add.reduceat(rows[self.term] * self.value[:, None], self.begins, axis=0)


def _documents(batches, local: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the reduced documents: the slice, all its words as numbered in a block, and where each document's begin."""
    for part in slices(batches):
        column = part.column("words")
        ends = np.asarray(column.offsets)
        yield part, local[np.asarray(column.values)[ends[0] : ends[-1]]], ends - ends[0]


def _reduce_documents(docs: DataFrame, vocabulary: dict[str, int], path: str) -> DataFrame:
    """The documents as ids of the benchmark's words; 0 stands for any other."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches):
        get = shared.value.get
        for batch in slices(batches):
            rows = [[get(w, 0) for w in words(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.int32()))], ["doc_id", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return materialise(docs.sparkSession, docs.mapInArrow(reduce, f"doc_id {id_type}, words array<int>"), path)


def _term_weights(reduced: DataFrame, block: Block) -> np.ndarray:
    """Inverse document frequencies over all passages; 0 for words too common to tell passages apart."""
    size, shared = block.size, reduced.sparkSession.sparkContext.broadcast(block.local)

    def count(batches):
        counts, known = np.zeros(size, np.int64), np.arange(size) > 0
        for _, ids, ends in _documents(batches, shared.value):
            at, passage, first = Passages.places(ids, ends, known)
            counts += np.bincount(np.unique(passage * size + ids[at]) % size, minlength=size)
            counts[0] += first[-1]
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "n"])

    counts = np.zeros(size)
    for r in reduced.select("words").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r.term] = r.n
    total = max(counts[0], 1)
    telling = counts <= MAX_COMMON_SHARE * total
    for item in block.items:
        telling[sorted(set(item), key=lambda t: (counts[t], t))[:RAREST_WORDS]] = True
    telling[0] = False
    return np.where(telling, np.log1p(total / (counts + 1)), 0.0)


def _item_passages(block: Block, weights: np.ndarray) -> np.ndarray:
    """The items' normalised TF-IDF vectors (items x terms)."""
    rows = np.zeros((len(block.items), len(weights)))
    for row, item in zip(rows, block.items):
        np.add.at(row, item, weights[item])
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _latent_basis(reduced: DataFrame, block: Block, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors (terms x dimensions) of the passages' TF-IDF matrix A.

    One pass gives A'A times a random matrix; each partition adds up its
    passages and Spark adds up the partitions. The items are passages too and
    weigh more than all others, so that the space keeps their directions.
    """
    size, shared = len(weights), reduced.sparkSession.sparkContext.broadcast(block.local)
    k = min(DIMENSIONS, size)
    draw = lambda: np.random.default_rng(11).standard_normal((size, k)).astype(np.float32)

    def partial(batches):
        random, total = draw(), np.zeros((size, k), np.float32)
        for _, ids, ends in _documents(batches, shared.value):
            found = Passages.of(ids, ends, weights)
            if len(found.term):
                owner = np.repeat(np.arange(len(found.held)), np.diff([*found.begins, len(found.term)]))
                order = np.argsort(found.term, kind="stable")
                terms = found.term[order]
                begins = np.flatnonzero(np.diff(terms, prepend=-1))
                total[terms[begins]] += np.add.reduceat(found.sums(random)[owner[order]] * found.value[order, None], begins, axis=0)
        term = np.flatnonzero(total.any(axis=1))
        ends = pa.array(np.arange(len(term) + 1) * k, pa.int32())
        rows = pa.ListArray.from_arrays(ends, pa.array(total[term].ravel().astype(np.float64)))
        yield pa.RecordBatch.from_arrays([pa.array(term), rows], ["term", "row"])

    sums = reduced.select("words").mapInArrow(partial, "term long, row array<double>").select("term", array_to_vector("row").alias("row"))
    random, sketch = draw().astype(np.float64), np.zeros((size, k))
    for r in sums.groupBy("term").agg(vector_to_array(Summarizer.sum(F.col("row"))).alias("row")).collect():
        sketch[r.term] = r.row
    items = _item_passages(block, weights)
    sketch += items.T @ (items @ random) * max(1.0, np.linalg.norm(sketch))
    # The matrix follows from its product with the random one; a small shift keeps the root stable.
    shift = max(np.linalg.norm(sketch), 1e-6) * 1e-6
    sketch += shift * random
    core = random.T @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > values.max() * 1e-9
    basis, _, _ = np.linalg.svd(sketch @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return basis.astype(np.float32)


def _search(reduced: DataFrame, block: Block, weights: np.ndarray, basis: np.ndarray) -> DataFrame:
    # Cosines in the latent space are sums over a passage's words of these rows (terms x items).
    queries = _item_passages(block, weights) @ basis
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-12)
    likeness = (basis @ queries.T).astype(np.float32)
    shared = reduced.sparkSession.sparkContext.broadcast((block, weights, likeness))

    def search(batches):
        block, weights, likeness = shared.value
        items, answers = block.items, block.answers
        for part, ids, ends in _documents(batches, block.local):
            passages = Passages.of(ids, ends, weights)
            cosines = passages.sums(likeness) if len(passages.term) else np.zeros((0, len(items)))
            best: dict[tuple[int, int], tuple] = {}
            for p, i in zip(*np.nonzero(cosines >= MIN_COSINE)):
                item, passage = items[i], passages.held[p]
                row = int(np.searchsorted(passages.first, passage, side="right")) - 1
                start = int(passage - passages.first[row]) * STRIDE
                words = ids[ends[row] : ends[row + 1]]
                near = words[max(0, start - len(item)) : start + PASSAGE_WORDS + len(item)].tolist()
                share = common_subsequence(item, near) / len(item)
                if share >= MIN_ITEM_SHARE and share > best.get((row, i), (0,))[0]:
                    answer = common_subsequence(answers[i], near) / len(answers[i]) if answers[i] else None
                    if answer is None or answer >= MIN_ANSWER_SHARE:
                        best[row, i] = (share, answer, float(cosines[p, i]), start)
            found = [(row, block.ids[i], *b) for (row, i), b in best.items()]
            columns = list(zip(*found)) or [()] * 6
            types = [pa.float64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()), *map(pa.array, columns[2:], types)],
                ["doc_id", "item_id", "item_share", "answer_share", "cosine", "first_word"],
            )

    id_type = reduced.schema["doc_id"].dataType.simpleString()
    return reduced.mapInArrow(
        search, f"doc_id {id_type}, item_id string, item_share double, answer_share double, cosine double, first_word long"
    )


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    ``item_share`` and ``answer_share`` are the parts of the item and its answer
    found in order (null without an answer in words), ``first_word`` is where the passage begins. ``benchmark``
    has ``item_id``, ``text`` and, if known, ``answer``; items without words
    match nothing. Null and empty documents have no leaks; repeated rows are
    searched each; without documents or items there are no rows. Other columns
    are ignored.
    """
    ship_package(spark)
    folder = new_run_dir(spark, "leaks")
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"))
    answer = benchmark["answer"].cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(benchmark["item_id"].cast("string").alias("item_id"), benchmark["text"].alias("text"), answer.alias("answer"))
    items = items.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    vocabulary = vocabulary_of(items)
    reduced = _reduce_documents(rows, vocabulary, f"{folder}/words") if vocabulary else None
    remaining, found = iter(items.toLocalIterator()), []
    while part := list(islice(remaining, BLOCK_ITEMS)):
        block = Block.of(part, vocabulary)
        weights = _term_weights(reduced, block)
        found.append(_search(reduced, block, weights, _latent_basis(reduced, block, weights)))
    if not found:
        schema = "item_id string, item_share double, answer_share double, cosine double, first_word long"
        return rows.where("false").select("doc_id", F.from_json(F.lit(None).cast("string"), schema).alias("x")).select("doc_id", "x.*")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    key = lambda: F.struct(docs[id_column].alias("id"), F.xxhash64(docs[text]).alias("hash"))
    keyed = docs.select(key().alias("key"), docs[text].alias("text"))
    with small_batches(spark):
        leaks = materialise(spark, find_leaks(spark, keyed, benchmark, "key", "text").select("doc_id").distinct(), new_run_dir(spark, "leaking"))
    return docs.join(leaks, key().eqNullSafe(leaks["doc_id"]), "left_anti")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the landed documents."""
    leaks = find_leaks(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.withColumn("item_id", F.col("item_id").cast("long"))
