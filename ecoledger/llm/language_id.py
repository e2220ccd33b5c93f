"""Language identification with n-gram filters.

One table answers for all languages at once: each slot holds a bit mask of the
languages that put an n-gram there, and the masks of an n-gram's slots, and-ed,
give every language that has it, plus the false positives usual for Bloom
filters. A text goes to the language with the largest share of its n-grams,
after the share that its filter would match by chance is taken off.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.tables import read_table
from ecoledger.workers import ship_package

UNKNOWN = "und"
SIZES = (2, 3, 4)
SLOTS = 1 << 19
# Labelled rows learned from, at most about this many of each language, drawn by a hash of the id.
MAX_LEARNED_ROWS = 5_000
# Characters worked on at once; longer texts are taken in pieces.
PIECE_CHARS = 500_000
# An n-gram belongs to a language when it is at least this share of its n-grams of that
# size, so a language has at most 20,000 n-grams of each size,
MIN_SHARE = 1 / 20_000
# and at least this share of what it is in the language where it is most frequent.
MIN_OF_TOP_SHARE = 0.4

LETTER = regex.compile(r"\p{L}")
OTHERS = regex.compile(r"[^\p{L}\p{M}]+")


def has_letter(text: str | None) -> bool:
    return bool(text) and LETTER.search(text) is not None


def pieces_of(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """All texts in pieces of bounded total length, each with the number of its text."""
    owners, pieces, held = [], [], 0
    for owner, text in enumerate(texts):
        for at in range(0, len(text), PIECE_CHARS):
            piece = text[at : at + PIECE_CHARS]
            if pieces and held + len(piece) > PIECE_CHARS:
                yield owners, pieces
                owners, pieces, held = [], [], 0
            owners.append(owner)
            pieces.append(piece)
            held += len(piece)
    if pieces:
        yield owners, pieces


def drawn(id_column: str, rows: Column, most: int) -> Column:
    """Whether a row is in a sample of about ``most`` out of ``rows``, by a hash of its id; exact for any number of rows."""
    return F.xxhash64(id_column) / F.lit(2.0**64) + 0.5 < F.lit(float(most)) / rows


def ngrams(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size, the hashed n-grams of all texts and where each text's begin.

    Texts are lower-cased, and anything but letters counts as one space, at
    both ends too, so n-grams tell how words begin and end.
    """
    padded = [f"   {OTHERS.sub(' ', t.lower())}   " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    found = []
    for size in SIZES:
        hashed = np.full(len(codes) - size + 1, size, np.uint64)
        for i in range(size):
            hashed = (hashed ^ codes[i : len(codes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        found.append((hashed, starts))
    return found


@dataclass
class LanguageFilters:
    """Learned languages, the mask table (slots x 64-bit words) and each language's chance of a false match."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], owners: np.ndarray, hashes: np.ndarray) -> LanguageFilters:
        masks = np.zeros((SLOTS, max(1, -(-len(languages) // 64))), np.uint64)
        for slots in cls._slots(hashes):
            np.bitwise_or.at(masks, (slots, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        fill = [np.mean((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, masks, np.array(fill) ** 2)

    @staticmethod
    def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.uint64(SLOTS - 1)
        return (hashes & low).astype(np.int64), ((hashes >> np.uint64(32)) & low).astype(np.int64)

    def shares(self, texts: list[str]) -> np.ndarray:
        """Share of each text's n-grams that each language has, less false matches (texts x languages)."""
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for owners, pieces in pieces_of(texts):
            for hashed, starts in ngrams(pieces):
                one, two = self._slots(hashed)
                np.add.at(total, owners, np.diff([*starts, len(hashed)]))
                for word in range(self.masks.shape[1]):
                    both = self.masks[one, word] & self.masks[two, word]
                    for i in range(word * 64, min(word * 64 + 64, len(self.languages))):
                        bits = ((both >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int64)
                        np.add.at(hits[:, i], owners, np.add.reduceat(bits, starts))
        return np.clip((hits / total[:, None] - self.chance) / (1 - self.chance), 0, 1)


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Fit the filters on a bounded sample of each language's rows; null labels and texts teach nothing."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(
        labelled[id_column].alias("id"), labelled[text].alias("text"), labelled[lang].cast("string").alias("lang")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    # One row for each language, so small enough for every task.
    sizes = labelled.groupBy(labelled[lang].cast("string").alias("lang")).agg(F.count(F.lit(1)).alias("rows"))
    sample = rows.join(F.broadcast(sizes), "lang").where(drawn("id", F.col("rows"), MAX_LEARNED_ROWS))

    def count(batches):
        counts: dict[tuple[str, int], dict] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for name in set(langs):
                own = [t for t, x in zip(texts, langs) if x == name and has_letter(t)]
                for _, pieces in pieces_of(own):
                    for size, (hashed, _) in zip(SIZES, ngrams(pieces)):
                        keep = counts.setdefault((name, size), {})
                        for key, n in zip(*(x.tolist() for x in np.unique(hashed.view(np.int64), return_counts=True))):
                            keep[key] = keep.get(key, 0) + n
        for (name, size), keep in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(keep)), pa.array([size] * len(keep), pa.int32()), pa.array(list(keep)), pa.array(list(keep.values()))],
                ["lang", "size", "ngram", "n"],
            )

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, size int, ngram long, n long")
    counted = counted.groupBy("lang", "size", "ngram").agg(F.sum("n").alias("n"))
    frequent = counted.groupBy("size", "ngram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    totals = {(r.lang, r.size): r.n for r in counted.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({name for name, _ in totals})
    if not languages:
        return LanguageFilters([], np.zeros((SLOTS, 1), np.uint64), np.zeros(0))
    weights = F.create_map(*[F.lit(x) for (name, size), n in totals.items() for x in (f"{name}\t{size}", 1.0 / n)])
    shares = F.transform_values("by_lang", lambda name, n: n * weights[F.concat_ws("\t", name, F.col("size").cast("string"))])
    own = (
        frequent.select("ngram", F.explode(F.map_entries(shares)).alias("e"), F.array_max(F.map_values(shares)).alias("top"))
        .where((F.col("e.value") >= MIN_SHARE) & (F.col("e.value") >= MIN_OF_TOP_SHARE * F.col("top")))
        .select(F.col("e.key").alias("lang"), "ngram")
        .toPandas()
    )
    owners = own["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilters.build(languages, owners, own["ngram"].to_numpy(np.int64).view(np.uint64))


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    Null texts, texts without letters, and all texts when no language was
    learned are ``und`` with score 0. Equal shares go to the language whose
    name sorts first. Long texts are worked on in pieces. The new columns replace
    any of the same name, and an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def decide(texts):
        import pandas as pd

        filters = shared.value
        texts = texts.tolist()
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        lettered = [i for i, t in enumerate(texts) if filters.languages and has_letter(t)]
        for i, own in zip(lettered, filters.shares([texts[i] for i in lettered])):
            best = int(own.argmax())
            langs[i], scores[i] = filters.languages[best], float(own[best])
        return pd.DataFrame({"lang": langs, "score": scores})

    found = f"lang_found_{uuid.uuid4().hex}"
    judged = docs.withColumn(found, decide(docs[text]))
    return judged.withColumns({"lang_pred": F.col(f"{found}.lang"), "lang_score": F.col(f"{found}.score")}).drop(found)


def fold(id_column: Column, folds: int) -> Column:
    """A fixed fold for each id, the same in any run."""
    return F.crc32(id_column.cast("string")) % folds


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every landed document; a quarter is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out")
    )
    filters = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "text", "held_out"), filters).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )
