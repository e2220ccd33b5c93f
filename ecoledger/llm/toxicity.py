"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of lexicon terms, how close second-person words stand
to them, and rates of capitals, punctuation and obfuscated words. The lexicon is
learned from the labelled rows themselves: terms, as whole words and as word
beginnings, that toxic texts use far more often than others. An isotonic fit on
rows the trees did not see turns their output into a probability.

Training uses a bounded sample of labelled rows; every document is scored whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm.batches import slices
from ecoledger.llm.language_id import drawn
from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table
from ecoledger.workers import ship_package

# Labelled rows learned from, at most about this many, drawn by a hash of the id.
MAX_LEARNED_ROWS = 20_000
MAX_TERMS = 1_000
MIN_TERM_DOCS = 4
MIN_LOG_ODDS = 1.5
STEM_LENGTHS = (4, 5, 6)
NEARBY_WORDS = 5
TREES, DEPTH = 15, 3
# One in this many learned rows is kept from the trees for calibration.
CALIBRATION_FOLDS = 4
MAX_REMEMBERED = 400_000

SECOND_PERSON = frozenset(
    "you your yours yourself yourselves du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "ti tú tus usted ustedes vosotros vuestro".split()
)
WORDS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
PUNCTUATION = re.compile(r"[!-/:-@\[-`{-~¡¿]")
SHOUTS = re.compile(r"[!?]{2,}|[A-ZÀ-ÖØ-Þ]{4,}")
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!|#]+(?=[^\W\d_])")
FEATURES = (
    "term_density", "term_weight", "log_terms", "heaviest_term", "near_second_person", "second_person", "capitals",
    "punctuation", "shouts", "obfuscated", "log_words",
)


def keys_of(word: str) -> set[str]:
    """A word as itself and as its beginnings, which carry a trailing hyphen."""
    return {word, *(f"{word[:n]}-" for n in STEM_LENGTHS if len(word) >= n)}


@dataclass
class Lexicon:
    """Weights (log odds) of terms; words are looked up once per worker."""

    terms: dict[str, float]

    def __post_init__(self):
        self.seen: dict[str, float] = {}

    def weight(self, word: str) -> float:
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) >= MAX_REMEMBERED:
                self.seen.clear()
            found = self.seen[word] = max((self.terms.get(k, 0.0) for k in keys_of(word)), default=0.0)
        return found

    def features(self, text: str) -> list[float]:
        words = WORDS.findall(text.lower())
        n, size = max(1, len(words)), max(1, len(text))
        weights = np.fromiter(map(self.weight, words), np.float64, len(words))
        hits = np.flatnonzero(weights)
        addressed = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON] or [-(10**9)])
        after = np.searchsorted(addressed, hits)
        gaps = np.minimum(
            np.abs(addressed[np.minimum(after, len(addressed) - 1)] - hits), np.abs(addressed[np.maximum(after - 1, 0)] - hits)
        )
        return [
            len(hits) / n,
            float(weights.sum()) / n,
            math.log1p(len(hits)),
            float(weights.max(initial=0.0)),
            int((gaps <= NEARBY_WORDS).sum()) / n,
            int((addressed >= 0).sum()) / n,
            len(CAPITALS.findall(text)) / size,
            len(PUNCTUATION.findall(text)) / size,
            len(SHOUTS.findall(text)) / n,
            len(OBFUSCATED.findall(text)) / n,
            math.log1p(len(words)),
        ]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms of toxic texts from ``text`` and ``label`` (0 or 1) of bounded, labelled rows."""

    def count(batches):
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found[label].update({k for w in set(WORDS.findall((text or "").lower())) for k in keys_of(w)})
                found[label][""] += 1
        for label, terms in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(terms), pa.string()), pa.array([label] * len(terms), pa.int64()), pa.array(list(terms.values()), pa.int64())],
                ["term", "label", "n"],
            )

    counts = labelled.mapInArrow(count, "term string, label long, n long")
    counts = counts.groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )
    counts = materialise(labelled.sparkSession, counts.where(F.col("toxic") >= MIN_TERM_DOCS), new_run_dir(labelled.sparkSession, "terms"))
    total = counts.where("term = ''").first()
    if total is None:
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - math.log((total.toxic + 0.5) / (total.clean + 0.5))
    weighed = counts.where("term <> ''").withColumn("weight", odds).where(F.col("weight") >= MIN_LOG_ODDS)
    best = weighed.orderBy((F.col("weight") * F.sqrt("toxic")).desc(), "term").limit(MAX_TERMS)
    return Lexicon({r.term: r.weight for r in best.collect()})


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` by ``features``, an array of doubles in the order of FEATURES."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = [c for c in docs.columns if c != "text"]

    def measure(batches):
        for batch in slices(batches):
            rows = [shared.value.features(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(rows, pa.list_(pa.float64()))], [*others, "features"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(measure, f"{schema}, features array<double>")


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without both kinds of labels, the share of toxic ones alone."""

    lexicon: Lexicon
    base_rate: float
    trees: object = None
    calibration: object = None

    def score(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """``doc_id``, ``score`` (0 to 1) and ``features`` of every row.

        Null and empty texts are scored as texts without words; repeated rows
        are scored alike; other columns are ignored.
        """
        ship_package(docs.sparkSession)
        measured = with_features(docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text")), self.lexicon)
        if self.trees is None:
            return measured.select("doc_id", F.lit(self.base_rate).alias("score"), "features")
        scored = self.calibration.transform(_raw_scores(self.trees, measured))
        return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"), "features")


def _raw_scores(trees, measured: DataFrame) -> DataFrame:
    given = trees.transform(measured.withColumn("vector", array_to_vector("features")))
    return given.withColumn("raw", vector_to_array("probability")[1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Fit lexicon, trees and calibration on texts of ``docs`` whose ids have a 0 or 1 in ``labels``.

    Null ids, texts and labels teach nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(labels[id_column].alias("id"), labels[label].cast("long").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    chosen = known.where(drawn("id", F.lit(max(1, known.count())), MAX_LEARNED_ROWS))
    texts = docs.select(docs[id_column].alias("id"), docs[text].alias("text")).where("text IS NOT NULL")
    # The drawn labels are bounded by MAX_LEARNED_ROWS, so they can go to every task.
    folder = new_run_dir(spark, "toxicity")
    sample = materialise(spark, texts.join(F.broadcast(chosen), "id"), f"{folder}/sample")
    lexicon = learn_lexicon(sample.select("text", "label"))
    part = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(CALIBRATION_FOLDS)) == 0
    measured = with_features(sample.select("text", "label", part.alias("calibrates")), lexicon)
    rows = materialise(spark, measured.coalesce(2), f"{folder}/features")
    counts = {(r.calibrates, r.label): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    toxic = sum(n for (_, y), n in counts.items() if y == 1)
    base_rate = toxic / max(1, sum(counts.values()))
    if len(counts) < 4:
        return ToxicityModel(lexicon, base_rate)
    gbt = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, minInstancesPerNode=5)
    trees = gbt.fit(rows.where("NOT calibrates").withColumn("vector", array_to_vector("features")))
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated")
    calibration = isotonic.fit(_raw_scores(trees, rows.where("calibrates")).select("raw", F.col("label").cast("double")))
    return ToxicityModel(lexicon, base_rate, trees, calibration)


def held_out(id_column: Column) -> Column:
    """One fifth of the ids, the same in any run, that no model learns from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every landed document, learned from the labels outside the held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return model.score(docs).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
