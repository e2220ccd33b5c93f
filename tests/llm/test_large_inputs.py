"""Faults that show only with very many rows or files, or in very long texts."""

import hashlib
import random
import time

import numpy as np
from pyspark.sql import functions as F

from ecoledger.llm import decontamination, language_id, secret_scan, word_bpe
from ecoledger.llm.ordered_files import file_order


def test_samples_hold_rows_of_any_corpus(spark):
    ids = spark.range(1_000_000)
    for rows in (10**6, 10**9):
        share = ids.where(language_id.drawn("id", F.lit(rows), rows // 100)).count() / 10**6
        assert abs(share - 0.01) < 0.001
    # 50 billion rows: the share is too small for a million ids, but not nothing.
    least = ids.agg(F.min(F.xxhash64("id") / F.lit(2.0**64) + 0.5)).first()[0]
    most = int(least * 50e9) + 50_000
    assert ids.where(language_id.drawn("id", F.lit(50 * 10**9), most)).count() > 0
    assert ids.where(language_id.drawn("id", F.lit(5), 5_000)).count() == 10**6


def test_rare_languages_are_learned_beside_very_common_ones(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LEARNED_ROWS", 50)
    rows = [(i, "the quick brown fox and the lazy dog", "en") for i in range(5000)] + [(-1, "szybki brązowy lis i leniwy pies", "pl")]
    filters = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert filters.languages == ["en", "pl"]


def test_long_texts_are_judged_in_pieces(monkeypatch):
    words = {"en": "the quick brown fox and the lazy dog ", "pl": "szybki brązowy lis i leniwy pies "}
    hashes = [np.unique(np.concatenate([h for h, _ in language_id.ngrams([text])])) for text in words.values()]
    filters = language_id.LanguageFilters.build(list(words), np.repeat([0, 1], list(map(len, hashes))), np.concatenate(hashes))
    texts = [words["en"] * 300, "", words["pl"] * 200, words["en"]]
    whole = filters.shares([t for t in texts if t])
    monkeypatch.setattr(language_id, "PIECE_CHARS", 1000)
    assert np.allclose(filters.shares([t for t in texts if t]), whole, atol=0.02)


def test_files_are_ordered_by_number(spark):
    names = [f"part-{n:05d}-made-up.parquet" for n in (99_999, 100_000, 10_001, 0, 1_000_000)]
    ordered = spark.createDataFrame([(n,) for n in names], "file string").orderBy(*file_order()).collect()
    assert [int(r.file.split("-")[1]) for r in ordered] == [0, 10_001, 99_999, 100_000, 1_000_000]


def test_secret_scans_take_time_in_proportion_to_the_text(spark):
    sums = lambda n: "\n".join(f"{hashlib.sha1(str(i).encode()).hexdigest()}  file{i}.txt" for i in range(n))

    def seconds(text):
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        begun = time.time()
        row = secret_scan.find_secrets(spark, docs).first()
        return time.time() - begun, row

    seconds(sums(10))
    short, _ = seconds(sums(10_000))
    long, row = seconds(sums(40_000))
    assert len(row.base) == 40_000 and row.base[-1].end - row.base[-1].start == 40
    assert long < 12 * short + 5


def test_many_assignments_hide_their_values(spark):
    rng = random.Random(5)
    # Made-up tokens; every second one is no assignment.
    key = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    text = "\n".join(f"token = {key()}\nnote {key()}" for _ in range(600))
    row = secret_scan.find_secrets(spark, spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.base) == 600 and len(row.extra) > 500
    covered = {i for span in row.base for i in range(span.start, span.end)}
    assert all(span.start not in covered and span.end - 1 not in covered for span in row.extra)


def test_remembered_runs_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(word_bpe, "MAX_REMEMBERED_BYTES", 10_000)
    held = word_bpe.Remembered(lambda run: b"x" * len(run))
    for i in range(1000):
        assert held[str(i)] == b"x" * len(str(i))
        assert held["long" * 100] == b"x" * 400
    assert len(held) < 100 and "long" * 100 not in held


def test_texts_are_read_once_for_any_number_of_benchmark_items(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    items = [(str(i), " ".join(word() for _ in range(20))) for i in range(30)]
    docs = [(i, " ".join(word() for _ in range(150)) + " " + items[i][1] + " " + " ".join(word() for _ in range(40))) for i in range(0, 30, 3)]
    docs += [(100 + i, " ".join(word() for _ in range(300))) for i in range(200)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    reads = []
    reduce = decontamination._reduce_documents
    monkeypatch.setattr(decontamination, "_reduce_documents", lambda *args: reads.append(1) or reduce(*args))
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 10)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark, *frames).collect()}
    assert found == {(i, str(i)) for i in range(0, 30, 3)}
    assert len(reads) == 1
