"""Every column that the corpus jobs return for the landed documents, against plain Python; and the pipeline from end to end."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from ecoledger.llm import decontamination, quality_rules, secret_scan, simhash, simhash_dedup, source_mixing, token_counts, token_files, toxicity, word_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def encode():
    tokenizer = word_bpe.load(word_bpe.tokenizer_file()).tokenizer
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts(spark, sf001, texts, encode):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts_job(spark, sf001).collect()}
    sizes = {i: len(encode(t)) for i, t in texts.items()}
    assert got == {i: (len(t.encode()), sizes[i], sizes[i] > 2048) for i, t in texts.items()}


def test_token_files(spark, sf001, texts, encode):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_files_job(spark, sf001).collect()}
    start, expected = 0, {}
    for i in sorted(texts):
        ids = [*encode(texts[i]), 1]
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert got == expected


def test_secrets(spark, sf001, texts):
    kinds = {
        "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    }
    for r in secret_scan.secret_scan_job(spark, sf001).collect():
        found = [(m.start(), rank, kind, m.end()) for rank, (kind, (shape, fits)) in enumerate(kinds.items()) for m in shape.finditer(texts[r.doc_id]) if fits(m)]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        counts = Counter(kind for _, _, kind, _ in found)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts[k] for k in kinds)
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random:")] == listed


def test_source_mix(spark, sf001, texts):
    rows = source_mixing.source_mix_job(spark, sf001).collect()
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect()}
    own = defaultdict(int)
    for i, text in texts.items():
        own[sources[i]] += len(WORD.findall(text))
    named = sorted(own, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(named)}
    targets, open_sources, left = {}, set(own), sum(own.values())
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > 3 * own[s]}
        targets |= {s: 3 * own[s] if full else share * weights[s] for s in full or open_sources}
        left -= sum(3 * own[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert all(r.source_size == own[sources[r.doc_id]] and r.target == pytest.approx(targets[sources[r.doc_id]]) for r in rows)
    assert all(r.taken <= 3 * r["size"] for r in rows)
    for source in own:
        members = [r for r in rows if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in members) - targets[source]) <= max(r["size"] for r in members)


def test_quality_rules(spark, sf001, texts):
    for r in quality_rules.quality_rules_job(spark, sf001).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)})
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        found = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        assert found == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)


def test_near_duplicates(spark, sf001, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates_job(spark, sf001).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_split_lists_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 12)
    prints = {int(c) for c in centres}
    for c in centres:
        prints |= {int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False)) for _ in range(40)}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    groups = lambda links: {frozenset(g) for g in _connected(prints, links)}
    near = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    monkeypatch.setattr(simhash_dedup, "LONG_LIST", 3)
    links = [(r.a, r.b) for r in simhash_dedup.link_fingerprints(frame).collect()]
    assert {frozenset(p) for p in links} <= {frozenset(p) for p in near}
    assert groups(links) == groups(near)


def _connected(nodes, links):
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return group.values()


def test_toxicity(spark, sf001, texts):
    rows = toxicity.toxicity_job(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_columns_named_like_helpers_keep_their_values(spark, sf001):
    names = ["kept_id", "kept_hash", "mix_key", "copies", "leaking", "lang_pred", "key", "row", "hash"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.selectExpr("*", *[f"concat('{n}', doc_id) {n}" for n in names])
    for step in (
        lambda: corpus_pipeline.keep_known_languages(spark, docs, sf001),
        lambda: simhash_dedup.drop_near_duplicates(spark, docs),
        lambda: decontamination.drop_leaks(spark, docs, spark.read.parquet(f"{sf001}/benchmark.parquet")),
        lambda: source_mixing.take_mix(spark, docs),
    ):
        left = step()
        assert left.columns == docs.columns
        rows = left.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_pipeline(spark, sf001, texts, encode):
    """What comes out is tokenised in whole; copies, leaks and texts without letters are gone."""
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert all(r.ids_crc32 == zlib.crc32(np.array([*encode(texts[r.doc_id]), 1], "<u4").tobytes()) for r in rows)
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates_job(spark, sf001).collect()}
    taken = {r.doc_id for r in rows}
    assert len({groups[i] for i in taken}) == len(taken)
    leaks = {r.doc_id for r in decontamination.benchmark_leaks_job(spark, sf001).collect()}
    assert not taken & leaks
    assert all(re.search(r"[^\W\d_]", texts[i]) for i in taken)
