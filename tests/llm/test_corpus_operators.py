"""Each corpus operator on small rows made up for these tests, against plain Python versions."""

import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ecoledger.llm import (
    components,
    decontamination,
    language_id,
    quality_rules,
    secret_scan,
    simhash,
    simhash_dedup,
    source_mixing,
    token_counts,
    token_files,
    toxicity,
    word_bpe,
)
from ecoledger.session import  small_batches
from ecoledger.tables import Steps

WORDS = "river stone green walk table under seven light paper wind house glass north field bread music train cloud".split()
SCHEMA = "doc_id long, text string, lang string, source string, score string, n_tokens int"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [
    (None, None), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (5, "word " * 5000), (6, "é à ü 日本語 x\x00y"),
    (7, "it's 12'3 <|endoftext|> ok"), (7, prose(1, 80)), (8, prose(1, 80)), (9, prose(2, 70) + "\n" + prose(2, 70)),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated rows, repeated ids and extra columns named like results."""
    return spark.createDataFrame([(i, t, None, None if i == 4 else "s", "x", 0) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(rows):
    return Counter(map(tuple, rows))


def test_prefix_counts_equal_encoding_each_prefix():
    bpe = word_bpe.load(word_bpe.tokenizer_file())
    for text in [t for _, t in ODD if t and len(t) < 1000] + ["straße 'rex'll **'s", "ÀB!?cd"]:
        counts = np.cumsum(np.frombuffer(bpe.prefix_deltas(text), "<i2"))
        encode = lambda t: bpe.tokenizer.encode(t, add_special_tokens=False).ids
        assert counts.tolist() == [len(encode(text[:i])) for i in range(1, len(text) + 1)]
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == encode(text)
        deltas = bpe.prefix_deltas(text)
        assert token_counts.longest_prefix(deltas, 3) == max((i + 1 for i, c in enumerate(counts) if c <= 3), default=0)


def test_prefix_counts_of_long_unspaced_texts():
    bpe = word_bpe.load(word_bpe.tokenizer_file())
    texts = [
        "今日は天気がとても良いので、公園まで歩いて行きました。そこで友達に会い、一緒にお茶を飲みながら長い時間話をしました。とても楽しい一日でした。また来週も会う約束をしました。",
        "วันนี้อากาศดีมากฉันจึงเดินไปที่สวนสาธารณะและได้พบกับเพื่อนเก่าที่ไม่ได้เจอกันมานานเราคุยกันและดื่มชาด้วยกันอย่างมีความสุข",
        "“It’s”—İstanbul'ré<|endoftext|>ガギグ\u3000Ωmega²³!<|endo" + "がき'll\u00a0é…" * 8,
    ]
    for text in texts:
        counts = np.cumsum(np.frombuffer(bpe.prefix_deltas(text), "<i2"))
        assert counts.tolist() == [len(bpe.tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]


def test_token_counts_of_odd_rows(odd, empty):
    bpe = word_bpe.load(word_bpe.tokenizer_file())
    size = lambda t: len(bpe.tokenizer.encode(t or "", add_special_tokens=False).ids)
    got = token_counts.count_tokens(odd, word_bpe.tokenizer_file()).select("doc_id", "n_tokens").collect()
    assert bag(got) == bag((i, size(t)) for i, t in ODD)
    assert token_counts.count_tokens(empty, word_bpe.tokenizer_file()).count() == 0


def test_forgotten_runs_free_memory_and_are_encoded_anew():
    bpe = word_bpe.load(word_bpe.tokenizer_file())
    before = bpe.encode("wide rivers"), bpe.prefix_deltas("wide rivers")
    assert bpe.ids and bpe.deltas
    word_bpe.forget_runs()
    assert not bpe.ids and not bpe.deltas and bpe.ids.held == bpe.deltas.held == 0
    assert (bpe.encode("wide rivers"), bpe.prefix_deltas("wide rivers")) == before


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("a"), 10_000).alias("text"))
    with small_batches(spark):
        found = rows.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in found) == 3000 and max(r.bytes for r in found) < 5 << 20


def test_token_files_round_trip(spark, odd, empty, tmp_path):
    bpe = word_bpe.load(word_bpe.tokenizer_file())
    token_files.write_token_files(odd, f"{tmp_path}/odd", word_bpe.tokenizer_file())
    rows = sorted(token_files.read_checksums(spark, f"{tmp_path}/odd").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    crc = lambda t: zlib.crc32(np.array([*bpe.tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
    assert bag((r.doc_id, r.ids_crc32) for r in rows) == bag((i, crc(t)) for i, t in ODD)
    assert bag(token_files.read_positions(spark, f"{tmp_path}/odd").select("doc_id", "start").collect()) == bag((r.doc_id, r.start) for r in rows)
    token_files.write_token_files(empty, f"{tmp_path}/empty", word_bpe.tokenizer_file())
    assert token_files.read_checksums(spark, f"{tmp_path}/empty").count() == 0


def test_quality_counts_against_plain_python(spark, odd, empty):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = quality_rules.apply_quality_rules(spark, odd)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert bag(got.select(columns).collect()) == bag((i, *counts(t)) for i, t in ODD)
    assert quality_rules.apply_quality_rules(spark, empty).count() == 0


def test_a_bad_host_takes_its_documents_along(spark):
    rows = [(i, prose(i, 60) if i % 10 == 0 or i >= 200 else "short", "bad" if i < 200 else f"good{i % 3}") for i in range(500)]
    judged = quality_rules.apply_quality_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(r.host, r.kept) for r in judged.where("not base_failed").select("host", "kept").distinct().collect()} == {
        ("bad", False), ("good0", True), ("good1", True), ("good2", True),
    }


def test_a_few_bad_hosts_among_many_small_ones(spark):
    small = spark.range(20_000).selectExpr("concat('small', id) host", "explode(sequence(1, 1 + id % 4)) i").selectExpr("host", "xxhash64(host, i) % 20 = 0 broken")
    bad = spark.range(20 * 500).selectExpr("concat('bad', id % 20) host", "true broken")
    measured = small.union(bad).selectExpr("host", "false too_short", "false repetitive", "broken symbol_heavy", "false repeated_lines")
    verdicts = quality_rules.host_verdicts(measured)
    assert verdicts.where("host like 'bad%' and host_kept").count() == 0
    assert verdicts.where("host like 'small%' and host_kept").count() > 18_000


def test_secret_spans(spark, odd, empty):
    # Made-up credentials.
    text = "é password: hunter22 AKIA" + "Q7" * 9 + " " + "0123456789abcdef" * 2 + " token=abc api_key = 'k3y-value'"
    random_key = "q7Zt3LmX9vB2nRc8WfKd5HsJ6yTg4PeA"
    rows = [(1, text), (2, f"see {random_key} and thequickbrownfoxjumpsoverthelazydog there"), (3, None), (4, "")]
    got = {r.doc_id: r for r in secret_scan.find_secrets(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in got[1].base] == [
        ("assign", "password: hunter22"), ("access", "AKIA" + "Q7" * 9), ("hex", "0123456789abcdef" * 2), ("assign", "api_key = 'k3y-value"),
    ]
    assert [rows[1][1][s.start : s.end] for s in got[2].extra] == [random_key]
    assert not got[3].base and not got[4].base
    assert secret_scan.find_secrets(spark, odd).count() == len(ODD)
    assert secret_scan.find_secrets(spark, empty).count() == 0


def test_keys_after_an_equals_sign_are_found(spark):
    # Made-up credentials.
    key = "q7Zt3LmX9vB2nRc8WfKd5HsJ6yTg4PeA"
    rows = [(1, f"AWS_SECRET_ACCESS_KEY={key}"), (2, f"https://example.org/file?sig={key}&page=2"), (3, f"auth={key}")]
    got = secret_scan.find_secrets(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [rows[r.doc_id - 1][1][s.start : s.end] for s in r.extra] for r in got} == {1: [key], 2: [key], 3: [key]}


def test_mix_meets_its_targets(spark, odd, empty):
    rows = [(i, prose(i, 5 + i % 40), None if i % 7 == 0 else "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(spark, docs).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(600))
    assert bag(mixed) == bag(source_mixing.mix_sources(spark, docs.repartition(5)).collect())
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(r.copies <= 3 for r in own)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert sum(r.rows for r in source_mixing.mix_sources(spark, odd).collect()) == len(ODD)
    assert source_mixing.mix_sources(spark, empty).count() == 0
    assert source_mixing.take_mix(spark, odd).columns == odd.columns


def test_position_triples_cover_every_four_positions():
    triples = simhash_dedup.position_triples()
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_near_duplicate_groups_against_all_pairs(spark, odd, empty):
    base = prose(5, 300).split()
    variants = [(100 + i, " ".join([*base[: 10 * i], "changed", *base[10 * i :]])) for i in range(25)]
    rows = [*ODD, *variants]
    got = simhash_dedup.group_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [simhash.fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            group = [group[a] if g == group[b] else g for g in group]
    first = lambda g: min((i for (i, _), x in zip(rows, group) if x == g and i is not None), default=None)
    assert bag((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == bag((i, p, first(g)) for (i, _), p, g in zip(rows, prints, group))
    assert simhash_dedup.drop_near_duplicates(spark, odd).count() == len(set(group[: len(ODD)]))
    assert simhash_dedup.group_near_duplicates(spark, empty).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = components.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert bag(got) == bag([(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 130)])


def made_up_line(rng, n):
    return ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n)]


def test_only_own_steps_can_be_removed(spark):
    one, other = Steps(spark, "one"), Steps(spark, "other")
    one.write("rows", spark.range(3))
    with pytest.raises(KeyError):
        other.remove("rows")
    with pytest.raises(KeyError):
        other.remove(f"../{one.folder.rsplit('/', 1)[-1]}/rows")
    assert spark.read.parquet(f"{one.folder}/rows").count() == 3


def test_leaked_items_are_found_whole_and_paraphrased(spark, odd, empty):
    items = [(i, " ".join(f"{w}{i}{k}" for k, w in enumerate(WORDS)) + ".") for i in range(6)] + [(9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[2][1].split()
    changed[3], changed[8] = "other", "words"
    rows = [(i, prose(i, 200)) for i in range(40)]
    rows += [(50, prose(50, 90) + " " + items[1][1] + " " + prose(51, 90)), (51, " ".join(changed)), (52, " ".join(items[3][1].split()[:5])), (53, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert bag(decontamination.find_leaks(spark, docs, benchmark).select("doc_id", "item_id").collect()) == bag([(50, "1"), (51, "2")])
    assert sorted(r.doc_id for r in decontamination.drop_leaks(spark, docs, benchmark).collect()) == [*range(40), 52, 53]
    assert decontamination.drop_leaks(spark, odd, benchmark).count() == len(ODD)
    assert decontamination.find_leaks(spark, empty, benchmark).count() == 0
    assert decontamination.find_leaks(spark, docs, benchmark.limit(0)).count() == 0


def test_copies_without_their_last_sentence_are_leaks(spark):
    items = [(i, " ".join(f"{w}{i}" for w in WORDS) + f". The end{i} is near.", answer) for i, answer in enumerate([None, "+", "seven1 words2 not3 there4"])]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    docs = spark.createDataFrame([(i, text.split(".")[0]) for i, text, _ in items] + [(9, prose(9, 200))], "doc_id long, text string")
    assert bag(decontamination.find_leaks(spark, docs, benchmark).select("doc_id", "item_id").collect()) == bag([(0, "0"), (1, "1")])


def test_unlabelled_documents_pass_the_language_stage(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "日本語", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_language_on_held_out_documents(spark, sf01, odd, empty):
    rows = language_id.language_id_job(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    untaught = language_id.learn_languages(empty)
    assert {r.lang_pred for r in language_id.identify_languages(odd, untaught).collect()} == {"und"}
    assert language_id.identify_languages(empty, untaught).count() == 0


def test_toxicity_on_held_out_documents(spark, odd, empty):
    # Made-up insults stand for toxic words.
    insult = lambda i: prose(i, 30) + " you blorgh " + prose(i + 1, 20) + " snarfle you"
    rows = [(i, insult(i) if i % 4 == 0 else prose(i, 50)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic long")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in model.score(docs.where("doc_id >= 300")).collect()}
    assert all((s >= 0.5) == (i % 4 == 0) for i, s in scores.items())
    assert all(0 <= r.score <= 1 for r in model.score(odd).collect())
    assert toxicity.learn_toxicity(docs, labels.limit(0)).score(empty).count() == 0
