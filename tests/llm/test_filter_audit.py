import re
from collections import Counter
from itertools import permutations

import pytest

from ecoledger.llm import filter_audit
from ecoledger.llm.filter_audit import audit_orders, count_failures, filter_audit_job

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def audited(docs, labels):
    """The audit by applying the filters to the documents in every order."""
    smallest = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    judged = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and smallest[text] < doc_id,
        }
        judged.append((lang or "", doc_id, frozenset(f for f in failed if failed[f])))
    by_set = Counter()
    for lang, doc_id, failed in judged:
        quality, toxic = labels.get(doc_id, (0, 0))
        by_set[lang, failed, quality == 1, toxic == 1] += 1
    found, shapley = {}, Counter()
    for lang in {lang for lang, *_ in judged}:
        rows = [(failed, good, toxic, n) for (part, failed, good, toxic), n in by_set.items() if part == lang]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removed = sum(r[3] for r in gone)
                shapley[lang, name] += removed
                found[lang, "".join(order), step + 1] = [
                    sum(r[3] for r in left), removed, sum(r[3] for r in rows if name in r[0]) - removed,
                    sum(r[3] for r in rows if r[0] == {name}), sum(r[3] for r in gone if r[1]), sum(r[3] for r in gone if r[2]),
                ]
    return {key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in found.items()}


def as_found(audit):
    return {
        (r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
        for r in audit.collect()
    }


def test_landed_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert as_found(filter_audit_job(spark, sf001)) == audited(docs, labels)


@pytest.mark.parametrize("slots", [64, 1 << 30])
def test_odd_rows(spark, monkeypatch, slots):
    """Also with a counting filter so small that it clears nothing."""
    monkeypatch.setattr(filter_audit, "MAX_SLOTS", slots)
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(i, long + str(i % 7), "en") for i in range(200)]
    rows += [(300, None, None), (301, "", "de"), (302, "\x0b\t", "de"), (None, "", "de"), (303, "A# a a a", ""), (303, "A# a a a", "")]
    rows += [(304, "é" * 1_000_000, "fr"), (305, "é" * 1_000_000, "fr"), (306, long.upper(), "fr")]
    labels = {3: (1, 0), 9: (0, 1), 10: (1, 1), 300: (None, 1), 301: (1, None)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "0 as failures", "'x' as part", "1 as n")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    assert as_found(audit_orders(count_failures(docs, marks))) == audited(rows, labels)
    assert audit_orders(count_failures(docs.limit(0), marks)).count() == 0
