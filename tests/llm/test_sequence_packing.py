import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ecoledger.llm import word_bpe
from ecoledger.llm.sequence_packing import join_sequences, pack_documents, packed_documents_job, plan_places


def best_fit(lengths, capacity):
    """Sequences needed when each piece, longest first, goes where the least room is left."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


@given(st.lists(st.integers(1, 40), max_size=120))
def test_the_plan_needs_as_many_sequences_as_best_fit_over_pieces(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    taken, ranks = defaultdict(list), defaultdict(list)
    for p in plan_places(counts, 40):
        for rank in range(p.first_rank, p.last_rank + 1):
            nth = rank - p.first_rank
            taken[p.sequence + nth // p.each].append((p.offset + nth % p.each * p.length, p.length))
            ranks[p.length].append(rank)
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    assert len(taken) == best_fit(lengths, 40)
    for places in taken.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 40


def test_plans_stay_small():
    rng = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(range(1, 2049), rng.integers(1, 10**12, 2048))}
    assert len(plan_places(counts)) < 70_000


def test_sequences_hold_every_document_once(spark):
    texts = [None, "", "One two three.", "One two three.", "word " * 50, "Ein längerer Satz, 12 Wörter.", "x " * 7]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts * 3)], "doc_id long, text string").selectExpr(
        "*", "1 as length", "'a' as ids", "2 as part"
    )
    placed = pack_documents(docs.repartition(3), word_bpe.tokenizer_file(), capacity=16, end_id=7).cache()
    rows = placed.collect()
    library = Tokenizer.from_file(word_bpe.tokenizer_file())
    expected = sorted([*library.encode(t or "", add_special_tokens=False).ids, 7] for t in texts * 3)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in join_sequences(placed).collect()}
    assert all(len(s) <= 16 for s in sequences.values())
    assert sum(map(len, sequences.values())) == sum(map(len, expected))
    for r in rows:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == 16 * r.piece
    whole = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows if r.length < 16 and not r.piece)
    assert whole == [e for e in expected if len(e) < 16]
    assert pack_documents(docs.limit(0), word_bpe.tokenizer_file()).count() == 0


def test_landed_documents_fill_sequences_without_gaps(spark, sf001):
    rows = packed_documents_job(spark, sf001).collect()
    library = Tokenizer.from_file(word_bpe.tokenizer_file())
    pieces = {}
    for doc in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        for n in range(0, len(ids), 2048):
            part = ids[n : n + 2048]
            pieces[doc.doc_id, n // 2048] = (n, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == pieces
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1.02 * sum(ends.values()) / 2048 + 1
