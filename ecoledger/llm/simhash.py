"""SimHash fingerprints of whole documents over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from ecoledger.llm.batches import slices
from ecoledger.workers import ship_package

SHINGLE_WORDS = 4
SEED = 42

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every shingle, repeats included; a shorter text is one shingle, an empty one has none."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each 1 when it is set in over half of the shingles' hashes; 0 without any word."""
    hashes = shingle_hashes(text, shingle_words)
    if not len(hashes):
        return 0
    # Byte lanes hold one counter each; 255 hashes fit before a lane could overflow.
    chunks = np.arange(0, len(hashes), 255)
    bits = 0
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, chunks)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            bits |= 1 << (8 * int(byte) + shift)
    return bits


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; null texts count as empty."""
    ship_package(docs.sparkSession)

    def compute(batches):
        for batch in slices(batches):
            prints = [fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()]
            bits = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "fingerprint"])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {id_type}, fingerprint long")
