"""Record batches in sizes that fit the memory of a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS = 500
BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in order, at most ``ROWS`` and, beyond one row, ``BYTES`` of text at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0) if text in batch.schema.names else pa.nulls(len(batch), pa.int64()).fill_null(0)
        ends = np.cumsum(np.asarray(sizes, np.int64))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            fitting = int(np.searchsorted(ends, before + BYTES, "right")) - at
            taken = min(max(1, fitting), ROWS)
            yield batch.slice(at, taken)
            at += taken
