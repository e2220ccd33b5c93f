"""Seeding small label dimensions from the fixed vocabularies."""

from __future__ import annotations

from pyspark.sql import functions as F

from ecoledger import schemas
from ecoledger.tables import TableStore


def seed_dimension(store: TableStore, name: str, label_column: str, labels: list[str], base: int = 0, match_on: str = "id") -> int:
    """Make ``name`` hold (id, label) for an ordered label list; returns rows added.

    ids are list positions plus ``base`` (0 for the region store, 1 for the
    migrated store). Rows already present keep their label: new rows are
    those whose ``match_on`` column (``id`` or the label) is not stored yet.
    """
    spark = store.spark
    store.create(name, schemas.label_dimension(label_column))
    wanted = spark.createDataFrame(
        [(i + base, label) for i, label in enumerate(labels)], f"id bigint, {label_column} string"
    )
    key = "id" if match_on == "id" else label_column
    existing = store.read(name, schemas.label_dimension(label_column)).select(key)
    new = wanted.join(existing, wanted[key].eqNullSafe(existing[key]), "left_anti")
    rows = new.collect()
    if rows:
        store.append(name, spark.createDataFrame(rows, f"id bigint, {label_column} string"))
    return len(rows)
