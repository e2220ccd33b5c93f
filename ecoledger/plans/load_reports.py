"""What each load read and stored, kept in the store itself."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoledger.tables import TableStore

log = logging.getLogger("ecoledger.loads")

LOAD_REPORTS = "load_reports"
COLUMNS = "target string, rows_read bigint, rows_stored bigint, first_id bigint, last_id bigint"


def report_load(store: TableStore, rows_read: int, stored: dict[str, int], marks: dict[str, int]) -> DataFrame:
    """Add one row per loaded table to the store's ``load_reports`` and return them.

    ``marks`` holds each table's largest id before the load; a load that stored
    nothing has no id range.
    """
    rows = []
    for target, n in stored.items():
        first, last = (marks[target] + 1, marks[target] + n) if n else (None, None)
        rows.append((target, rows_read, n, first, last))
        log.info("%s: read %d rows, stored %d (ids %s to %s)", target, rows_read, n, first, last)
    report = store.spark.createDataFrame(rows, COLUMNS).coalesce(1)
    store.append(LOAD_REPORTS, report.withColumn("reported_at", F.current_timestamp()))
    return report
