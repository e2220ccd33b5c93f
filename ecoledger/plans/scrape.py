"""Landed pages to scraped series and species records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoledger import vocab
from ecoledger.operators.ids import assign_dense_ids
from ecoledger.session import new_run_dir
from ecoledger.sinks.json_snapshots import read_snapshot_records, write_snapshot
from ecoledger.sources import html_pages
from ecoledger.tables import materialise, read_table


def union_region_series(rows: DataFrame) -> DataFrame:
    """Concatenate every region's extracted rows into one numbered series.

    Regions come in vocabulary order, then any other region by name; within a
    region, page then row order. Repeats are kept. Regions are ranked on the
    small table of distinct names, and rows are numbered in buckets of pages
    within each rank rather than in one task.
    """
    known = F.array_position(F.array(*[F.lit(r) for r in vocab.REGIONS]), F.col("region"))
    regions = rows.select("region").distinct().select(
        "region",
        F.row_number().over(
            Window.orderBy(F.when(known > 0, known).otherwise(F.lit(len(vocab.REGIONS) + 1)), "region")
        ).alias("_region_rank"),
    )
    keyed = rows.join(regions, "region")
    numbered = assign_dense_ids(
        keyed, ["page_id", "row_position"], start=-1, id_column="seq", sections=("_region_rank",)
    )
    return numbered.select("seq", "region", "year", "anomaly")


def extract_anomaly_html_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract anomaly rows; refused rows go to a quarantine folder with their reason."""

    run_dir = new_run_dir(spark, "anomaly-pages")
    rows = materialise(spark, html_pages.anomaly_page_rows(read_table(spark, data_dir, "landed_pages")), f"{run_dir}/rows")
    rows.where(F.col("reason").isNotNull()).select("page_id", "row_position", "reason").write.parquet(f"{run_dir}/quarantine")
    return rows.where(F.col("reason").isNull()).select("page_id", "row_position", "region", "year", "anomaly")


def extract_species_html_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract species records; refused cards go to a quarantine folder with their reason."""

    run_dir = new_run_dir(spark, "species-pages")
    cards = materialise(spark, html_pages.species_page_cards(read_table(spark, data_dir, "landed_pages")), f"{run_dir}/cards")
    records, rejected = html_pages.species_records(cards)
    rejected.write.parquet(f"{run_dir}/quarantine")
    return records


def union_region_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Numbering reads the rows several times; the pages are parsed once.
    return union_region_series(extract_anomaly_html_job(spark, data_dir))


SNAPSHOTS = {
    "forecasts": ("forecast_payloads", "payload_id"),
    "anomalies": ("anomaly_series", "seq"),
    "species": ("species_assessments", "seq"),
}


def write_snapshots(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the three JSON snapshots under ``root`` and return their records as read back."""


    parts = []
    for snapshot, (table, key) in SNAPSHOTS.items():
        path = f"{root}/{snapshot}"
        write_snapshot(read_table(spark, data_dir, table), path)
        parts.append(read_snapshot_records(spark, snapshot, path, key))
    return reduce(DataFrame.unionByName, parts)


def sink_json_job(spark: SparkSession, data_dir: str) -> DataFrame:

    return write_snapshots(spark, data_dir, new_run_dir(spark, "json-snapshots"))
