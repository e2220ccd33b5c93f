"""Scraped anomaly series into the climate stores.

Location store: every regional row is fanned out to the region's member
cities and unseen (region, year, city) keys are appended, the smallest seq
winning. Region store: rows are loaded by source position in batches,
with the region encoded case-insensitively. Rows whose year or anomaly does
not cast are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecoledger import schemas, vocab
from ecoledger.functions.casting import text_to_double, text_to_int
from ecoledger.functions.encode import region_id_ignoring_case
from ecoledger.operators.conform import fan_out_regions
from ecoledger.operators.dedupe import first_wins
from ecoledger.operators.dimensions import seed_dimension
from ecoledger.operators.ids import assign_dense_ids, running_total, stored_max
from ecoledger.plans.load_reports import report_load
from ecoledger.session import new_run_dir
from ecoledger.tables import TableStore, materialise, open_store, read_table

CLIMATE_LOAD_COLUMNS = ["region", "year", "temp_anomaly", "location_id", "seq"]


def cast_anomaly(series: DataFrame) -> DataFrame:
    """seq, region, year and anomaly as numbers, and whether either failed to cast."""
    year = text_to_int(F.col("year"))
    anomaly = text_to_double(F.col("anomaly"))
    return series.select("seq", "region", year.alias("year"), anomaly.alias("anomaly")).withColumn(
        "rejected", F.col("year").isNull() | F.col("anomaly").isNull()
    )


def rejects(cast: DataFrame, raw: DataFrame) -> DataFrame:
    """Quarantined rows with the reason they were refused."""
    reason = F.concat_ws(
        "; ",
        F.when(F.col("year").isNull(), F.lit("year is not an integer")),
        F.when(F.col("anomaly").isNull(), F.lit("anomaly is not a number")),
    )
    return cast.where("rejected").select("seq", reason.alias("reason")).join(
        raw.select("seq", F.col("year").alias("year_text"), F.col("anomaly").alias("anomaly_text")), "seq"
    )


def lookup_region_id(series: DataFrame) -> DataFrame:
    return series.select("seq", "region", region_id_ignoring_case(F.col("region")).alias("region_id"))


def new_climate_rows(series: DataFrame, region_members: DataFrame, climate: DataFrame) -> DataFrame:
    """Unseen (region, year, location_id) rows from accepted anomaly rows.

    Region names must match the membership list exactly; the smallest seq
    wins per key whatever later scrapes say.
    """
    accepted = cast_anomaly(series).where(~F.col("rejected"))
    fanned = fan_out_regions(accepted.select("seq", "region", "year", F.col("anomaly").alias("temp_anomaly")), region_members)
    winners = first_wins(fanned, ["region", "year", "location_id"], ["seq"], ["temp_anomaly"])
    stored = climate.select("region", "year", "location_id")
    return winners.join(stored, ["region", "year", "location_id"], "left_anti").select(*CLIMATE_LOAD_COLUMNS)


def cap_whole_records(rows: DataFrame, max_rows: int = vocab.LOAD_BATCH_ROWS) -> DataFrame:
    """Keep a source row's new rows while the count before it is below the cap.

    The cap is tested only between source rows, so a batch may overshoot.
    """
    per_source = rows.groupBy("seq").agg(F.count(F.lit(1)).alias("_n"))
    before = running_total(per_source, ["seq"], "_n", "_before")
    kept = before.where(F.col("_before") < max_rows).select("seq")
    return rows.join(kept, "seq", "left_semi")


def load_climate(
    spark: SparkSession,
    store: TableStore,
    series: DataFrame,
    region_members: DataFrame,
    max_rows: int | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Append unseen climate rows; returns (stored rows, quarantined rows, rows read).

    Rows whose year or anomaly does not cast are appended, with the reason, to
    the store's ``climate_rejects`` table.
    """
    run_dir = new_run_dir(spark, "climate-load")
    climate = store.read("climate", schemas.CLIMATE)
    rows = new_climate_rows(series, region_members, climate)
    if max_rows is not None:
        rows = cap_whole_records(rows, max_rows)
    start = stored_max(climate, "id")
    batch = materialise(spark, assign_dense_ids(rows, ["seq", "location_id"], start, "id"), f"{run_dir}/batch")
    refused = materialise(spark, rejects(cast_anomaly(series), series), f"{run_dir}/rejects")
    new_refused = materialise(spark, store.unseen("climate_rejects", refused, "seq"), f"{run_dir}/new_rejects")
    store.append_all({"climate": batch.select(*[f.name for f in schemas.CLIMATE.fields]), "climate_rejects": new_refused})
    rows_read = series.count()
    report_load(store, rows_read, {"climate": batch.count()}, {"climate": start})
    return batch, refused, rows_read


# Region store: batches by source position.

def next_offset_batch(series: DataFrame, mark: int, n: int = vocab.LOAD_BATCH_ROWS) -> DataFrame:
    """Source rows with mark <= seq < mark + n; the filter reaches the parquet scan."""
    return series.where((F.col("seq") >= mark) & (F.col("seq") < mark + n))


def encode_anomaly_batch(batch: DataFrame) -> DataFrame:
    """Accepted rows of a batch in region-store form: id = seq + 1."""
    cast = cast_anomaly(batch).where(~F.col("rejected"))
    return cast.select(
        (F.col("seq") + 1).cast("long").alias("id"),
        region_id_ignoring_case(F.col("region")).alias("region_id"),
        "year",
        "anomaly",
    )


def seed_regions(store: TableStore) -> None:
    """The 0-based region dimension of the region store; stored ids keep their label."""
    seed_dimension(store, "noaa_regions", "region", vocab.REGIONS, base=0)


def anomaly_mark(store: TableStore) -> int:
    """Positions consumed so far: stored ids and quarantined ids alike."""
    stored = stored_max(store.read("noaa_yearly_data", schemas.NOAA_YEARLY), "id")
    refused = stored_max(store.read("noaa_yearly_rejects", REJECT_SCHEMA), "id")
    return max(stored, refused)


REJECT_SCHEMA = "id bigint, reason string"


def ensure_region_anomaly_tables(store: TableStore) -> None:
    seed_regions(store)
    store.create("noaa_yearly_data", schemas.NOAA_YEARLY)
    store.create(
        "noaa_yearly_rejects",
        T.StructType([T.StructField("id", T.LongType()), T.StructField("reason", T.StringType())]),
    )


def load_anomalies_by_offset(
    spark: SparkSession, store: TableStore, series: DataFrame, n: int = vocab.LOAD_BATCH_ROWS
) -> tuple[DataFrame, int, int]:
    """Append the next ``n`` source positions; returns (stored rows, read, stored)."""
    ensure_region_anomaly_tables(store)
    mark = anomaly_mark(store)
    batch = next_offset_batch(series, mark, n)
    run_dir = new_run_dir(spark, "anomaly-offset")
    encoded = materialise(spark, encode_anomaly_batch(batch), f"{run_dir}/batch")
    refused = cast_anomaly(batch).where("rejected").select(
        (F.col("seq") + 1).cast("long").alias("id"), F.lit("year or anomaly does not cast").alias("reason")
    )
    refused = materialise(spark, refused, f"{run_dir}/rejects")
    n_stored, n_refused = encoded.count(), refused.count()
    if n_stored:
        store.append("noaa_yearly_data", encoded)
    if n_refused:
        store.append("noaa_yearly_rejects", refused)
    return encoded, n_stored + n_refused, n_stored


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "anomaly_series"), read_table(spark, data_dir, "region_members")


def cast_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_anomaly(read_table(spark, data_dir, "anomaly_series"))


def lookup_region_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_region_id(read_table(spark, data_dir, "anomaly_series"))


def fan_out_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    series, members = _inputs(spark, data_dir)
    return fan_out_regions(series, members).select("seq", "region", "location_id", "year", "anomaly")


def next_offset_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_offset_batch(read_table(spark, data_dir, "anomaly_series"), 0)


def load_climate_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    batch, _, _ = load_climate(spark, open_store(spark, data_dir, store_dir), *_inputs(spark, data_dir))
    return batch.select(*CLIMATE_LOAD_COLUMNS)


def cap_whole_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _, _ = load_climate(spark, open_store(spark, data_dir), *_inputs(spark, data_dir), max_rows=vocab.LOAD_BATCH_ROWS)
    return batch.select(*CLIMATE_LOAD_COLUMNS)


def load_anomalies_by_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "region-store"))
    encoded, _, _ = load_anomalies_by_offset(spark, store, read_table(spark, data_dir, "anomaly_series"))
    return encoded


CAST_ANOMALY_SQL = """
SELECT seq, region,
       CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
       CASE WHEN regexp_matches(trim(anomaly), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(anomaly) AS DOUBLE) END AS anomaly,
       (CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(year) AS INTEGER) END) IS NULL
       OR (CASE WHEN regexp_matches(trim(anomaly), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(anomaly) AS DOUBLE) END) IS NULL AS rejected
FROM anomaly_series
"""

FAN_OUT_REGIONS_SQL = """
SELECT a.seq, a.region, m.location_id, a.year, a.anomaly
FROM anomaly_series a JOIN (SELECT DISTINCT region, location_id FROM region_members) m ON a.region = m.region
"""

LOOKUP_REGION_ID_SQL = """
SELECT seq, region, CAST(list_position(['globe','africa','europe','gulfofamerica'], lower(region)) - 1 AS BIGINT) AS region_id
FROM anomaly_series
"""

NEXT_OFFSET_BATCH_SQL = "SELECT seq, region, year, anomaly FROM anomaly_series WHERE seq >= 0 AND seq < 25"

LOAD_CLIMATE_SQL = """
WITH c AS (""" + CAST_ANOMALY_SQL + """),
f AS (SELECT c.seq, c.region, c.year, c.anomaly, m.location_id
      FROM c JOIN (SELECT DISTINCT region, location_id FROM region_members) m ON c.region = m.region WHERE NOT c.rejected),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, year, location_id ORDER BY seq) AS rn FROM f) WHERE rn = 1)
SELECT region, year, anomaly AS temp_anomaly, location_id, seq FROM w
WHERE NOT EXISTS (SELECT 1 FROM climate k WHERE k.region = w.region AND k.year = w.year AND k.location_id = w.location_id)
"""

CAP_WHOLE_RECORDS_SQL = """
WITH l AS (""" + LOAD_CLIMATE_SQL + """),
per AS (SELECT seq, count(*) AS n FROM l GROUP BY seq),
run AS (SELECT seq, coalesce(sum(n) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM per)
SELECT l.* FROM l JOIN run ON l.seq = run.seq WHERE run.before < 25
"""

LOAD_ANOMALIES_BY_OFFSET_SQL = """
WITH c AS (""" + CAST_ANOMALY_SQL + """)
SELECT seq + 1 AS id, CAST(list_position(['globe','africa','europe','gulfofamerica'], lower(region)) - 1 AS BIGINT) AS region_id,
       year, anomaly
FROM c WHERE seq >= 0 AND seq < 25 AND NOT rejected
"""


def climate_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly rows the climate load refuses, with the reason and the raw text."""
    series = read_table(spark, data_dir, "anomaly_series")
    return rejects(cast_anomaly(series), series)


def anomaly_revisions(series: DataFrame) -> DataFrame:
    """How scraped anomalies changed across scrape runs, per (region, year).

    Uses accepted rows only (year and anomaly cast). One row per key: the
    first and the latest scraped value (by seq), how many times it was
    scraped and how many distinct values were seen. All aggregates combine
    map-side, so a heavily re-scraped key costs no more than its share.
    """
    accepted = cast_anomaly(series).where(~F.col("rejected"))
    return accepted.groupBy("region", "year").agg(
        F.min_by("anomaly", "seq").alias("first_anomaly"),
        F.max_by("anomaly", "seq").alias("latest_anomaly"),
        F.count(F.lit(1)).alias("times_scraped"),
        F.countDistinct("anomaly").alias("distinct_values"),
    )


def anomaly_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_revisions(read_table(spark, data_dir, "anomaly_series"))


ANOMALY_REVISIONS_SQL = """
WITH c AS (""" + CAST_ANOMALY_SQL + """)
SELECT region, year, arg_min(anomaly, seq) AS first_anomaly, arg_max(anomaly, seq) AS latest_anomaly,
       count(*) AS times_scraped, count(DISTINCT anomaly) AS distinct_values
FROM c WHERE NOT rejected GROUP BY region, year
"""

CLIMATE_REJECTS_SQL = """
WITH c AS (""" + CAST_ANOMALY_SQL + """)
SELECT c.seq, concat_ws('; ', CASE WHEN c.year IS NULL THEN 'year is not an integer' END,
                              CASE WHEN c.anomaly IS NULL THEN 'anomaly is not a number' END) AS reason,
       a.year AS year_text, a.anomaly AS anomaly_text
FROM c JOIN anomaly_series a ON c.seq = a.seq WHERE c.rejected
"""
