"""Species assessments into the location store and the region store.

Location store: each assessment's first scope is resolved to cities (region
alias, else the first city whose name contains it) and unseen
(common_name, city) rows are appended; the scientific name is not kept, so
species sharing a common name merge. Region store: entries are encoded with
the fixed vocabularies and appended in batches by entry position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import schemas, vocab
from ecoledger.functions.encode import region_id_ignoring_case
from ecoledger.operators.conform import resolve_assessment_locations
from ecoledger.operators.dedupe import first_wins
from ecoledger.operators.dimensions import seed_dimension
from ecoledger.operators.ids import assign_dense_ids, stored_max
from ecoledger.plans import assessments as asm
from ecoledger.plans.climate_load import anomaly_mark, cast_anomaly, ensure_region_anomaly_tables, load_anomalies_by_offset
from ecoledger.plans.load_reports import report_load
from ecoledger.session import new_run_dir
from ecoledger.tables import TableStore, materialise, open_store, read_table

SPECIES_LOAD_COLUMNS = ["seq", "location_id", "common_name", "population_status", "red_list_category"]


def species_location_rows(
    spark: SparkSession,
    assessments: DataFrame,
    locations: DataFrame,
    region_members: DataFrame,
    species: DataFrame,
    resolved: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(new rows, skipped assessments) for a species-location load.

    Per non-NULL (common_name, location_id) the smallest seq wins; rows with a
    NULL name never match a stored row and all stay. ``resolved`` may pass in
    an already computed scope resolution.
    """
    if resolved is None:
        resolved = resolve_assessment_locations(spark, assessments, locations, region_members)
    skipped = resolved.where(F.col("location_id").isNull()).select("seq", "scope")
    values = assessments.select(
        "seq", "common_name", F.col("population_trend").alias("population_status"), "red_list_category"
    )
    rows = resolved.where(F.col("location_id").isNotNull()).select("seq", "location_id").join(values, "seq")
    named = first_wins(
        rows.where(F.col("common_name").isNotNull()),
        ["common_name", "location_id"],
        ["seq"],
        ["population_status", "red_list_category"],
    )
    unnamed = rows.where(F.col("common_name").isNull())
    stored = species.select("common_name", "location_id")
    new = named.join(stored, ["common_name", "location_id"], "left_anti")
    return new.select(*SPECIES_LOAD_COLUMNS).unionByName(unnamed.select(*SPECIES_LOAD_COLUMNS)), skipped


def cap_new_rows(rows: DataFrame, n: int = vocab.LOAD_BATCH_ROWS) -> DataFrame:
    """The ``n`` rows with the smallest (seq, location_id); may cut an assessment."""
    return rows.orderBy("seq", "location_id").limit(n)


def load_species_locations(
    spark: SparkSession,
    store: TableStore,
    assessments: DataFrame,
    locations: DataFrame,
    region_members: DataFrame,
    max_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append unseen species rows; returns (stored rows, skipped assessments).

    Assessments whose scope resolves to no city are appended, with their
    scope, to the store's ``skipped_assessments`` table.
    """
    run_dir = new_run_dir(spark, "species-load")
    species = store.read("species", schemas.SPECIES)
    resolved = materialise(
        spark, resolve_assessment_locations(spark, assessments, locations, region_members), f"{run_dir}/resolved"
    )
    rows, skipped = species_location_rows(spark, assessments, locations, region_members, species, resolved)
    if max_rows is not None:
        rows = cap_new_rows(rows, max_rows)
    start = stored_max(species, "id")
    batch = materialise(spark, assign_dense_ids(rows, ["seq", "location_id"], start, "id"), f"{run_dir}/batch")
    new_skipped = materialise(spark, store.unseen("skipped_assessments", skipped, "seq"), f"{run_dir}/new_skipped")
    store.append_all(
        {"species": batch.select(*[f.name for f in schemas.SPECIES.fields]), "skipped_assessments": new_skipped}
    )
    report_load(store, assessments.count(), {"species": batch.count()}, {"species": start})
    return batch, skipped


# Region store, by entry position.

def seed_species_dimensions(store: TableStore) -> None:
    """Region, trend and category dimensions (0-based), when absent."""
    ensure_region_anomaly_tables(store)
    seed_dimension(store, "population_status", "population_status", vocab.POPULATION_TRENDS, base=0)
    seed_dimension(store, "red_list_cat", "red_list_category", vocab.RED_LIST_CATEGORIES, base=0)
    store.create("species", schemas.REGION_SPECIES)


def species_batch(entries: DataFrame, mark: int, n: int = vocab.LOAD_BATCH_ROWS) -> DataFrame:
    """Entries with mark <= p < mark + n, in region-store form (id = p + 1)."""
    return entries.where((F.col("id") > mark) & (F.col("id") <= mark + n)).select(
        "id", "species", "common_name", "population_status_key", "geo_key", "red_list_key"
    )


def load_species_by_offset(
    spark: SparkSession, store: TableStore, entries: DataFrame, n: int = vocab.LOAD_BATCH_ROWS
) -> tuple[DataFrame, int]:
    """Append the next ``n`` entries; returns (stored rows, count)."""
    seed_species_dimensions(store)
    mark = stored_max(store.read("species", schemas.REGION_SPECIES), "id")
    batch = materialise(spark, species_batch(entries, mark, n), f"{new_run_dir(spark, 'species-offset')}/batch")
    count = batch.count()
    if count:
        store.append("species", batch)
    return batch, count


def _report_runs(spark: SparkSession, source: str, read: DataFrame, final: tuple[int, int]) -> DataFrame:
    """One row per run of a drained source, from its rows with ``run`` and ``stored``, and one for the final load."""
    last = stored_max(read, "run")
    counts = read.groupBy("run").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("stored").alias("rows_stored"))
    runs = spark.range(1, last + 1).select(F.col("id").cast("int").alias("run")).join(counts, "run", "left").fillna(0)
    ended = spark.createDataFrame([(last + 1, *final)], "run int, rows_read bigint, rows_stored bigint")
    return runs.union(ended).select(F.lit(source).alias("source"), "run", "rows_read", "rows_stored")


def drain_offset_loads(spark: SparkSession, store: TableStore, series: DataFrame, assessments: DataFrame, n: int = vocab.LOAD_BATCH_ROWS) -> DataFrame:
    """Run both offset loads until each reads nothing; one row per (source, run).

    With a single writer, run k of a drain takes exactly the k-th slice of
    ``n`` positions after the starting mark, so the slices are encoded once
    and each run appends its own before the next starts. A final real load
    per source confirms that nothing is left.
    """
    run_dir = new_run_dir(spark, "offset-drain")
    ensure_region_anomaly_tables(store)
    seed_species_dimensions(store)

    mark = anomaly_mark(store)
    pending = cast_anomaly(series.where(F.col("seq") >= mark)).select(
        F.expr(f"int((seq - {mark}) div {n}) + 1").alias("run"), (F.col("seq") + 1).alias("id"), "region", "year", "anomaly", "rejected"
    )
    pending = materialise(spark, pending, f"{run_dir}/anomalies")
    accepted = pending.where(~F.col("rejected")).select("run", "id", region_id_ignoring_case(F.col("region")).alias("region_id"), "year", "anomaly")
    refused = pending.where("rejected").select("run", "id", F.lit("year or anomaly does not cast").alias("reason"))
    store.append_in_turns({"noaa_yearly_data": accepted, "noaa_yearly_rejects": refused}, "run")
    _, *final = load_anomalies_by_offset(spark, store, series, n)
    anomalies = _report_runs(spark, "anomalies", pending.select("run", (~F.col("rejected")).alias("stored")), final)

    mark = stored_max(store.read("species", schemas.REGION_SPECIES), "id")
    entries = entries_after(assessments, mark).select(F.expr(f"int((id - {mark + 1}) div {n}) + 1").alias("run"), *schemas.REGION_SPECIES.fieldNames())
    entries = materialise(spark, entries, f"{run_dir}/species")
    store.append_in_turns({"species": entries}, "run")
    _, left = load_species_by_offset(spark, store, asm.entries(assessments), n)
    return anomalies.union(_report_runs(spark, "species", entries.select("run", F.lit(True).alias("stored")), (left, left))).orderBy("source", "run")


def entries_after(assessments: DataFrame, mark: int) -> DataFrame:
    """Encoded entries with position past ``mark``."""
    return asm.entries(assessments).where(F.col("id") > mark)


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "species_assessments"),
        read_table(spark, data_dir, "locations"),
        read_table(spark, data_dir, "region_members"),
    )


def load_species_locations_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    batch, _ = load_species_locations(spark, open_store(spark, data_dir, store_dir), *_inputs(spark, data_dir))
    return batch.select(*SPECIES_LOAD_COLUMNS)


def cap_new_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = load_species_locations(
        spark, open_store(spark, data_dir), *_inputs(spark, data_dir), max_rows=vocab.LOAD_BATCH_ROWS
    )
    return batch.select(*SPECIES_LOAD_COLUMNS)


def load_species_by_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "region-store"))
    entries = asm.entries(read_table(spark, data_dir, "species_assessments"))
    batch, _ = load_species_by_offset(spark, store, entries)
    return batch


def drain_offset_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "region-store"))
    return drain_offset_loads(
        spark, store, read_table(spark, data_dir, "anomaly_series"), read_table(spark, data_dir, "species_assessments")
    )


_SPECIES_ROWS_SQL = """
WITH r AS (""" + asm.RESOLVE_ASSESSMENT_LOCATIONS_SQL + """),
rows AS (SELECT r.seq, r.location_id, a.common_name, a.population_trend AS population_status, a.red_list_category
         FROM r JOIN species_assessments a ON r.seq = a.seq WHERE r.location_id IS NOT NULL),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY common_name, location_id ORDER BY seq) AS rn
                       FROM rows WHERE common_name IS NOT NULL) WHERE rn = 1
        UNION ALL SELECT *, 1 FROM rows WHERE common_name IS NULL),
new AS (SELECT seq, location_id, common_name, population_status, red_list_category FROM win
        WHERE NOT EXISTS (SELECT 1 FROM species s WHERE s.common_name = win.common_name AND s.location_id = win.location_id))
"""

LOAD_SPECIES_LOCATIONS_SQL = _SPECIES_ROWS_SQL + "SELECT * FROM new"

CAP_NEW_ROWS_SQL = _SPECIES_ROWS_SQL + "SELECT * FROM new ORDER BY seq, location_id LIMIT 25"

LOAD_SPECIES_BY_OFFSET_SQL = """
WITH e AS (
  SELECT scientific_name, min(seq) AS first_seq, arg_max_null(common_name, seq) AS common_name,
         arg_max_null(population_trend, seq) AS population_trend, arg_max_null(red_list_category, seq) AS red_list_category,
         arg_max_null(assessment_scopes, seq) AS assessment_scopes
  FROM species_assessments GROUP BY scientific_name),
p AS (SELECT row_number() OVER (ORDER BY first_seq) AS id, *,
             replace(lower(CASE WHEN strpos(assessment_scopes, ', ') = 0 THEN assessment_scopes
                                ELSE substr(assessment_scopes, 1, strpos(assessment_scopes, ', ') - 1) END), ' ', '') AS norm
      FROM e)
SELECT id, scientific_name AS species, common_name,
       CAST(coalesce(list_position(['Unknown','Stable','Decreasing','Increasing'], population_trend) - 1, 0) AS BIGINT) AS population_status_key,
       CAST(CASE WHEN norm IS NULL THEN 0 WHEN contains(norm, 'globe') THEN 0 WHEN contains(norm, 'africa') THEN 1
                 WHEN contains(norm, 'europe') THEN 2 WHEN contains(norm, 'gulfofamerica') THEN 3 ELSE 0 END AS BIGINT) AS geo_key,
       CAST(coalesce(list_position(['Not Evaluated','Data Deficient','Least Concern','Near Threatened','Vulnerable','Endangered',
                                    'Critically Endangered','Extinct in the Wild','Extinct'], red_list_category) - 1, 0) AS BIGINT) AS red_list_key
FROM p WHERE id <= 25
"""


def skipped_assessments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments whose first scope resolves to no city."""
    assessments, locations, members = _inputs(spark, data_dir)
    resolved = resolve_assessment_locations(spark, assessments, locations, members)
    return resolved.where(F.col("location_id").isNull()).select("seq", "scope")

SKIPPED_ASSESSMENTS_SQL = "WITH r AS (" + asm.RESOLVE_ASSESSMENT_LOCATIONS_SQL + ") SELECT seq, scope FROM r WHERE location_id IS NULL"
