"""Entry points that run several jobs on one store, from landed data to reports.

``report_run`` keeps a location store up to date and makes every report from it.
``location_store_run`` fills a new one from landed pages and forecasts alone.
``species_temperature_run`` does the same for the region store. Each can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import schemas, vocab
from ecoledger.functions import encode
from ecoledger.operators.dedupe import first_wins
from ecoledger.operators.ids import assign_dense_ids
from ecoledger.plans import assessments as asm
from ecoledger.plans import latest, reports, stats
from ecoledger.plans.climate_load import cast_anomaly, load_climate, rejects, seed_regions
from ecoledger.plans.scrape import union_region_series
from ecoledger.plans.species_load import load_species_locations, seed_species_dimensions
from ecoledger.plans.weather_load import LOAD_WEATHER_SQL, ensure_tables, load_weather
from ecoledger.session import new_run_dir
from ecoledger.sinks.csv import write_counts_csv
from ecoledger.sinks.json_snapshots import write_snapshot
from ecoledger.sources import html_pages
from ecoledger.sources.csv import read_counts_csv
from ecoledger.tables import TableStore, materialise, open_store, read_table

# Names of the reports in the output folder.
STATS_REPORT = "location_stats"
LATEST_REPORT = "latest_species_weather"
COUNTS_REPORT = "species_counts"
MATRIX_REPORT = "status_matrix"


def store_stats(store: TableStore) -> DataFrame:
    """The per-city statistics of a location store."""
    return stats.location_stats(*[store.read(name, schema) for name, schema in schemas.LOCATION_STORE.items()])


def write_reports(spark: SparkSession, store: TableStore, city_stats: DataFrame, assessments: DataFrame, output_dir: str) -> None:
    """Write the four reports under their fixed names, each replacing the earlier one whole."""
    reports.write_text_report(reports.stats_report_lines(spark, city_stats), f"{output_dir}/{STATS_REPORT}")
    newest = latest.latest_species_weather(store.read("species", schemas.SPECIES), store.read("weather", schemas.WEATHER))
    reports.write_text_report(reports.latest_report_lines(spark, newest), f"{output_dir}/{LATEST_REPORT}")
    write_counts_csv(asm.species_by_region_status(asm.entries(assessments)), f"{output_dir}/{COUNTS_REPORT}")
    counts = read_counts_csv(spark, f"{output_dir}/{COUNTS_REPORT}").withColumnRenamed("red_list_name", "red_list_category")
    asm.status_matrix(counts).coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{output_dir}/{MATRIX_REPORT}")


def report_run(
    spark: SparkSession, store: TableStore, payloads: DataFrame, locations: DataFrame, assessments: DataFrame, output_dir: str
) -> DataFrame:
    """Load all new forecasts into the store, then write every report from it to ``output_dir``.

    Returns the statistics per city with its name and ``new_days``, the days that
    this run stored. A second run over the same forecasts stores nothing.
    """
    ensure_tables(store)
    loaded = load_weather(spark, store, payloads, locations)
    city_stats = materialise(spark, store_stats(store), f"{new_run_dir(spark, 'report-run')}/stats")
    write_reports(spark, store, city_stats, assessments, output_dir)
    new_days = loaded.rows.where("new_weather").groupBy("location_id").agg(F.count(F.lit(1)).alias("new_days"))
    return (
        city_stats.join(locations.select("location_id", "city_name"), "location_id", "left")
        .join(new_days, "location_id", "left")
        .select(
            "location_id", "city_name", *stats.STATS_COLUMNS[1:], F.coalesce("new_days", F.lit(0)).cast("long").alias("new_days")
        )
    )


def scraped_pages(spark: SparkSession, store: TableStore, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The anomaly series and the species records that landed pages hold; refused rows and cards go to the store with a reason."""
    run_dir = new_run_dir(spark, "scraped-pages")
    rows = materialise(spark, html_pages.anomaly_page_rows(pages), f"{run_dir}/rows")
    cards = materialise(spark, html_pages.species_page_cards(pages), f"{run_dir}/cards")
    series = materialise(spark, union_region_series(rows.where("reason is null")), f"{run_dir}/series")
    records, refused = html_pages.species_records(cards)
    store.replace_all(
        {
            "refused_rows": rows.where("reason is not null").select("page_id", "row_position", "reason"),
            "refused_values": rejects(cast_anomaly(series), series),
            "refused_cards": refused,
        }
    )
    order = ["first_page_id", "first_card_position"]
    numbered = assign_dense_ids(records, order, start=-1, id_column="seq").drop(*order)
    return series, materialise(spark, numbered.withColumnRenamed("scope", "assessment_scopes"), f"{run_dir}/records")


def location_store_run(
    spark: SparkSession, store: TableStore, pages: DataFrame, payloads: DataFrame, locations: DataFrame, region_members: DataFrame
) -> DataFrame:
    """Fill a location store from landed pages and forecasts alone; returns its per-city statistics.

    Each load keeps its report, and what it refused or skipped, in the store.
    """
    ensure_tables(store)
    series, records = scraped_pages(spark, store, pages)
    load_weather(spark, store, payloads, locations)
    load_climate(spark, store, series, region_members)
    load_species_locations(spark, store, records, locations, region_members)
    return store_stats(store)


def species_temperature_run(spark: SparkSession, store: TableStore, pages: DataFrame, snapshot_dir: str) -> DataFrame:
    """From landed pages to the region store and its report: species per region and category beside the region's recent anomaly.

    The extracted series and species are also written as JSON snapshots. The store
    then holds what the pages hold: a repeated run replaces its rows.
    """
    seed_regions(store)
    seed_species_dimensions(store)
    series, records = scraped_pages(spark, store, pages)
    write_snapshot(series, f"{snapshot_dir}/anomalies")
    write_snapshot(records, f"{snapshot_dir}/species")
    anomalies = cast_anomaly(series).where("not rejected").select(
        (F.col("seq") + 1).alias("id"), encode.region_id_ignoring_case(F.col("region")).alias("region_id"), "year", "anomaly"
    )
    encoded = records.select(
        (F.col("seq") + 1).alias("id"),
        F.col("scientific_name").alias("species"),
        "common_name",
        encode.population_status_key(F.col("population_trend")).alias("population_status_key"),
        encode.classify_scope(F.col("assessment_scopes")).alias("geo_key"),
        encode.red_list_key(F.col("red_list_category")).alias("red_list_key"),
    )
    store.replace_all({"noaa_yearly_data": anomalies, "species": encoded})
    return region_report(store)


def region_report(store: TableStore, since_year: int = vocab.SINCE_YEAR) -> DataFrame:
    """Counted species per region and category of a region store, with the region's mean anomaly since ``since_year``.

    Of several anomalies for a year, the first counts.
    """
    recent = store.read("noaa_yearly_data", schemas.NOAA_YEARLY).where((F.col("year") >= since_year) & F.col("region_id").isNotNull())
    means = (
        first_wins(recent, ["region_id", "year"], ["id"], ["anomaly"])
        .groupBy("region_id").agg(F.avg("anomaly").alias("recent_temp_anomaly"))
    )
    counts = asm.species_by_region_status(store.read("species", schemas.REGION_SPECIES))
    return counts.join(means, counts["geo_key"] == means["region_id"], "left").select(
        "region", "red_list_category", "species_count", "recent_temp_anomaly"
    )


def report_run_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The reports go to the folder ``reports`` of the store."""
    store = open_store(spark, data_dir, store_dir)
    payloads, locations, assessments = (read_table(spark, data_dir, t) for t in ("forecast_payloads", "locations", "species_assessments"))
    return report_run(spark, store, payloads, locations, assessments, f"{store.root}/reports")


def location_store_run_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    store = TableStore(spark, store_dir or new_run_dir(spark, "location-store"))
    tables = ("landed_pages", "forecast_payloads", "locations", "region_members")
    return location_store_run(spark, store, *[read_table(spark, data_dir, t) for t in tables])


def species_temperature_run_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The snapshots go to the folder ``snapshots`` of the store."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "region-store"))
    return species_temperature_run(spark, store, read_table(spark, data_dir, "landed_pages"), f"{store.root}/snapshots")


REPORT_RUN_SQL = "WITH loaded AS (" + LOAD_WEATHER_SQL + """),
w AS (SELECT location_id, date, temperature FROM weather UNION ALL SELECT location_id, date, temperature FROM loaded WHERE new_weather),
d AS (SELECT location_id, date, wind_speed FROM weather_details UNION ALL SELECT location_id, date, wind_speed FROM loaded WHERE new_details),
m AS (
  SELECT w.location_id, avg(w.temperature) AS avg_temp, avg(d.wind_speed) AS avg_wind_speed
  FROM w LEFT JOIN d ON w.location_id = d.location_id AND w.date = d.date GROUP BY w.location_id)
SELECT m.location_id, l.city_name, m.avg_temp,
       (SELECT count(DISTINCT common_name) FROM species s WHERE s.location_id = m.location_id) AS species_count,
       (SELECT avg(temp_anomaly) FROM climate c WHERE c.location_id = m.location_id AND year >= 2020) AS recent_temp_anomaly,
       m.avg_wind_speed, (SELECT count(*) FROM loaded n WHERE n.location_id = m.location_id AND new_weather) AS new_days
FROM m LEFT JOIN locations l ON l.location_id = m.location_id
"""
