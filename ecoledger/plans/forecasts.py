"""Forecasts against later forecasts: corrections of stored days, errors by lead time, record heat.

Loads keep the first forecast of a day, which can be days old when the day
comes. These jobs look at every forecast of a day instead, the newest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoledger import schemas
from ecoledger.operators.conform import conform_location_id
from ecoledger.plans.stats import THREATENED_CATEGORIES
from ecoledger.plans.weather_load import RECORDS_SQL
from ecoledger.session import new_run_dir
from ecoledger.sources import forecast as src
from ecoledger.tables import TableStore, materialise, open_store, read_table

CORRECTION_COLUMNS = [
    "weather_id", "location_id", "date", "old_temperature", "temperature", "old_precipitation", "precipitation", "payload_id"
]


def temperature_records(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Every forecast maximum, whatever the response's length, once per city sharing its provider key."""
    records = src.day_records(payloads, limit=None)
    kept = [c for c in records.columns if c != "d"]
    fields = records.select(*kept, *src.stored_fields(records))
    return conform_location_id(fields, locations).where(F.col("temperature").isNotNull() & F.col("date").isNotNull())


def newest_records(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Per city and day the record fetched last; ties go to the largest payload id, then position."""
    newest = F.max(F.struct("fetched_at", "payload_id", "position", "temperature", "precipitation")).alias("newest")
    return temperature_records(payloads, locations).groupBy("location_id", "date").agg(newest).select(
        "location_id", "date", "newest.payload_id", "newest.temperature", "newest.precipitation"
    )


def weather_corrections(weather: DataFrame, newest: DataFrame) -> DataFrame:
    """Stored days whose newest forecast has another temperature or precipitation."""
    stored = weather.withColumnsRenamed({"temperature": "old_temperature", "precipitation": "old_precipitation"})
    same = F.col("old_temperature").eqNullSafe(F.col("temperature")) & F.col("old_precipitation").eqNullSafe(F.col("precipitation"))
    return stored.join(newest, ["location_id", "date"]).where(~same)


def correct_stored_weather(spark: SparkSession, store: TableStore, payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Bring stored days up to their newest forecast; returns the changes.

    Only changed rows are written. Readers see all changes at once, or none if
    the update fails. No day is added.
    """
    changes = weather_corrections(store.read("weather", schemas.WEATHER), newest_records(payloads, locations))
    changes = materialise(spark, changes, f"{new_run_dir(spark, 'weather-corrections')}/changes")
    if not changes.isEmpty():
        store.correct("weather", "weather_id", changes.select(*schemas.WEATHER.names))
    return changes.select(*CORRECTION_COLUMNS)


def forecast_error_by_lead(spark: SparkSession, payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Per city and days ahead, how far forecasts lie from the last one made on the day itself.

    A response landed repeatedly counts once; its text is compared by its SHA-256
    sum, so that only parsed fields are shuffled.
    """
    parsed = src.parsed_days(payloads.withColumn("digest", F.sha2("body", 256)))
    once = parsed.groupBy("provider_key", "days", "fetched_at", "digest").agg(
        F.max("payload_id").alias("payload_id"), F.first("daily").alias("daily")
    )
    day = once.select("provider_key", "fetched_at", "payload_id", F.posexplode("daily").alias("lead_days", "d"))
    fields = day.select("provider_key", "fetched_at", "payload_id", "lead_days", *src.stored_fields(day))
    found = conform_location_id(fields, locations).where(F.col("temperature").isNotNull() & F.col("date").isNotNull())
    records = materialise(
        spark, found.select("location_id", "date", "lead_days", "fetched_at", "payload_id", "temperature"), new_run_dir(spark, "forecasts")
    )
    final = records.where("lead_days = 0").groupBy("location_id", "date").agg(
        F.max_by("temperature", F.struct("fetched_at", "payload_id")).alias("final")
    )
    return (
        records.where("lead_days > 0").join(final, ["location_id", "date"])
        .groupBy("location_id", "lead_days")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.avg("temperature").alias("mean_forecast"),
            F.avg("final").alias("mean_final"),
            F.avg(F.abs(F.col("temperature") - F.col("final"))).alias("mean_abs_error"),
        )
    )


def record_heat_days(weather: DataFrame, newest: DataFrame, species: DataFrame) -> DataFrame:
    """Days hotter than any before in their city, with the number of threatened species living there.

    A day has the temperature of its newest forecast, else the stored one.
    """
    stored = weather.select("location_id", "date", F.col("temperature").alias("stored"))
    days = newest.join(stored, ["location_id", "date"], "full").select(
        "location_id", "date", F.coalesce("temperature", "stored").alias("temperature")
    )
    # A city has one row a day, so ordering its days stays small.
    before = Window.partitionBy("location_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    records = (
        days.where("temperature is not null")
        .withColumn("previous_record", F.max("temperature").over(before))
        .where("temperature > previous_record")
    )
    threatened = (
        species.where(F.col("red_list_category").isin(THREATENED_CATEGORIES) & (F.col("common_name") != ""))
        .select("location_id", "common_name").distinct()
        .groupBy("location_id").agg(F.count(F.lit(1)).alias("threatened_species"))
    )
    return records.join(threatened, "location_id", "left").fillna({"threatened_species": 0})


def _landed(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "forecast_payloads"), read_table(spark, data_dir, "locations")


def correct_stored_weather_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return correct_stored_weather(spark, open_store(spark, data_dir, store_dir), *_landed(spark, data_dir))


def forecast_error_by_lead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_error_by_lead(spark, *_landed(spark, data_dir))


def record_heat_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    newest = newest_records(*_landed(spark, data_dir))
    return record_heat_days(read_table(spark, data_dir, "weather"), newest, read_table(spark, data_dir, "species"))


# All day records with a temperature, whatever the response's length.
_TEMPERATURES_SQL = RECORDS_SQL.replace("range(0, 5)", "range(0, 40)") + """,
t AS (
  SELECT l.location_id, f.date, f.position, f.temperature, CASE WHEN f.has_precipitation THEN 50.0 ELSE 0.0 END AS precipitation,
         f.payload_id, p.fetched_at, p.provider_key, p.days, p.body
  FROM flat f JOIN locations l ON f.provider_key = l.provider_key JOIN forecast_payloads p ON p.payload_id = f.payload_id
  WHERE f.temperature IS NOT NULL AND f.date IS NOT NULL),
newest AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1)
"""

CORRECT_STORED_WEATHER_SQL = _TEMPERATURES_SQL + """
SELECT w.weather_id, w.location_id, w.date, w.temperature AS old_temperature, n.temperature,
       w.precipitation AS old_precipitation, n.precipitation, n.payload_id
FROM weather w JOIN newest n ON w.location_id = n.location_id AND w.date = n.date
WHERE w.temperature IS DISTINCT FROM n.temperature OR w.precipitation IS DISTINCT FROM n.precipitation
"""

FORECAST_ERROR_BY_LEAD_SQL = _TEMPERATURES_SQL + """,
once AS (
  SELECT * FROM t WHERE payload_id IN (SELECT max(payload_id) FROM forecast_payloads GROUP BY provider_key, days, http_status, fetched_at, body)),
final AS (
  SELECT location_id, date, temperature FROM once WHERE position = 0
  QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT o.location_id, o.position AS lead_days, count(*) AS forecasts, avg(o.temperature) AS mean_forecast,
       avg(f.temperature) AS mean_final, avg(abs(o.temperature - f.temperature)) AS mean_abs_error
FROM once o JOIN final f ON o.location_id = f.location_id AND o.date = f.date WHERE o.position > 0
GROUP BY o.location_id, o.position
"""

RECORD_HEAT_DAYS_SQL = _TEMPERATURES_SQL + """,
days AS (
  SELECT coalesce(n.location_id, w.location_id) AS location_id, coalesce(n.date, w.date) AS date, coalesce(n.temperature, w.temperature) AS temperature
  FROM newest n FULL JOIN weather w ON w.location_id = n.location_id AND w.date = n.date),
r AS (
  SELECT *, (SELECT max(temperature) FROM days e WHERE e.location_id = d.location_id AND e.date < d.date) AS previous_record
  FROM days d)
SELECT r.location_id, r.date, r.temperature, r.previous_record,
       (SELECT count(DISTINCT common_name) FROM species s WHERE s.location_id = r.location_id AND s.common_name <> ''
          AND s.red_list_category IN ('Vulnerable', 'Endangered', 'Critically Endangered')) AS threatened_species
FROM r WHERE r.temperature > r.previous_record
"""
