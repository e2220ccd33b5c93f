"""Keeping a store sound: rows that break its rules, and names spelled in several ways."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import schemas
from ecoledger.functions.text import tidy_text
from ecoledger.session import new_run_dir
from ecoledger.tables import TableStore, materialise, open_store, read_table

# The id column of each table and the columns that identify a row.
UNIQUE_KEYS = {
    "weather": ("weather_id", ["location_id", "date"]),
    "weather_details": ("id", ["location_id", "date"]),
    "species": ("id", ["common_name", "location_id"]),
    "climate": ("id", ["region", "year", "location_id"]),
}


def repeated_rows(rows: DataFrame, id_column: str, key: list[str]) -> DataFrame:
    """Rows whose key a row with a smaller id has too; keys with nulls never repeat.

    Keys are counted first, so that only repeated ones are joined back.
    """
    firsts = rows.groupBy(*key).agg(F.min(id_column).alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(firsts, key).where(F.col(id_column) > F.col("first_id"))


def store_integrity_check(tables: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """One row per stored row and problem: 'unknown city', 'repeated key', or 'no weather' for details of a missing day."""
    found = []

    def report(name: str, rows: DataFrame, problem: str) -> None:
        id_column = UNIQUE_KEYS[name][0]
        found.append(rows.select(F.lit(name).alias("table_name"), F.col(id_column).alias("id"), "location_id", F.lit(problem).alias("problem")))

    for name, (id_column, key) in UNIQUE_KEYS.items():
        report(name, tables[name].join(locations.select("location_id"), "location_id", "left_anti"), "unknown city")
        report(name, repeated_rows(tables[name], id_column, key), "repeated key")
    days = tables["weather"].select("location_id", "date")
    report("weather_details", tables["weather_details"].join(days, ["location_id", "date"], "left_anti"), "no weather")
    return reduce(DataFrame.unionByName, found)


def name_changes(species: DataFrame) -> DataFrame:
    """Species rows to rename or remove so that every common name has one spelling and stands once per city.

    Names that differ only in case and white space are one name, spelled as most
    of its rows are; ties go to the first spelling in code-point order.
    """
    tidy = species.select("id", "location_id", F.col("common_name").alias("old_name"), tidy_text(F.col("common_name")).alias("tidy"))
    named = tidy.where("tidy != ''").withColumn("name", F.lower("tidy"))
    spellings = named.groupBy("name", "tidy").agg(F.count(F.lit(1)).alias("n")).groupBy("name").agg(
        F.min(F.struct(-F.col("n"), "tidy")).getField("tidy").alias("new_name")
    )
    spelled = named.join(spellings, "name")
    firsts = named.groupBy("name", "location_id").agg(F.min("id").alias("first_id"))
    return (
        spelled.join(firsts, ["name", "location_id"])
        .withColumn("removed", F.col("id") > F.col("first_id"))
        .where("removed or old_name != new_name")
        .select("id", "location_id", "old_name", "new_name", "removed")
    )


def conform_species_names(spark: SparkSession, store: TableStore) -> DataFrame:
    """Rename and remove stored species rows by ``name_changes``; returns the changes.

    Readers see all of them at once, or none if the update fails.
    """
    species = store.read("species", schemas.SPECIES)
    changes = materialise(spark, name_changes(species), f"{new_run_dir(spark, 'species-names')}/changes")
    if not changes.isEmpty():
        kept = changes.where("not removed").select("id", "new_name")
        renamed = species.join(kept, "id").withColumn("common_name", F.col("new_name")).select(*schemas.SPECIES.names)
        store.correct("species", "id", renamed, removed=changes.where("removed"))
    return changes


def store_integrity_check_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    store = open_store(spark, data_dir, store_dir)
    return store_integrity_check({name: store.read(name) for name in UNIQUE_KEYS}, read_table(spark, data_dir, "locations"))


def conform_species_names_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return conform_species_names(spark, open_store(spark, data_dir, store_dir))


STORE_INTEGRITY_CHECK_SQL = """
WITH r AS (
  SELECT 'weather' AS table_name, weather_id AS id, location_id, row_number() OVER (PARTITION BY location_id, date ORDER BY weather_id) AS n FROM weather
  UNION ALL
  SELECT 'weather_details', id, location_id, row_number() OVER (PARTITION BY location_id, date ORDER BY id) FROM weather_details
  UNION ALL
  SELECT 'species', id, location_id, CASE WHEN common_name IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY common_name, location_id ORDER BY id) END
  FROM species
  UNION ALL
  SELECT 'climate', id, location_id, row_number() OVER (PARTITION BY region, year, location_id ORDER BY id) FROM climate)
SELECT table_name, id, location_id, 'unknown city' AS problem FROM r WHERE location_id NOT IN (SELECT location_id FROM locations)
UNION ALL
SELECT table_name, id, location_id, 'repeated key' FROM r WHERE n > 1
UNION ALL
SELECT 'weather_details', id, location_id, 'no weather' FROM weather_details d
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.location_id = d.location_id AND w.date = d.date)
"""

CONFORM_SPECIES_NAMES_SQL = r"""
WITH t AS (
  SELECT *, trim(regexp_replace(common_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS tidy FROM species),
k AS (SELECT *, lower(tidy) AS name FROM t WHERE tidy <> ''),
c AS (SELECT name, tidy, count(*) AS n FROM k GROUP BY name, tidy),
s AS (SELECT name, tidy AS new_name FROM c QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, tidy) = 1),
r AS (SELECT k.*, s.new_name, k.id > min(k.id) OVER (PARTITION BY k.name, k.location_id) AS removed FROM k JOIN s ON k.name = s.name)
SELECT id, location_id, common_name AS old_name, new_name, removed FROM r WHERE removed OR common_name <> new_name
"""
