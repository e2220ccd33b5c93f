"""How species and climate change over time: categories, ranges, exposure and warming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import vocab
from ecoledger.functions.encode import label_at, position_or_null, region_id_ignoring_case
from ecoledger.operators import aggregates
from ecoledger.operators.dedupe import first_wins
from ecoledger.operators.ordered import with_previous
from ecoledger.plans.climate_load import CAST_ANOMALY_SQL, cast_anomaly
from ecoledger.plans.latest import named_species
from ecoledger.tables import read_table


def red_list_changes(assessments: DataFrame) -> DataFrame:
    """Every move of a species between assessed categories, from one assessment to the next.

    ``severity_change`` is positive when the species is worse off. Assessments
    without one of the seven categories are passed over.
    """
    severity = position_or_null(vocab.MATRIX_CATEGORIES, F.col("red_list_category"))
    assessed = assessments.select("scientific_name", "seq", "common_name", severity.alias("severity")).where("severity is not null")
    compared = with_previous(assessed, "scientific_name", "seq", "severity", "before")
    return compared.where("severity != before").select(
        "scientific_name",
        "seq",
        "common_name",
        label_at(vocab.MATRIX_CATEGORIES, F.col("before")).alias("old_category"),
        label_at(vocab.MATRIX_CATEGORIES, F.col("severity")).alias("new_category"),
        (F.col("severity") - F.col("before")).cast("int").alias("severity_change"),
    )


def species_range_change(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per common name, the cities gained and lost between two loads of the species table."""
    places = lambda load, held: named_species(load).select("common_name", "location_id", F.lit(held).alias("held"))
    per_city = places(earlier, 1).unionByName(places(later, 2)).groupBy("common_name", "location_id").agg(
        F.bit_or(F.col("held")).alias("held")
    )
    cities = lambda held: F.array_sort(F.collect_list(F.when(F.col("held") == held, F.col("location_id"))))
    count = lambda held: F.count(F.when(F.col("held").bitwiseAND(held) != 0, 1))
    return (
        per_city.groupBy("common_name")
        .agg(count(1).alias("cities_before"), count(2).alias("cities_after"), cities(2).alias("gained"), cities(1).alias("lost"))
        .where((F.size("gained") > 0) | (F.size("lost") > 0))
    )


def species_climate_exposure(species: DataFrame, weather: DataFrame, climate: DataFrame) -> DataFrame:
    """Per common name: its most severe category, its cities, and the means over them of temperature and recent anomaly.

    Every city weighs the same. Cities without a value are left out of that mean.
    """
    severity = position_or_null(vocab.RED_LIST_CATEGORIES, F.col("red_list_category"))
    per_city = named_species(species).groupBy("common_name", "location_id").agg(F.max(severity).alias("severity"))
    warmth = weather.groupBy("location_id").agg(F.avg("temperature").alias("city_temp"))
    return (
        per_city.join(warmth, "location_id", "left")
        .join(aggregates.recent_anomalies(climate), "location_id", "left")
        .groupBy("common_name")
        .agg(
            label_at(vocab.RED_LIST_CATEGORIES, F.max("severity")).alias("red_list_category"),
            F.count(F.lit(1)).alias("cities"),
            F.avg("city_temp").alias("avg_temp"),
            F.avg("recent_temp_anomaly").alias("recent_temp_anomaly"),
        )
    )


def regional_warming_trend(series: DataFrame) -> DataFrame:
    """Per climate region, ten times the slope of its yearly anomalies; the first scrape of a year counts."""
    accepted = cast_anomaly(series).where("not rejected").withColumn("region_id", region_id_ignoring_case(F.col("region")))
    years = first_wins(accepted.where("region_id is not null"), ["region_id", "year"], ["seq"], ["anomaly"])
    return years.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (10 * F.regr_slope("anomaly", "year")).alias("trend_per_decade"),
    ).select(label_at(vocab.REGIONS, F.col("region_id")).alias("region"), "years", "first_year", "last_year", "trend_per_decade")


def red_list_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return red_list_changes(read_table(spark, data_dir, "species_assessments"))


def species_range_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_range_change(read_table(spark, data_dir, "species_earlier"), read_table(spark, data_dir, "species"))


def species_climate_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_climate_exposure(*[read_table(spark, data_dir, t) for t in ("species", "weather", "climate")])


def regional_warming_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_warming_trend(read_table(spark, data_dir, "anomaly_series"))


RED_LIST_CHANGES_SQL = """
WITH a AS (
  SELECT *, list_position(['Least Concern', 'Near Threatened', 'Vulnerable', 'Endangered', 'Critically Endangered',
                           'Extinct in the Wild', 'Extinct'], red_list_category) AS p
  FROM species_assessments),
b AS (
  SELECT *, lag(p) OVER w AS old_p, lag(red_list_category) OVER w AS old_category FROM a WHERE p > 0
  WINDOW w AS (PARTITION BY scientific_name ORDER BY seq))
SELECT scientific_name, seq, common_name, old_category, red_list_category AS new_category, p - old_p AS severity_change
FROM b WHERE p <> old_p
"""

SPECIES_RANGE_CHANGE_SQL = """
WITH e AS (SELECT DISTINCT common_name, location_id FROM species_earlier WHERE common_name <> ''),
l AS (SELECT DISTINCT common_name, location_id FROM species WHERE common_name <> ''),
b AS (
  SELECT coalesce(e.common_name, l.common_name) AS common_name, e.location_id AS old_city, l.location_id AS new_city
  FROM e FULL JOIN l ON e.common_name = l.common_name AND e.location_id = l.location_id)
SELECT common_name, count(old_city) AS cities_before, count(new_city) AS cities_after,
       coalesce(list(new_city ORDER BY new_city) FILTER (WHERE old_city IS NULL), []) AS gained,
       coalesce(list(old_city ORDER BY old_city) FILTER (WHERE new_city IS NULL), []) AS lost
FROM b GROUP BY common_name HAVING count(*) > count(old_city) OR count(*) > count(new_city)
"""

SPECIES_CLIMATE_EXPOSURE_SQL = """
WITH s AS (
  SELECT common_name, location_id, list_position(['Not Evaluated', 'Data Deficient', 'Least Concern', 'Near Threatened', 'Vulnerable',
           'Endangered', 'Critically Endangered', 'Extinct in the Wild', 'Extinct'], red_list_category) AS p, red_list_category
  FROM species WHERE common_name <> ''),
w AS (SELECT location_id, avg(temperature) AS t FROM weather GROUP BY location_id),
c AS (SELECT location_id, avg(temp_anomaly) AS a FROM climate WHERE year >= 2020 GROUP BY location_id),
m AS (SELECT DISTINCT common_name, location_id FROM s)
SELECT m.common_name, (SELECT arg_max(red_list_category, p) FROM s WHERE s.common_name = m.common_name AND p > 0) AS red_list_category,
       count(*) AS cities, avg(w.t) AS avg_temp, avg(c.a) AS recent_temp_anomaly
FROM m LEFT JOIN w ON w.location_id = m.location_id LEFT JOIN c ON c.location_id = m.location_id GROUP BY m.common_name
"""

REGIONAL_WARMING_TREND_SQL = """
WITH c AS (""" + CAST_ANOMALY_SQL + """),
k AS (
  SELECT *, list_position(['globe', 'africa', 'europe', 'gulfofamerica'], lower(region)) AS p FROM c WHERE NOT rejected),
y AS (SELECT p, year, arg_min(anomaly, seq) AS anomaly FROM k WHERE p > 0 GROUP BY p, year)
SELECT ['globe', 'africa', 'europe', 'gulfOfAmerica'][p] AS region, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(anomaly, year) AS trend_per_decade
FROM y GROUP BY p
"""
