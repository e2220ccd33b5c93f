"""The nearest city with weather for cities that have none.

Cities are sorted into cubic cells in space, so neither the date line nor a
pole is a border. A city meets only those in its own and the adjoining cells. If
the nearest of them lies within a cell's width, no other can be nearer; the rest
try again with wider cells, the last of which hold the whole Earth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table

EARTH_RADIUS_KM = 6371
CELL_WIDTHS_KM = [100, 500, 2500, 13_000]
ROUNDING_KM = 0.001
AXES = ["x", "y", "z"]


def great_circle_km(a: str, b: str) -> Column:
    """Distance between the positions of two struct columns, to the metre."""
    latitude, longitude = (F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) for c in ("latitude", "longitude"))
    cosines = F.cos(F.radians(F.col(f"{a}.latitude"))) * F.cos(F.radians(F.col(f"{b}.latitude")))
    half = F.pow(F.sin(latitude / 2), 2) + cosines * F.pow(F.sin(longitude / 2), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def in_space(cities: DataFrame) -> DataFrame:
    """The cities as structs, with their positions in kilometres from the Earth's centre."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return cities.select(
        F.struct(*cities.columns).alias("city"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
    )


def nearest_city_weather(spark: SparkSession, locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per city without stored temperatures, the nearest city that has some, its distance and mean temperature.

    Equal distances, to the metre, go to the smallest id.
    """
    means = weather.groupBy("location_id").agg(F.avg("temperature").alias("avg_temp"))
    cities = locations.select("location_id", "latitude", "longitude").join(means, "location_id", "left")
    run_dir = new_run_dir(spark, "nearest-weather")
    placed = materialise(spark, in_space(cities), f"{run_dir}/cities")
    known, left = placed.where("city.avg_temp is not null"), placed.where("city.avg_temp is null")
    found = []
    for width in CELL_WIDTHS_KM:
        cell = {axis: F.floor(F.col(axis) / width) for axis in AXES}
        around = left.select(F.col("city").alias("city"), *[c.alias(axis) for axis, c in cell.items()])
        for axis in AXES:
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        near = around.join(known.select(F.col("city").alias("other"), *[c.alias(axis) for axis, c in cell.items()]), AXES)
        nearest = F.min(F.struct(great_circle_km("city", "other").alias("distance_km"), "other")).alias("nearest")
        best = near.groupBy("city").agg(nearest)
        if width < CELL_WIDTHS_KM[-1]:
            best = best.where(F.col("nearest.distance_km") + ROUNDING_KM <= width)
        found.append(materialise(spark, best, f"{run_dir}/within-{width}"))
        left = left.join(found[-1].select("city.location_id"), F.col("city.location_id") == F.col("location_id"), "left_anti")
    return reduce(DataFrame.unionByName, found).select(
        "city.location_id",
        F.col("nearest.other.location_id").alias("nearest_location_id"),
        "nearest.distance_km",
        "nearest.other.avg_temp",
    )


def nearest_city_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_city_weather(spark, read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "weather"))


NEAREST_CITY_WEATHER_SQL = """
WITH m AS (SELECT location_id, avg(temperature) AS avg_temp FROM weather GROUP BY location_id),
c AS (SELECT l.*, m.avg_temp FROM locations l LEFT JOIN m ON l.location_id = m.location_id),
p AS (
  SELECT a.location_id, b.location_id AS nearest_location_id, b.avg_temp,
         round(2 * 6371 * asin(sqrt(least(1, power(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(b.longitude - a.longitude) / 2), 2)))), 3) AS distance_km
  FROM c a, c b WHERE a.avg_temp IS NULL AND b.avg_temp IS NOT NULL)
SELECT location_id, nearest_location_id, distance_km, avg_temp FROM p
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_km, nearest_location_id) = 1
"""
