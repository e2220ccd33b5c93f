"""Simple views over the location store: filters, samples and high-water marks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import vocab
from ecoledger.operators.ids import high_water_mark
from ecoledger.tables import read_table

# Each store table with the column that carries its surrogate id.
ID_COLUMNS = {"weather": "weather_id", "weather_details": "id", "species": "id", "climate": "id"}


def filter_recent_years(climate: DataFrame, since_year: int = vocab.SINCE_YEAR) -> DataFrame:
    """Climate rows from ``since_year`` on; every region is kept."""
    return climate.where(F.col("year") >= since_year)


def limit_rows(table: DataFrame, n: int = 5, order_by: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ids; the choice never depends on partitioning."""
    return table.orderBy(order_by).limit(n)


def high_water_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """Largest id of each table, 0 when empty: one row per table."""
    parts = [
        df.agg(high_water_mark(df, ID_COLUMNS[name]).alias("max_id")).select(
            F.lit(name).alias("table_name"), "max_id"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def filter_recent_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_recent_years(read_table(spark, data_dir, "climate")).select(
        "id", "region", "year", "temp_anomaly", "location_id"
    )


def limit_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return limit_rows(read_table(spark, data_dir, "species")).select(
        "id", "common_name", "population_status", "red_list_category", "location_id"
    )


def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_water_marks({name: read_table(spark, data_dir, name) for name in ID_COLUMNS})


HIGH_WATER_MARK_SQL = """
SELECT 'weather' AS table_name, CAST(coalesce(max(weather_id), 0) AS BIGINT) AS max_id FROM weather
UNION ALL SELECT 'weather_details', CAST(coalesce(max(id), 0) AS BIGINT) FROM weather_details
UNION ALL SELECT 'species', CAST(coalesce(max(id), 0) AS BIGINT) FROM species
UNION ALL SELECT 'climate', CAST(coalesce(max(id), 0) AS BIGINT) FROM climate
"""

FILTER_RECENT_YEARS_SQL = "SELECT id, region, year, temp_anomaly, location_id FROM climate WHERE year >= 2020"

LIMIT_ROWS_SQL = "SELECT id, common_name, population_status, red_list_category, location_id FROM species ORDER BY id LIMIT 5"
