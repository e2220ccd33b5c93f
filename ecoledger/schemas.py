"""Declared schemas for the stores and for landed JSON documents.

Nothing in the library infers a schema: every read names its types so that a
bad file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEATHER = T.StructType(
    [
        T.StructField("weather_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
    ]
)

WEATHER_DETAILS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]
)

SPECIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("population_status", T.StringType()),
        T.StructField("red_list_category", T.StringType()),
        T.StructField("location_id", T.LongType()),
    ]
)

CLIMATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("temp_anomaly", T.DoubleType()),
        T.StructField("location_id", T.LongType()),
    ]
)

# Location store after normalisation.
SPECIES_KEYED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("species_name_key", T.LongType()),
        T.StructField("population_status_key", T.LongType()),
        T.StructField("red_list_key", T.LongType()),
        T.StructField("location_id", T.LongType()),
    ]
)

CLIMATE_KEYED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("geo_key", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("temp_anomaly", T.DoubleType()),
        T.StructField("location_id", T.LongType()),
    ]
)

# Region store.
NOAA_YEARLY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("anomaly", T.DoubleType()),
    ]
)

REGION_SPECIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("species", T.StringType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("population_status_key", T.LongType()),
        T.StructField("geo_key", T.LongType()),
        T.StructField("red_list_key", T.LongType()),
    ]
)


def label_dimension(label_column: str) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.LongType()), T.StructField(label_column, T.StringType())]
    )


# The location store's tables, in the order they are created and reported.
LOCATION_STORE = {
    "weather": WEATHER,
    "weather_details": WEATHER_DETAILS,
    "species": SPECIES,
    "climate": CLIMATE,
}

# Landed source tables.
FORECAST_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("provider_key", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The fields of a forecast day record that the loaders use. Narrow on
# purpose: from_json then materialises only these paths.
_VALUE = T.StructType([T.StructField("Value", T.DoubleType())])
FORECAST_DAY = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField(
            "Temperature",
            T.StructType([T.StructField("Minimum", _VALUE), T.StructField("Maximum", _VALUE)]),
        ),
        T.StructField(
            "Day",
            T.StructType(
                [
                    T.StructField("HasPrecipitation", T.BooleanType()),
                    T.StructField(
                        "Wind", T.StructType([T.StructField("Speed", _VALUE)])
                    ),
                ]
            ),
        ),
    ]
)

FORECAST_RESPONSE = T.StructType(
    [T.StructField("DailyForecasts", T.ArrayType(FORECAST_DAY))]
)

# A forecast cache document: "<provider key>_<days>" -> list of day records.
FORECAST_CACHE = T.MapType(T.StringType(), T.ArrayType(FORECAST_DAY))

# An anomaly document: an array of [region, year, anomaly] string triples.
ANOMALY_DOCUMENT = T.ArrayType(T.ArrayType(T.StringType()))

# A species document: scientific name -> four attributes.
SPECIES_ATTRIBUTES = T.StructType(
    [
        T.StructField("Common Name", T.StringType()),
        T.StructField("Population Status", T.StringType()),
        T.StructField("Red List Category", T.StringType()),
        T.StructField("Location", T.StringType()),
    ]
)
SPECIES_DOCUMENT = T.MapType(T.StringType(), SPECIES_ATTRIBUTES)


def ddl(schema: T.StructType) -> str:
    """'name type, ...' with Spark's simple type names."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
