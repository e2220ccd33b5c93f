"""Forecast responses and cache documents to day records.

A landed response is one row of ``forecast_payloads``; its body is parsed
with a narrow declared schema, so only the handful of fields the loads use
are materialised. Bodies that are not JSON objects with a ``DailyForecasts``
array (errors, HTML, truncated or empty text) parse to NULL and give no
records, without failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ecoledger import schemas, vocab
from ecoledger.functions import forecast as fx

END_MARKER = "_end_of_response"
MARKED_RESPONSE = T.StructType([*schemas.FORECAST_RESPONSE.fields, T.StructField(END_MARKER, T.BooleanType())])
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_days(payloads: DataFrame, days: int | None = None, usable_only: bool = True) -> DataFrame:
    """Status-200 responses with their parsed ``daily`` array.

    ``days`` restricts to responses for that many days. With ``usable_only``
    responses without a DailyForecasts array are dropped; the record readers
    skip that filter because exploding a NULL array already yields nothing,
    and a filter on the parsed value would parse every body twice.

    Bodies are read as the first element of an array, with a marker for the
    second: text after the response, which a lenient parser would overlook,
    hides the marker and so makes the body unreadable.
    """
    ok = payloads.where(F.col("http_status") == 200)
    if days is not None:
        ok = ok.where(F.col("days") == days)
    marked = F.concat(F.lit("["), "body", F.lit(f', {{"{END_MARKER}": true}}]'))
    responses = F.from_json(marked, T.ArrayType(MARKED_RESPONSE), STRICT_JSON)
    parsed = ok.withColumn("_responses", responses)
    whole = (F.size("_responses") == 2) & F.get("_responses", F.lit(1)).getField(END_MARKER)
    parsed = parsed.withColumn("daily", F.when(whole, F.get("_responses", F.lit(0)).getField("DailyForecasts"))).drop("_responses")
    if usable_only:
        parsed = parsed.where(F.col("daily").isNotNull())
    return parsed.drop("body")


def day_records(payloads: DataFrame, limit: int | None = vocab.FORECAST_ENTRY_LIMIT, days: int | None = None) -> DataFrame:
    """One row per day record among the first ``limit`` entries, or all: the payload's
    columns (without body), ``position`` (0-based) and the record struct ``d``."""
    parsed = parsed_days(payloads, days, usable_only=False)
    keep = [c for c in parsed.columns if c != "daily"]
    entries = F.col("daily") if limit is None else F.slice("daily", 1, limit)
    return parsed.select(*keep, F.posexplode(entries).alias("position", "d"))


def unwrap_forecast_payload(payloads: DataFrame, limit: int = vocab.FORECAST_ENTRY_LIMIT) -> DataFrame:
    """Raw day fields; absent fields are NULL and the record still appears."""
    return day_records(payloads, limit).select(
        "payload_id",
        F.col("position").cast("int"),
        F.col("d.Date").alias("date_text"),
        F.col("d.Temperature.Maximum.Value").alias("max_temp"),
        F.col("d.Temperature.Minimum.Value").alias("min_temp"),
        F.col("d.Day.HasPrecipitation").alias("has_precipitation"),
        F.col("d.Day.Wind.Speed.Value").alias("wind_speed"),
    )


def stored_fields(records: DataFrame) -> list:
    """The weather and wind fields stored for a day record."""
    return [
        fx.local_date(F.col("d.Date")).alias("date"),
        F.col("d.Temperature.Maximum.Value").cast("double").alias("temperature"),
        F.lit(vocab.PLACEHOLDER_HUMIDITY).alias("humidity"),
        fx.precipitation_score(F.col("d.Day.HasPrecipitation")).alias("precipitation"),
        fx.nested_value_or_default(F.col("d.Day.Wind.Speed.Value")).alias("wind_speed"),
    ]


def flatten_forecast(payloads: DataFrame, limit: int = vocab.FORECAST_ENTRY_LIMIT) -> DataFrame:
    records = day_records(payloads, limit)
    return records.select("payload_id", F.col("position").cast("int"), "provider_key", *stored_fields(records))


def read_forecast_cache(spark: SparkSession, path: str) -> DataFrame:
    """Forecast cache documents: JSON objects from '<provider key>_<days>' to day lists.

    Each file is one document (it may be one of several). Keys keep document
    order. A missing folder, or a file that is not such an object, gives no rows.
    """
    try:
        text = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    except AnalysisException:
        return spark.createDataFrame(
            [],
            "payload_key string, provider_key string, days int, position int, date_text string, "
            "max_temp double, has_precipitation boolean, wind_speed double",
        )
    doc = text.select(F.from_json("value", schemas.FORECAST_CACHE).alias("doc")).where(F.col("doc").isNotNull())
    entries = doc.select(F.explode("doc").alias("payload_key", "daily"))
    records = entries.select("payload_key", F.posexplode("daily").alias("position", "d"))
    provider, days = fx.split_payload_key(F.col("payload_key"))
    return records.select(
        "payload_key",
        provider.alias("provider_key"),
        days.alias("days"),
        F.col("position").cast("int"),
        F.col("d.Date").alias("date_text"),
        F.col("d.Temperature.Maximum.Value").alias("max_temp"),
        F.col("d.Day.HasPrecipitation").alias("has_precipitation"),
        F.col("d.Day.Wind.Speed.Value").alias("wind_speed"),
    )
