"""Landed tables written to the formats that other programs exchange, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecoledger.session import new_run_dir
from ecoledger.sinks import documents as sinks
from ecoledger.sources.documents import read_anomaly_documents, read_species_documents
from ecoledger.sources.forecast import read_forecast_cache
from ecoledger.streaming.weather_ingest import stream_weather_ingest
from ecoledger.tables import open_store, read_table

STREAMED_BATCHES = 8


def scan_anomaly_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped anomalies as JSON documents, read back."""
    path = new_run_dir(spark, "anomaly-documents")
    sinks.write_anomaly_documents(read_table(spark, data_dir, "anomaly_series"), path)
    return read_anomaly_documents(spark, path)


def scan_species_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped species as JSON documents, read back."""
    path = new_run_dir(spark, "species-documents")
    sinks.write_species_documents(read_table(spark, data_dir, "species_assessments"), path)
    return read_species_documents(spark, path)


def scan_forecast_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable forecasts as cache documents, read back."""
    path = new_run_dir(spark, "forecast-cache")
    sinks.write_forecast_cache(read_table(spark, data_dir, "forecast_payloads"), path)
    return read_forecast_cache(spark, path)


def stream_weather_ingest_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Drain the landed responses, as a stream of files, into the store."""
    run = new_run_dir(spark, "weather-stream")
    files = sinks.write_payload_batches(read_table(spark, data_dir, "forecast_payloads"), f"{run}/landed", STREAMED_BATCHES)
    return stream_weather_ingest(
        spark, f"{run}/landed", open_store(spark, data_dir, store_dir), read_table(spark, data_dir, "locations"),
        f"{run}/checkpoint", f"{run}/out", files,
    )
