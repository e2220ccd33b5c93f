"""Landed formats give back the tables they were written from."""

from pyspark.sql import functions as F

from ecoledger.plans import assessments, landed_files, weather_load
from ecoledger.session import new_run_dir
from ecoledger.sinks import documents as sinks
from ecoledger.sources.documents import read_anomaly_documents
from tests.conftest import rows_of


def test_anomaly_documents_read_back_to_the_table(spark, sf001):
    series = spark.read.parquet(f"{sf001}/anomaly_series.parquet")
    assert rows_of(landed_files.scan_anomaly_json_job(spark, sf001)) == rows_of(series)
    path = new_run_dir(spark, "small-documents")
    sinks.write_anomaly_documents(series, path, size=100)
    assert rows_of(read_anomaly_documents(spark, path)) == rows_of(series)


def test_species_documents_keep_first_position_and_last_values(spark, sf001):
    got = {r.scientific_name: r for r in landed_files.scan_species_json_job(spark, sf001).collect()}
    deduped = assessments.dedupe_last_wins(spark.read.parquet(f"{sf001}/species_assessments.parquet")).collect()
    for position, row in enumerate(sorted(deduped, key=lambda r: r.first_seq)):
        found = got[row.scientific_name]
        assert (found.position, found.common_name, found.population_status, found.red_list_category) == (
            position, row.common_name, row.population_trend, row.red_list_category
        )


def test_forecast_cache_holds_the_first_usable_response_of_each_key(spark, sf001):
    days = weather_load.unwrap_forecast_payload_job(spark, sf001)
    payloads = spark.read.parquet(f"{sf001}/forecast_payloads.parquet").select("payload_id", "provider_key", "days")
    first = {}
    for r in days.join(payloads, "payload_id").orderBy("payload_id", "position").collect():
        held = first.setdefault((r.provider_key, r.days), (r.payload_id, []))
        if held[0] == r.payload_id:
            held[1].append((r.position, r.date_text, r.max_temp))
    cache = {}
    for r in landed_files.scan_forecast_json_job(spark, sf001).where("position < 5").orderBy("position").collect():
        cache.setdefault((r.provider_key, r.days), []).append((r.position, r.date_text, r.max_temp))
    assert cache == {key: rows for key, (_, rows) in first.items()}


def test_stream_matches_batch_load(spark, sf001):
    assert rows_of(landed_files.stream_weather_ingest_job(spark, sf001)) == rows_of(weather_load.load_weather_job(spark, sf001))


def test_larger_tables_are_streamed_from_more_files(spark, sf001, monkeypatch):
    payloads = spark.read.parquet(f"{sf001}/forecast_payloads.parquet")
    monkeypatch.setattr(sinks, "RESPONSE_FILE_BYTES", 20_000)
    path = new_run_dir(spark, "test-batches")
    files = sinks.write_payload_batches(payloads, path, batches=2)
    size = payloads.agg(F.sum(F.octet_length("body"))).first()[0]
    assert files > 1 and 2 * files * 20_000 >= size
    sizes = [r[0] for r in spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.sum(F.octet_length("body"))).select("sum(octet_length(body))").collect()]
    assert max(sizes) < 3 * 20_000
    assert spark.read.parquet(path).count() == payloads.count()
