"""Requests per hour against the provider's limit, from the stream of landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import schemas, vocab
from ecoledger.session import new_run_dir
from ecoledger.sinks.documents import write_payload_batches
from ecoledger.tables import read_table

REQUEST = ["provider_key", "days", "http_status", "fetched_at", "body_digest"]
REQUEST_SCHEMA = "provider_key string, days int, http_status int, fetched_at timestamp, body_digest string, batch_id long"
REFUSED = [429, 503]


def distinct_requests(payloads: DataFrame) -> DataFrame:
    """One row per request, however often its response landed; bodies are told apart by their SHA-256 sums."""
    return payloads.withColumn("body_digest", F.sha2("body", 256)).select(*REQUEST).distinct()


def hourly_requests(requests: DataFrame, limit: int = vocab.REQUESTS_PER_HOUR) -> DataFrame:
    """Requests per clock hour, refused ones, and whether they exceed the limit."""
    return requests.groupBy(F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("http_status").isin(REFUSED), 1)).alias("refused"),
        (F.count(F.lit(1)) > limit).alias("over_limit"),
    )


def stream_fetch_quota(spark: SparkSession, source_dir: str, requests_dir: str, checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Drain ``source_dir`` and count the requests seen so far by hour.

    Every micro-batch writes its requests to a partition of its own, which a
    replay replaces. Late responses count in their hour, and a request that
    landed in several batches is counted once when the hours are added up.
    """
    responses = spark.readStream.schema(schemas.FORECAST_PAYLOADS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = distinct_requests(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(requests_dir)

    query = responses.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return hourly_requests(spark.read.schema(REQUEST_SCHEMA).parquet(requests_dir).select(*REQUEST).distinct())


def stream_fetch_quota_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses in files of rising payload id."""
    run = new_run_dir(spark, "fetch-quota")
    files = write_payload_batches(read_table(spark, data_dir, "forecast_payloads"), f"{run}/landed", batches=4)
    return stream_fetch_quota(spark, f"{run}/landed", f"{run}/requests", f"{run}/checkpoint", files)


STREAM_FETCH_QUOTA_SQL = """
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE http_status IN (429, 503)) AS refused, count(*) > 50 AS over_limit
FROM (SELECT DISTINCT provider_key, days, http_status, fetched_at, body FROM forecast_payloads)
GROUP BY 1
"""
