"""Resumable streaming ingestion of landed forecast responses.

Landed response files are read as a file stream with a declared schema. Each
micro-batch runs the batch weather load against the tables as earlier
batches left them: the first arrival of a (city, day) key wins and nothing
is dropped for arriving late, so there is no watermark. The stream's state
is the store itself plus the checkpoint; a restarted query resumes after the
last committed batch. A batch replayed after a failure reuses the plan it
published under its batch id and appends only the keys still missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ecoledger import schemas
from ecoledger.plans.weather_load import LOAD_COLUMNS, commit_missing_weather_rows, plan_weather_load
from ecoledger.tables import TableStore


def stream_weather_ingest(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    locations: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Drain ``source_dir`` into the store; returns every row appended by the run.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch, until
    the stream is drained (``availableNow``). Appended rows are also written
    to ``output_dir`` per batch, so the result survives restarts.
    """
    payloads = (
        spark.readStream.schema(schemas.FORECAST_PAYLOADS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # A batch can be replayed after a failure. Its plan is published
        # once under its batch id and reused, the store only receives keys it
        # lacks, and the batch's output partition is replaced, so a replay
        # neither repeats nor loses rows.
        stage = f"{output_dir}/_batches/{batch_id}"
        planned = _published_plan(spark, f"{stage}/planned")
        if planned is None:
            fresh, _, _, _ = plan_weather_load(spark, store, batch, locations, f"{stage}/attempt-{uuid.uuid4().hex[:8]}")
            fresh.write.mode("overwrite").parquet(f"{stage}/planned")
            planned = spark.read.parquet(f"{stage}/planned")
        commit_missing_weather_rows(store, planned)
        (
            planned.select(*LOAD_COLUMNS)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{output_dir}/appended")
        )

    query = (
        payloads.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return appended_rows(spark, output_dir)


def appended_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("temperature", T.DoubleType()),
            T.StructField("humidity", T.DoubleType()),
            T.StructField("precipitation", T.DoubleType()),
            T.StructField("wind_speed", T.DoubleType()),
            T.StructField("new_weather", T.BooleanType()),
            T.StructField("new_details", T.BooleanType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    try:
        return spark.read.schema(schema).parquet(f"{output_dir}/appended").select(*LOAD_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*LOAD_COLUMNS)


def _published_plan(spark: SparkSession, path: str) -> DataFrame | None:
    """The plan that an earlier attempt of the batch wrote to its end, or None."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    complete = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
    return spark.read.parquet(path) if complete else None
