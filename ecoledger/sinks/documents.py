"""Writing the landed file formats: JSON documents, and files of forecast responses.

A document set is split by position, so that documents are written in parallel
and reading them in path order gives back the source order.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoledger.sources.forecast import parsed_days

# Positions that one document covers; it is built in one task.
ROWS_PER_DOCUMENT = 50_000
RESPONSES_PER_DOCUMENT = 5_000
# Text of forecast responses in one file; it is written in one task, too.
RESPONSE_FILE_BYTES = 32 << 20


def _json_text(value: Column) -> Column:
    """A string as a JSON literal, quotes included."""
    quoted = F.to_json(F.array(value))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def _write_documents(entries: DataFrame, position: str, size: int, brackets: str, path: str) -> None:
    """Join the ``entry`` texts of every ``size`` positions to one document, in folders named in order."""
    documents = entries.groupBy(F.expr(f"{position} div {size}").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct(position, "entry"))).alias("entries")
    )
    text = F.concat(F.lit(brackets[0]), F.array_join(F.col("entries.entry"), ","), F.lit(brackets[1]))
    documents.select(F.format_string("%012d", "part").alias("part"), text.alias("text")).write.partitionBy("part").text(path)


def write_anomaly_documents(series: DataFrame, path: str, size: int = ROWS_PER_DOCUMENT) -> None:
    """Arrays of [region, year, anomaly] triples, in order of ``seq``."""
    entry = F.to_json(F.array("region", "year", "anomaly"))
    _write_documents(series.select("seq", entry.alias("entry")), "seq", size, "[]", path)


def write_species_documents(assessments: DataFrame, path: str, size: int = ROWS_PER_DOCUMENT) -> None:
    """Objects from scientific name to four attributes, in order of ``seq``; repeated names are kept."""
    attributes = F.struct(
        F.col("common_name").alias("Common Name"),
        F.col("population_trend").alias("Population Status"),
        F.col("red_list_category").alias("Red List Category"),
        F.substring_index("assessment_scopes", ", ", 1).alias("Location"),
    )
    entry = F.concat(_json_text(F.col("scientific_name")), F.lit(":"), F.to_json(attributes, {"ignoreNullFields": "false"}))
    _write_documents(assessments.select("seq", entry.alias("entry")), "seq", size, "{}", path)


def write_forecast_cache(payloads: DataFrame, path: str, size: int = RESPONSES_PER_DOCUMENT) -> None:
    """Objects from '<provider key>_<days>' to the day list of its first usable response."""
    usable = parsed_days(payloads.withColumn("text", F.col("body"))).withColumn("days_text", F.get_json_object("text", "$.DailyForecasts"))
    first = usable.groupBy("provider_key", "days").agg(F.min_by("days_text", "payload_id").alias("days_text"), F.min("payload_id").alias("payload_id"))
    key = F.concat_ws("_", "provider_key", F.col("days").cast("string"))
    entry = F.concat(_json_text(key), F.lit(":"), "days_text")
    _write_documents(first.select("payload_id", entry.alias("entry")), "payload_id", size, "{}", path)


def write_payload_files(payloads: DataFrame, path: str, files: int) -> None:
    """Forecast responses in ``files`` files of rising ``payload_id``, aged in that order.

    A file stream takes the oldest files first. They are written in parallel, so
    their times are set afterwards.
    """
    payloads.repartitionByRange(files, "payload_id").write.parquet(path)
    context = payloads.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(context._jsc.hadoopConfiguration())
    number = lambda file: int(file.getPath().getName().split("-")[1])
    written = sorted((f for f in system.listStatus(folder) if f.getPath().getName().startswith("part-")), key=number)
    newest = max((f.getModificationTime() for f in written), default=0)
    for age, file in enumerate(reversed(written)):
        system.setTimes(file.getPath(), newest - 1000 * age, -1)


def write_payload_batches(payloads: DataFrame, path: str, batches: int) -> int:
    """Forecast responses in files for a stream of ``batches`` batches; returns the number of files in a batch.

    Larger tables give more files, not larger ones.
    """
    size = payloads.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    files = max(1, ceil(size / (batches * RESPONSE_FILE_BYTES)))
    write_payload_files(payloads, path, batches * files)
    return files
