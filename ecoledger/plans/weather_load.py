"""Incremental load of landed forecasts into the weather store.

Day records of status-200, 5-day responses are conformed to cities, the first
arrival of every (city, local day) wins, and keys already stored are skipped.
Stored days are never updated. Each batch is written once under the run
folder before it is appended, so re-reading the tables cannot change it, and
a retried append is caught by the anti-join on the next run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import schemas, vocab
from ecoledger.functions import forecast as fx
from ecoledger.operators.conform import conform_location_id
from ecoledger.operators.dedupe import first_wins
from ecoledger.operators.ids import assign_dense_ids, stored_max
from ecoledger.plans.load_reports import report_load
from ecoledger.session import new_run_dir
from ecoledger.sources import forecast as src
from ecoledger.tables import TableStore, concurrently, materialise, open_store, read_table

LOAD_COLUMNS = ["location_id", "date", "temperature", "humidity", "precipitation", "wind_speed", "new_weather", "new_details"]
VALUE_COLUMNS = ["temperature", "humidity", "precipitation", "wind_speed"]
ID_ORDER = ["payload_id", "position", "location_id"]


def conformed_records(payloads: DataFrame, locations: DataFrame, days: int = vocab.FORECAST_DAYS) -> DataFrame:
    """Stored fields of every day record, once per city sharing its provider key."""
    records = src.day_records(payloads, vocab.FORECAST_ENTRY_LIMIT, days=days)
    flat = records.select("payload_id", "provider_key", F.col("position").cast("int"), *src.stored_fields(records))
    return conform_location_id(flat, locations)


def first_arrivals(records: DataFrame) -> DataFrame:
    """Per (location_id, date) the record with the smallest (payload_id, position).

    fetched_at plays no part: a late-arriving response loses to an earlier id.
    """
    return first_wins(
        records.where(F.col("date").isNotNull()),
        ["location_id", "date"],
        ["payload_id", "position"],
        VALUE_COLUMNS,
    )


def _stored_keys(table: DataFrame, flag: str) -> DataFrame:
    # Sorted, as the winners are dealt out by the same key; broadcast, the keys would pass through the driver.
    return table.select("location_id", "date").distinct().withColumn(flag, F.lit(True)).hint("merge")


def pending_rows(
    records: DataFrame, weather: DataFrame, details: DataFrame, date_range: tuple | None = None
) -> DataFrame:
    """Winning records whose key is missing from weather or from weather_details.

    Each table is checked on its own, so a half-finished earlier write is
    repaired by the next run. ``date_range`` (first and last day of the
    records) narrows the stored keys read: the filter reaches the parquet
    scans, whose min/max statistics skip row groups of other days.
    """
    winners = first_arrivals(records)
    if date_range is not None:
        low, high = date_range
        weather = weather.where(F.col("date").between(low, high))
        details = details.where(F.col("date").between(low, high))
    flagged = (
        winners.join(_stored_keys(weather, "_in_weather"), ["location_id", "date"], "left")
        .join(_stored_keys(details, "_in_details"), ["location_id", "date"], "left")
        .withColumn("new_weather", F.col("_in_weather").isNull())
        .withColumn("new_details", F.col("_in_details").isNull())
    )
    return flagged.where(F.col("new_weather") | F.col("new_details")).select(
        "payload_id", "position", *LOAD_COLUMNS
    )


@dataclass
class LoadResult:
    """Stored rows, how many went to each table, and the report kept in the store."""

    rows: DataFrame
    stored: dict[str, int]
    report: DataFrame


def plan_weather_load(
    spark: SparkSession,
    store: TableStore,
    payloads: DataFrame,
    locations: DataFrame,
    run_dir: str,
    new_weather_only: bool = False,
) -> tuple[DataFrame, DataFrame, int, int]:
    """Work out a load without writing to the store.

    Returns the materialised rows to store, each carrying its future
    ``weather_id`` (new weather keys) and ``details_id`` (new details keys)
    in (payload_id, position, location_id) order, the conformed day records
    and the two stored maxima. With ``new_weather_only`` only keys missing from
    weather are taken, as the capped loads do.
    """
    weather = store.read("weather", schemas.WEATHER)
    details = store.read("weather_details", schemas.WEATHER_DETAILS)
    records = conformed_records(payloads, locations)
    days = materialise(spark, records.select("location_id", "date", "payload_id", "position", *VALUE_COLUMNS), f"{run_dir}/records")
    bounds = days.agg(F.min("date"), F.max("date")).first()
    candidates = pending_rows(days, weather, details, (bounds[0], bounds[1]) if bounds[0] is not None else None)
    if new_weather_only:
        candidates = candidates.where("new_weather")
    pending = materialise(spark, candidates, f"{run_dir}/pending")
    weather_start, details_start = concurrently(lambda: stored_max(weather, "weather_id"), lambda: stored_max(details, "id"))
    weather_ids = assign_dense_ids(
        pending.where("new_weather").select("location_id", "date", "payload_id", "position"), ID_ORDER, weather_start, "weather_id"
    ).select("location_id", "date", "weather_id").hint("merge")
    details_ids = assign_dense_ids(
        pending.where("new_details").select("location_id", "date", "payload_id", "position"), ID_ORDER, details_start, "details_id"
    ).select("location_id", "date", "details_id").hint("merge")
    planned = pending.join(weather_ids, ["location_id", "date"], "left").join(details_ids, ["location_id", "date"], "left")
    return materialise(spark, planned, f"{run_dir}/planned"), days, weather_start, details_start


def commit_weather_rows(store: TableStore, planned: DataFrame) -> tuple[int, int]:
    """Append planned rows to weather and weather_details; returns the two counts."""
    weather_rows = planned.where("new_weather").select(
        "weather_id", "location_id", "date", "temperature", "humidity", "precipitation"
    )
    details_rows = planned.where("new_details").select(
        F.col("details_id").alias("id"), "location_id", "date", "wind_speed"
    )
    counts = planned.agg(
        F.count(F.when(F.col("new_weather"), 1)).alias("w"), F.count(F.when(F.col("new_details"), 1)).alias("d")
    ).first()
    n_weather, n_details = int(counts["w"]), int(counts["d"])
    batches = {}
    if n_weather:
        batches["weather"] = weather_rows
    if n_details:
        batches["weather_details"] = details_rows
    store.append_all(batches)
    return n_weather, n_details


def commit_missing_weather_rows(store: TableStore, planned: DataFrame) -> None:
    """Append only the planned rows whose key is not stored yet.

    Used when a batch may be replayed after a partial append: re-appending
    the same plan then adds what is missing and nothing twice.
    """
    keys = ["location_id", "date"]
    bounds = planned.agg(F.min("date"), F.max("date")).first()
    if bounds[0] is None:
        return

    def stored(name, schema):
        return store.read(name, schema).where(F.col("date").between(bounds[0], bounds[1])).select(*keys).hint("merge")

    weather_rows = planned.where("new_weather").join(stored("weather", schemas.WEATHER), keys, "left_anti")
    details_rows = planned.where("new_details").join(stored("weather_details", schemas.WEATHER_DETAILS), keys, "left_anti")
    store.append_all(
        {
            "weather": weather_rows.select("weather_id", "location_id", "date", "temperature", "humidity", "precipitation"),
            "weather_details": details_rows.select(F.col("details_id").alias("id"), "location_id", "date", "wind_speed"),
        }
    )


def load_weather(
    spark: SparkSession,
    store: TableStore,
    payloads: DataFrame,
    locations: DataFrame,
    max_rows: int | None = None,
    run_dir: str | None = None,
) -> LoadResult:
    """Append unseen forecast days to weather and weather_details.

    Uncapped, every winning key missing from either table is stored there.
    With ``max_rows``, only new weather keys are taken, the first ``max_rows``
    in (payload_id, position, location_id) order, and stored to both tables
    (details only where missing).
    """
    run_dir = run_dir or new_run_dir(spark, "weather-load")
    planned, records, weather_start, details_start = plan_weather_load(
        spark, store, payloads, locations, run_dir, new_weather_only=max_rows is not None
    )
    if max_rows is not None:
        planned = planned.where(F.col("weather_id") <= weather_start + max_rows)
    n_weather, n_details = commit_weather_rows(store, planned)
    stored = {"weather": n_weather, "weather_details": n_details}
    # Records were written once, so counting them reads only the files' metadata.
    report = report_load(store, records.count(), stored, {"weather": weather_start, "weather_details": details_start})
    return LoadResult(planned, stored, report)


def drain_weather_loads(
    spark: SparkSession, store: TableStore, payloads: DataFrame, locations: DataFrame, max_rows: int = vocab.LOAD_BATCH_ROWS
) -> DataFrame:
    """Repeat capped loads until one stores nothing; one row per run.

    Winners do not depend on the stored tables, so run k of a drain stores
    exactly the k-th slice of ``max_rows`` of one ordered candidate list. The
    list and its ids are planned once; each run then appends its slice before
    the next one starts, and a final real load confirms nothing is left.
    """
    run_dir = new_run_dir(spark, "weather-drain")
    planned, _, weather_start, _ = plan_weather_load(spark, store, payloads, locations, run_dir, new_weather_only=True)
    sliced = planned.withColumn("run", F.expr(f"int((weather_id - {weather_start + 1}) div {max_rows}) + 1"))
    store.append_in_turns(
        {
            "weather": sliced.select("run", "weather_id", "location_id", "date", "temperature", "humidity", "precipitation"),
            "weather_details": sliced.where("new_details").select("run", F.col("details_id").alias("id"), "location_id", "date", "wind_speed"),
        },
        "run",
    )
    final = load_weather(spark, store, payloads, locations, max_rows, f"{run_dir}/final")
    last = spark.createDataFrame([(stored_max(sliced, "run") + 1, final.stored["weather"])], "run int, rows_stored bigint")
    return sliced.groupBy("run").agg(F.count(F.lit(1)).alias("rows_stored")).union(last).orderBy("run")


def pending_fetch_worklist(
    payloads: DataFrame, locations: DataFrame, days: int = vocab.FORECAST_DAYS, budget: int = vocab.FETCH_BUDGET
) -> DataFrame:
    """Cities still lacking a usable landed forecast for ``days``, up to ``budget``."""
    landed = src.parsed_days(payloads, days).select("provider_key").distinct()
    pending = locations.where(F.col("provider_key").isNotNull()).join(landed, "provider_key", "left_anti")
    return (
        pending.orderBy("location_id")
        .limit(budget)
        .select("location_id", "provider_key", fx.payload_key(F.col("provider_key"), F.lit(days)).alias("payload_key"))
    )


def ensure_tables(store: TableStore) -> DataFrame:
    """Create missing location-store tables; existing tables keep their rows.

    One row per table: table_name, its declared columns and row_count after the call.
    """
    parts = []
    for name, schema in schemas.LOCATION_STORE.items():
        store.create(name, schema)
        parts.append(
            store.read(name, schema).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(schemas.ddl(schema)).alias("columns"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _landed(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "forecast_payloads"), read_table(spark, data_dir, "locations")


def load_weather_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    store = open_store(spark, data_dir, store_dir)
    return load_weather(spark, store, *_landed(spark, data_dir)).rows.select(*LOAD_COLUMNS)


def load_audit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_weather(spark, open_store(spark, data_dir), *_landed(spark, data_dir)).report


def assign_surrogate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather ids a load assigns: stored maximum plus rank in arrival order."""
    store = open_store(spark, data_dir)
    result = load_weather(spark, store, *_landed(spark, data_dir))
    return result.rows.where("new_weather").select("location_id", "date", "weather_id")


def drain_weather_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark, data_dir)
    return drain_weather_loads(spark, store, *_landed(spark, data_dir))


def weather_refresh_run_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create missing store tables, then run one load capped at 25 new rows."""
    store = open_store(spark, data_dir, store_dir)
    ensure_tables(store)
    result = load_weather(spark, store, *_landed(spark, data_dir), max_rows=vocab.LOAD_BATCH_ROWS)
    return result.rows.select(*LOAD_COLUMNS[:-2])


def ensure_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_tables(open_store(spark, data_dir))


def pending_fetch_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads, locations = _landed(spark, data_dir)
    return pending_fetch_worklist(payloads, locations)


def dedupe_first_wins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_arrivals(conformed_records(*_landed(spark, data_dir))).select(
        "location_id", "date", "payload_id", "position", "temperature"
    )


def anti_join_existing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads, locations = _landed(spark, data_dir)
    candidates = conform_location_id(src.flatten_forecast(payloads), locations)
    weather = read_table(spark, data_dir, "weather").select("location_id", "date")
    return candidates.join(weather, ["location_id", "date"], "left_anti").select(
        "payload_id", "position", "location_id", "date"
    )


def conform_location_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads, locations = _landed(spark, data_dir)
    return conform_location_id(payloads.select("payload_id", "provider_key"), locations).select(
        "payload_id", "provider_key", "location_id"
    )


def flatten_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.flatten_forecast(read_table(spark, data_dir, "forecast_payloads"))


def unwrap_forecast_payload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.unwrap_forecast_payload(read_table(spark, data_dir, "forecast_payloads"))


def local_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = src.day_records(read_table(spark, data_dir, "forecast_payloads"))
    return records.select(
        "payload_id",
        F.col("position").cast("int"),
        F.col("d.Date").alias("date_text"),
        fx.local_date(F.col("d.Date")).alias("local_date"),
    )


def precipitation_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = src.day_records(read_table(spark, data_dir, "forecast_payloads"))
    return records.select(
        "payload_id", F.col("position").cast("int"), fx.precipitation_score(F.col("d.Day.HasPrecipitation")).alias("precipitation")
    )


def nested_value_or_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = src.day_records(read_table(spark, data_dir, "forecast_payloads"))
    return records.select(
        "payload_id", F.col("position").cast("int"), fx.nested_value_or_default(F.col("d.Day.Wind.Speed.Value")).alias("wind_speed")
    )


def payload_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = read_table(spark, data_dir, "forecast_payloads")
    return payloads.select("payload_id", fx.payload_key(F.col("provider_key"), F.col("days")).alias("payload_key"))


CONFORM_LOCATION_ID_SQL = """
SELECT p.payload_id, p.provider_key, l.location_id
FROM forecast_payloads p JOIN locations l ON p.provider_key = l.provider_key
"""

PAYLOAD_KEY_SQL = "SELECT payload_id, provider_key || '_' || CAST(days AS VARCHAR) AS payload_key FROM forecast_payloads"


# Day records of usable responses, in SQL, shared by the checks below.
RECORDS_SQL = """
WITH ok AS (
  SELECT payload_id, provider_key, days, json_extract(body, '$.DailyForecasts') AS daily
  FROM forecast_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.DailyForecasts')) = 'ARRAY'),
rec AS (
  SELECT payload_id, provider_key, days, CAST(i AS INTEGER) AS position, json_extract(daily, '$[' || i || ']') AS d
  FROM ok, range(0, 5) t(i) WHERE i < json_array_length(daily)),
flat AS (
  SELECT payload_id, provider_key, days, position, json_extract_string(d, '$.Date') AS date_text,
         CASE WHEN regexp_matches(substr(json_extract_string(d, '$.Date'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(json_extract_string(d, '$.Date'), 1, 10) AS DATE) END AS date,
         TRY_CAST(json_extract(d, '$.Temperature.Maximum.Value') AS DOUBLE) AS temperature,
         TRY_CAST(json_extract(d, '$.Temperature.Minimum.Value') AS DOUBLE) AS min_temp,
         TRY_CAST(json_extract(d, '$.Day.HasPrecipitation') AS BOOLEAN) AS has_precipitation,
         TRY_CAST(json_extract(d, '$.Day.Wind.Speed.Value') AS DOUBLE) AS wind
  FROM rec)
"""

FLATTEN_FORECAST_SQL = RECORDS_SQL + """
SELECT payload_id, position, provider_key, date, temperature, 50.0::DOUBLE AS humidity,
       CASE WHEN has_precipitation THEN 50.0 ELSE 0.0 END::DOUBLE AS precipitation, coalesce(wind, 0.0) AS wind_speed
FROM flat
"""

UNWRAP_FORECAST_PAYLOAD_SQL = RECORDS_SQL + """
SELECT payload_id, position, date_text, temperature AS max_temp, min_temp, has_precipitation, wind AS wind_speed FROM flat
"""

LOCAL_DATE_SQL = RECORDS_SQL + "SELECT payload_id, position, date_text, date AS local_date FROM flat"

PRECIPITATION_SCORE_SQL = RECORDS_SQL + """
SELECT payload_id, position, CASE WHEN has_precipitation THEN 50.0 ELSE 0.0 END::DOUBLE AS precipitation FROM flat
"""

NESTED_VALUE_OR_DEFAULT_SQL = RECORDS_SQL + "SELECT payload_id, position, coalesce(wind, 0.0) AS wind_speed FROM flat"

_CONFORMED_SQL = RECORDS_SQL + """,
conf AS (
  SELECT f.payload_id, f.position, l.location_id, f.date, f.temperature,
         CASE WHEN f.has_precipitation THEN 50.0 ELSE 0.0 END::DOUBLE AS precipitation, coalesce(f.wind, 0.0) AS wind_speed
  FROM flat f JOIN locations l ON f.provider_key = l.provider_key WHERE f.days = 5),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY payload_id, position) AS rn
                 FROM conf WHERE date IS NOT NULL) WHERE rn = 1)
"""

DEDUPE_FIRST_WINS_SQL = _CONFORMED_SQL + "SELECT location_id, date, payload_id, position, temperature FROM win"

LOAD_WEATHER_SQL = _CONFORMED_SQL + """
SELECT location_id, date, temperature, 50.0::DOUBLE AS humidity, precipitation, wind_speed,
       NOT EXISTS (SELECT 1 FROM weather w WHERE w.location_id = win.location_id AND w.date = win.date) AS new_weather,
       NOT EXISTS (SELECT 1 FROM weather_details d WHERE d.location_id = win.location_id AND d.date = win.date) AS new_details
FROM win
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.location_id = win.location_id AND w.date = win.date)
   OR NOT EXISTS (SELECT 1 FROM weather_details d WHERE d.location_id = win.location_id AND d.date = win.date)
"""

ASSIGN_SURROGATE_IDS_SQL = _CONFORMED_SQL + """
SELECT location_id, date,
       (SELECT coalesce(max(weather_id), 0) FROM weather) + row_number() OVER (ORDER BY payload_id, position, location_id) AS weather_id
FROM win
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.location_id = win.location_id AND w.date = win.date)
"""

ANTI_JOIN_EXISTING_SQL = RECORDS_SQL + """
SELECT f.payload_id, f.position, l.location_id, f.date
FROM flat f JOIN locations l ON f.provider_key = l.provider_key
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.location_id = l.location_id AND w.date = f.date)
"""

PENDING_FETCH_WORKLIST_SQL = RECORDS_SQL + """
SELECT location_id, provider_key, provider_key || '_5' AS payload_key FROM locations l
WHERE provider_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.provider_key = l.provider_key AND ok.days = 5)
ORDER BY location_id LIMIT 5
"""

LOAD_AUDIT_COUNTS_SQL = "WITH loaded AS (" + LOAD_WEATHER_SQL + "), records AS (" + _CONFORMED_SQL + """SELECT count(*) AS n FROM conf),
marks AS (
  SELECT 'weather' AS target, (SELECT count(*) FROM loaded WHERE new_weather) AS stored, (SELECT coalesce(max(weather_id), 0) FROM weather) AS mark
  UNION ALL
  SELECT 'weather_details', (SELECT count(*) FROM loaded WHERE new_details), (SELECT coalesce(max(id), 0) FROM weather_details))
SELECT target, n AS rows_read, stored AS rows_stored, CASE WHEN stored > 0 THEN mark + 1 END AS first_id,
       CASE WHEN stored > 0 THEN mark + stored END AS last_id
FROM marks, records
"""
