import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ecoledger import schemas
from ecoledger.plans import climate_load, species_load, weather_load
from ecoledger.plans import assessments as asm
from ecoledger.session import new_run_dir
from ecoledger.tables import TableStore
from tests.conftest import rows_of
from tests.test_operators import CITIES, MEMBERS

T0 = dt.datetime(2030, 1, 1, 0, 0)


def _day(date, high, wet=None, wind=None):
    day = {"Icon": 1}
    if wet is not None:
        day["HasPrecipitation"] = wet
    if wind is not None:
        day["Wind"] = {"Speed": {"Value": wind}}
    return {"Date": f"{date}T07:00:00+10:00", "Temperature": {"Maximum": {"Value": high}, "Minimum": {"Value": 1.0}}, "Day": day}


def _body(days):
    return json.dumps({"Headline": {"Text": "made up for the test"}, "DailyForecasts": days})


def _payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST_PAYLOADS)


def _store(spark, tables):
    store = TableStore(spark, new_run_dir(spark, "test-store"))
    for name, schema in schemas.LOCATION_STORE.items():
        store.seed(name, spark.createDataFrame(tables.get(name, []), schema), schema)
    return store


def _locations(spark, keys):
    return spark.createDataFrame(
        [(i, f"City {i}", key) for i, key in keys], "location_id bigint, city_name string, provider_key string"
    )


def test_weather_load_first_arrival_wins_and_rerun_adds_nothing(spark):
    days = [_day(f"2030-01-0{i}", 10.0 + i, wet=i % 2 == 0, wind=None if i == 2 else 5.0) for i in range(1, 8)]
    payloads = _payloads(
        spark,
        [
            (1, "k1", 5, 200, T0 + dt.timedelta(hours=5), _body(days[:6])),  # sixth entry is past the limit
            (2, "k1", 5, 200, T0, _body([_day("2030-01-01", 99.0)])),  # arrived late, loses to payload 1
            (3, "k1", 5, 500, T0, '{"Message": "error"}'),
            (4, "k1", 5, 200, T0, '{"DailyForecasts": [{"Date": "2030-01-09'),  # truncated
            (5, "k1", 1, 200, T0, _body([_day("2030-01-08", 1.0)])),  # one-day request
            (6, "zz", 5, 200, T0, _body([_day("2030-01-08", 1.0)])),  # unknown key
        ],
    )
    locations = _locations(spark, [(1, "k1"), (2, "k1"), (3, None)])
    store = _store(
        spark,
        {
            "weather": [(7, 1, dt.date(2030, 1, 1), 0.0, 50.0, 0.0)],
            "weather_details": [(3, 2, dt.date(2030, 1, 2), 0.0)],
        },
    )
    result = weather_load.load_weather(spark, store, payloads, locations)
    rows = {(r.location_id, r.date.day): r for r in result.rows.collect()}
    assert len(rows) == 10  # 2 cities x 5 days; each stored key is missing from the other table
    assert rows[(1, 1)].new_details and not rows[(1, 1)].new_weather
    assert rows[(2, 2)].new_weather and not rows[(2, 2)].new_details
    assert rows[(2, 1)].temperature == 11.0
    assert rows[(1, 2)].wind_speed == 0.0 and rows[(1, 2)].precipitation == 50.0
    weather = store.read("weather").collect()
    assert sorted(r.weather_id for r in weather) == list(range(7, 17))
    assert result.stored == {"weather": 9, "weather_details": 9}
    again = weather_load.load_weather(spark, store, payloads, locations)
    assert again.stored == {"weather": 0, "weather_details": 0}


def test_stored_days_and_cities_stay_off_the_driver(spark, capsys):
    store = _store(spark, {"weather": [(7, 1, dt.date(2030, 1, 1), 0.0, 50.0, 0.0)]})
    payloads = _payloads(spark, [(1, "k1", 5, 200, T0, _body([_day("2030-01-01", 9.0)]))])
    records = weather_load.conformed_records(payloads, _locations(spark, [(1, "k1")]))
    weather_load.pending_rows(records, store.read("weather"), store.read("weather_details")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_capped_drain_converges_to_one_uncapped_load(spark):
    days = [_day(f"2030-02-{d:02d}", float(d)) for d in range(1, 6)]
    payloads = _payloads(spark, [(i, f"k{i % 7}", 5, 200, T0, _body(days)) for i in range(1, 15)])
    locations = _locations(spark, [(i, f"k{i % 7}") for i in range(1, 13)])
    drained = _store(spark, {})
    runs = [tuple(r) for r in weather_load.drain_weather_loads(spark, drained, payloads, locations).collect()]
    whole = _store(spark, {})
    weather_load.load_weather(spark, whole, payloads, locations)
    total = whole.read("weather").count()
    assert total == 12 * 5
    assert runs == [(1, 25), (2, 25), (3, 10), (4, 0)]
    assert rows_of(drained.read("weather")) == rows_of(whole.read("weather"))
    assert rows_of(drained.read("weather_details")) == rows_of(whole.read("weather_details"))


def _jobs_of(spark, drain):
    tracker = spark.sparkContext.statusTracker()
    before = max(tracker.getJobIdsForGroup(), default=-1)
    assert drain().count() > 100
    return max(tracker.getJobIdsForGroup()) - before


def test_runs_of_a_weather_drain_need_no_jobs_of_their_own(spark):
    days = [_day(f"2030-02-{d:02d}", 1.0) for d in range(1, 6)]
    payloads = _payloads(spark, [(i, f"k{i}", 5, 200, T0, _body(days)) for i in range(1, 25)])
    locations = _locations(spark, [(i, f"k{i}") for i in range(1, 25)])
    store = _store(spark, {})
    assert _jobs_of(spark, lambda: weather_load.drain_weather_loads(spark, store, payloads, locations, max_rows=1)) < 120
    assert store.read("weather").count() == store.read("weather_details").count() == 120


def test_interrupted_turns_leave_whole_ones_and_can_be_replaced(spark, monkeypatch):
    store = TableStore(spark, new_run_dir(spark, "test-turns"))
    rows = spark.createDataFrame([(i // 2 + 1, i) for i in range(8)], "turn int, id bigint")
    reach = TableStore._reach

    def fail_at_third(self, path_of, system, folder, number):
        assert sorted(r.id for r in store.read("one").collect()) == list(range(2 * number - 2))
        if number == 3:
            raise OSError("made up for the test")
        reach(self, path_of, system, folder, number)

    monkeypatch.setattr(TableStore, "_reach", fail_at_third)
    with pytest.raises(OSError):
        store.append_in_turns({"one": rows, "other": rows.where("turn <> 2")}, "turn")
    assert sorted(r.id for r in store.read("one").collect()) == [0, 1, 2, 3]
    assert sorted(r.id for r in store.read("other").collect()) == [0, 1]
    store.replace_all({"one": store.read("one").where("id > 0")})
    assert sorted(r.id for r in store.read("one").collect()) == [1, 2, 3]


def _series(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, region string, year string, anomaly string")


def test_climate_cap_tests_only_between_source_rows(spark):
    members = spark.createDataFrame(MEMBERS, "region string, location_id bigint")
    series = _series(spark, [(0, "globe", "2024", "1.2"), (1, "globe", "2023", "1.1"), (2, "globe", "2022", "n/a"), (3, "globe", "2021", "0.9")])
    store = _store(spark, {})
    sizes = []
    for _ in range(3):
        batch, refused, _ = climate_load.load_climate(spark, store, series, members, max_rows=25)
        sizes.append(batch.count())
    assert sizes == [40, 20, 0]
    assert [r.seq for r in refused.collect()] == [2]


def test_climate_smallest_seq_wins(spark):
    members = spark.createDataFrame([("africa", 4)], "region string, location_id bigint")
    series = _series(spark, [(0, "africa", "2024", "1.00"), (1, "africa", "2024", "1.02"), (2, "AFRICA", "2023", "1.0")])
    batch, _, _ = climate_load.load_climate(spark, _store(spark, {}), series, members)
    assert [(r.year, r.temp_anomaly, r.seq) for r in batch.collect()] == [(2024, 1.0, 0)]


def _assessments(spark, rows):
    return spark.createDataFrame(
        rows,
        "seq bigint, scientific_name string, common_name string, taxon_class string, population_trend string, "
        "red_list_category string, assessment_scopes string",
    )


def test_species_cap_cuts_part_way_and_null_names_all_stay(spark):
    locations = spark.createDataFrame(CITIES, "location_id bigint, city_name string")
    members = spark.createDataFrame(MEMBERS, "region string, location_id bigint")
    # Made-up species for the test.
    rows = _assessments(
        spark,
        [
            (0, "Exemplum alpha", "Marsh Owl", "Aves", "Stable", "Endangered", "Global"),
            (1, "Exemplum beta", "Reed Frog", "Amphibia", "Stable", "Vulnerable", "Global, Europe"),
        ],
    )
    store = _store(spark, {})
    sizes = [species_load.load_species_locations(spark, store, rows, locations, members, max_rows=25)[0].count() for _ in range(3)]
    assert sizes == [25, 15, 0]
    nulls = _assessments(spark, [(0, "a", None, None, None, None, "Port Calder"), (1, "b", None, None, None, None, "Port Calder")])
    store = _store(spark, {})
    batch, _ = species_load.load_species_locations(spark, store, nulls, locations, members)
    assert batch.count() == 2
    batch, _ = species_load.load_species_locations(spark, store, nulls, locations, members)
    assert batch.count() == 2


def test_offset_drain_reads_every_position_once(spark):
    series = spark.range(404).select(
        F.col("id").alias("seq"),
        F.lit("AFRICA").alias("region"),
        (F.lit(2024) - F.col("id") % 101).cast("string").alias("year"),
        F.when(F.col("id") == 30, F.lit("n/a")).otherwise(F.lit("0.5")).alias("anomaly"),
    )
    assessments = _assessments(spark, [(i, f"sp{i % 30}", f"name {i}", "Aves", "Stable", "Extinct", "Europe") for i in range(40)])
    store = TableStore(spark, new_run_dir(spark, "test-region-store"))
    report = species_load.drain_offset_loads(spark, store, series, assessments).orderBy("source", "run").collect()
    anomalies = [(r.rows_read, r.rows_stored) for r in report if r.source == "anomalies"]
    assert anomalies[:16] == [(25, 25)] + [(25, 24)] + [(25, 25)] * 14
    assert anomalies[16:] == [(4, 4), (0, 0)]
    species = [r.rows_stored for r in report if r.source == "species"]
    assert species == [25, 5, 0]
    stored = store.read("noaa_yearly_data")
    assert stored.count() == 403 and stored.agg(F.max("id")).first()[0] == 404
    assert set(r.region_id for r in stored.select("region_id").distinct().collect()) == {1}
    assert sorted(r.id for r in store.read("species").collect()) == list(range(1, 31))


def test_runs_of_an_offset_drain_need_no_jobs_of_their_own(spark):
    series = _series(spark, [(i, "globe", "2024", "1.2") for i in range(100)])
    assessments = _assessments(spark, [(i, f"sp{i}", None, None, None, None, None) for i in range(100)])
    store = TableStore(spark, new_run_dir(spark, "test-region-store"))
    assert _jobs_of(spark, lambda: species_load.drain_offset_loads(spark, store, series, assessments, n=1)) < 120


def test_ensure_tables_keeps_rows_and_is_idempotent(spark):
    store = TableStore(spark, new_run_dir(spark, "test-ensure"))
    store.seed("species", spark.createDataFrame([(1, "a", None, None, 3)], schemas.SPECIES), schemas.SPECIES)
    first = {r.table_name: r.row_count for r in weather_load.ensure_tables(store).collect()}
    second = {r.table_name: r.row_count for r in weather_load.ensure_tables(store).collect()}
    assert first == second == {"weather": 0, "weather_details": 0, "species": 1, "climate": 0}


def test_entries_number_by_first_appearance(spark):
    rows = _assessments(
        spark,
        [
            (0, "A", "x", None, None, "Extinct", "Europe"),
            (1, "B", "y", None, None, None, None),
            (2, "A", "x2", None, "Stable", "Least Concern", "Pan-Africa"),
        ],
    )
    got = {r.species: (r.id, r.common_name, r.red_list_key, r.geo_key, r.population_status_key) for r in asm.entries(rows).collect()}
    assert got == {"A": (1, "x2", 2, 1, 1), "B": (2, "y", 0, 0, 0)}


def test_a_second_climate_load_repeats_no_rejects(spark):
    store = TableStore(spark, new_run_dir(spark, "rejects-test"))
    store.create("climate", schemas.CLIMATE)
    series = spark.createDataFrame([(0, "globe", "2001", "0.5"), (1, "globe", "soon", "0.5")], "seq long, region string, year string, anomaly string")
    members = spark.createDataFrame(MEMBERS, "region string, location_id bigint")
    for _ in range(2):
        climate_load.load_climate(spark, store, series, members)
    assert [r.seq for r in store.read("climate_rejects").collect()] == [1]
