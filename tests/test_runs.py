"""Runs on lasting stores: what they return, what they store, and what a repeated or failed run leaves."""

import glob
from collections import defaultdict

import duckdb
import pytest

from ecoledger import schemas, vocab
from ecoledger.functions.encode import classify_scope
from ecoledger.plans import climate_load, forecasts, runs, scrape, upkeep, weather_load
from ecoledger.session import new_run_dir
from ecoledger.tables import TableStore, open_store
from tests.conftest import normalise, rows_of


def folder_lines(path):
    return [line for file in sorted(glob.glob(f"{path}/part-*")) for line in open(file, encoding="utf-8").read().splitlines()]


def test_a_second_report_run_stores_nothing_and_repeats_the_rest(spark, sf001):
    store_dir = new_run_dir(spark, "test-reports")
    first = runs.report_run_job(spark, sf001, store_dir).collect()
    reports = {name: folder_lines(f"{store_dir}/reports/{name}") for name in (
        runs.STATS_REPORT, runs.LATEST_REPORT, runs.COUNTS_REPORT, runs.MATRIX_REPORT
    )}
    again = runs.report_run_job(spark, sf001, store_dir).collect()
    assert sum(r.new_days for r in first) == weather_load.load_weather_job(spark, sf001).where("new_weather").count() > 0
    assert all(r.new_days == 0 for r in again)
    assert sorted(normalise(r[:-1]) for r in first) == sorted(normalise(r[:-1]) for r in again)
    assert {name: folder_lines(f"{store_dir}/reports/{name}") for name in reports} == reports
    assert len(reports[runs.STATS_REPORT]) == len(first) + 2
    assert reports[runs.COUNTS_REPORT][0] == "Region,Red List Name,Species Count"
    assert reports[runs.MATRIX_REPORT][0].split(",") == ["region", *vocab.MATRIX_COLUMNS]
    loads = TableStore(spark, store_dir).read("load_reports").where("target = 'weather'").orderBy("reported_at").collect()
    assert [r.rows_stored for r in loads] == [sum(r.new_days for r in first), 0]


def test_species_temperature_run_matches_a_plain_count(spark, sf001):
    store_dir = new_run_dir(spark, "test-region-run")
    found = rows_of(runs.species_temperature_run_job(spark, sf001, store_dir))
    assert rows_of(runs.species_temperature_run_job(spark, sf001, store_dir)) == found

    anomalies = {}
    for r in climate_load.cast_anomaly(scrape.union_region_series_job(spark, sf001)).where("not rejected").orderBy("seq").collect():
        anomalies.setdefault((r.region.lower(), r.year), r.anomaly)
    counts = defaultdict(int)
    for r in scrape.extract_species_html_job(spark, sf001).withColumn("geo_key", classify_scope("scope")).collect():
        if r.red_list_category in vocab.MATRIX_CATEGORIES:
            counts[vocab.REGIONS[r.geo_key], r.red_list_category] += 1
    expected = []
    for (region, category), n in counts.items():
        recent = [a for (name, year), a in anomalies.items() if name == region.lower() and year >= 2020]
        expected.append(normalise((region, category, n, sum(recent) / len(recent) if recent else None)))
    assert found == sorted(expected, key=repr)
    store = TableStore(spark, store_dir)
    assert store.read("species").count() == scrape.extract_species_html_job(spark, sf001).count()
    assert all(store.exists(t) for t in ("refused_rows", "refused_values", "refused_cards", "red_list_cat", "noaa_regions"))


def test_corrections_change_only_their_rows_and_survive_later_ones(spark, sf001, monkeypatch):
    store_dir = new_run_dir(spark, "test-corrections")
    before = {r.weather_id: r for r in open_store(spark, sf001, store_dir).read("weather").collect()}
    switch = TableStore.switch
    with monkeypatch.context() as patch:

        def fail(self, *args):
            raise OSError("made-up failure before the switch")

        patch.setattr(TableStore, "switch", fail)
        with pytest.raises(OSError):
            forecasts.correct_stored_weather_job(spark, sf001, store_dir)
    assert TableStore.switch is switch
    assert {r.weather_id: r for r in open_store(spark, sf001, store_dir).read("weather").collect()} == before

    changes = {r.weather_id: r for r in forecasts.correct_stored_weather_job(spark, sf001, store_dir).collect()}
    assert changes and forecasts.correct_stored_weather_job(spark, sf001, store_dir).count() == 0
    weather_load.load_weather_job(spark, sf001, store_dir)
    after = {r.weather_id: r for r in open_store(spark, sf001, store_dir).read("weather").collect()}
    for weather_id, row in before.items():
        change = changes.get(weather_id, row)
        assert after[weather_id] == type(row)(**{**row.asDict(), "temperature": change.temperature, "precipitation": change.precipitation})
    # A second correction keeps the first, and replacing the table merges both.
    store = open_store(spark, sf001, store_dir)
    one = min(set(before) - set(changes))
    store.correct("weather", "weather_id", store.read("weather").where(f"weather_id = {one}").selectExpr("* except (humidity)", "1.5D as humidity"))
    changed = {**after, one: type(after[one])(**{**after[one].asDict(), "humidity": 1.5})}
    assert {r.weather_id: r for r in store.read("weather").collect()} == changed
    store.replace_all({"weather": store.read("weather")})
    assert {r.weather_id: r for r in open_store(spark, sf001, store_dir).read("weather").collect()} == changed


def test_conformed_names_need_no_second_run(spark):
    store = TableStore(spark, new_run_dir(spark, "test-names"))
    # Made-up species for the test.
    rows = [(1, "Marsh  owl", 1), (2, "marsh owl", 1), (3, "Marsh Owl ", 2), (4, "Marsh Owl", 3), (5, " ", 1), (6, None, 1), (7, "Reed Frog", 1)]
    store.seed("species", spark.createDataFrame([(i, n, None, None, city) for i, n, city in rows], schemas.SPECIES), schemas.SPECIES)
    changes = {r.id: (r.new_name, r.removed) for r in upkeep.conform_species_names(spark, store).collect()}
    assert changes == {1: ("Marsh Owl", False), 2: ("Marsh Owl", True), 3: ("Marsh Owl", False)}
    stored = {r.id: r.common_name for r in store.read("species").collect()}
    assert stored == {1: "Marsh Owl", 3: "Marsh Owl", 4: "Marsh Owl", 5: " ", 6: None, 7: "Reed Frog"}
    assert upkeep.conform_species_names(spark, store).count() == 0
