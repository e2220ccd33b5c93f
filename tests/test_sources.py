import html
import json
import os

from pyspark.sql import functions as F

from ecoledger import schemas, vocab
from ecoledger.plans import scrape
from ecoledger.plans.weather_load import load_weather
from ecoledger.session import new_run_dir
from ecoledger.sinks.csv import read_lines, write_counts_csv
from ecoledger.sinks.json_snapshots import read_snapshot, write_snapshot
from ecoledger.sources import forecast, html_pages
from ecoledger.sources.csv import read_counts_csv
from ecoledger.sources.documents import read_anomaly_documents, read_species_documents
from ecoledger.sources.forecast import read_forecast_cache
from ecoledger.sources.html_pages import extract_anomaly_html, extract_species_html
from ecoledger.streaming.weather_ingest import stream_weather_ingest
from ecoledger.tables import TableStore
from tests.conftest import rows_of


def _anomaly_page(rows, broken=()):
    body = ['<table><tr role="row"><th>Year</th><th>Anomaly</th></tr>']
    for i, (year, value) in enumerate(rows):
        if i in broken:
            body.append(f'<tr role="row"><td>{year}</td><td>{value}</td></tr>')
        else:
            body.append(f'<tr role="row"><td><a href="/y">\n {html.escape(year)} </a></td><td data-sortval="{html.escape(value)}">{value}&deg;C</td></tr>')
    return "<html><body>" + "".join(body) + "</table></body></html>"


def _card(title, subtitles, trend, category, scopes):
    subs = "".join(f'<p class="list-results__subtitle">{html.escape(s)}</p>' for s in subtitles)
    cat = f'<a class="species-category extra" title="{html.escape(category)}">X</a>' if category is not None else '<a class="species-category">X</a>'
    return (
        f'<li class="list-results__item"><h2 class="list-results__title">\n\t{html.escape(title)}\xa0</h2>{subs}'
        f'<span class="species-population"> {trend} </span>{cat}<span class="species-assessment">{html.escape(scopes)}</span></li>'
    )


def test_anomaly_pages_round_trip(spark):
    rows = [("2025", "0.75"), ("2024", "n/a"), ("2023", "1.25")]
    pages = spark.createDataFrame(
        [
            (1, "https://example.test/series/africa/tavg?run=1", _anomaly_page(rows, broken=(1,))),
            (2, "https://example.test/series/globe/tavg?run=2", _anomaly_page(rows)),
            (3, "https://example.test/search?page=1", _anomaly_page(rows)),
            (4, "https://example.test/series/globe/tavg?run=3", "<html>Service unavailable</html>"),
        ],
        "page_id bigint, url string, html string",
    )
    accepted, rejected = extract_anomaly_html(pages)
    got = sorted(tuple(r) for r in accepted.collect())
    assert got == sorted(
        [(1, 1, "africa", "2025", "0.75"), (1, 3, "africa", "2023", "1.25")]
        + [(2, i + 1, "globe", y, v) for i, (y, v) in enumerate(rows)]
    )
    assert [(r.page_id, r.row_position) for r in rejected.collect()] == [(1, 2)]
    series = scrape.union_region_series(accepted).orderBy("seq").collect()
    assert [(r.seq, r.region, r.year) for r in series] == [
        (0, "globe", "2025"), (1, "globe", "2024"), (2, "globe", "2023"), (3, "africa", "2025"), (4, "africa", "2023")
    ]


def test_species_cards_last_card_wins_and_rejects_are_kept(spark):
    # Made-up species cards for the test.
    page1 = "<ul>" + _card("Marsh Owl", ["Aves", "Exemplum palustre"], "Decreasing", "Endangered", "Global, Europe") + _card(
        "No Subtitle", [], "Stable", "Vulnerable", "Africa"
    ) + _card("Reed Frog", ["Amphibia", "Exemplum rana"], "Stable", None, "Europe") + "</ul>"
    page2 = "<ul>" + _card("Marsh Owl & kin", ["Aves", "Exemplum palustre"], "Stable", "Least Concern", "Pan-Africa") + "</ul>"
    pages = spark.createDataFrame(
        [(1, "https://example.test/search?page=1", page1), (2, "https://example.test/search?page=2", page2)],
        "page_id bigint, url string, html string",
    )
    records, rejected = extract_species_html(pages)
    assert [tuple(r) for r in records.collect()] == [
        ("Exemplum palustre", 1, 1, "Marsh Owl & kin", "Stable", "Least Concern", "Pan-Africa")
    ]
    assert sorted((r.page_id, r.card_position) for r in rejected.collect()) == [(1, 2), (1, 3)]


def test_anomaly_documents_keep_order_across_files(spark):
    root = new_run_dir(spark, "test-docs")
    os.makedirs(root)
    with open(f"{root}/a-0.json", "w") as f:
        json.dump([["globe", "2024", "1.29"], ["AFRICA", " 2023", "n/a"]], f)
    with open(f"{root}/a-1.json", "w") as f:
        json.dump([["europe", "2022*", ""]], f)
    with open(f"{root}/a-2.json", "w") as f:
        f.write('{"not": "an array"}')
    got = [tuple(r) for r in read_anomaly_documents(spark, root).orderBy("seq").collect()]
    assert got == [(0, "globe", "2024", "1.29"), (1, "AFRICA", " 2023", "n/a"), (2, "europe", "2022*", "")]
    assert read_anomaly_documents(spark, f"{root}/missing").count() == 0


def test_species_documents_first_position_last_values(spark):
    root = new_run_dir(spark, "test-docs")
    os.makedirs(root)
    attrs = lambda n: {"Common Name": n, "Population Status": None, "Red List Category": "Extinct", "Location": "Global"}
    with open(f"{root}/s-0.json", "w") as f:
        f.write('{"A": %s, "B": %s, "A": %s}' % (json.dumps(attrs("a1")), json.dumps(attrs("b")), json.dumps(attrs("a2"))))
    with open(f"{root}/s-1.json", "w") as f:
        f.write('{"C": %s, "B": %s}' % (json.dumps(attrs("c")), json.dumps(attrs("b2"))))
    got = [(r.position, r.scientific_name, r.common_name, r.population_status) for r in read_species_documents(spark, root).orderBy("position").collect()]
    assert got == [(0, "A", "a2", None), (1, "B", "b2", None), (2, "C", "c", None)]


def test_forecast_cache_reads_every_record_and_tolerates_corrupt_files(spark):
    root = new_run_dir(spark, "test-cache")
    os.makedirs(root)
    doc = {"900077_5": [{"Date": "2031-02-03T07:00:00-05:00", "Temperature": {"Maximum": {"Value": 22.0}}, "Day": {"HasPrecipitation": True}}] * 6}
    with open(f"{root}/c-0.json", "w") as f:
        json.dump(doc, f)
    with open(f"{root}/c-1.json", "w") as f:
        f.write('{"900077_5": [')
    rows = read_forecast_cache(spark, root).collect()
    assert len(rows) == 6 and {r.provider_key for r in rows} == {"900077"} and {r.days for r in rows} == {5}
    assert rows[0].wind_speed is None and rows[0].has_precipitation is True
    assert read_forecast_cache(spark, f"{root}/missing").count() == 0


def test_counts_csv_quotes_and_reads_back_by_header(spark):
    counts = spark.createDataFrame(
        [("globe", "Least Concern", 3, 0, 2), ('odd, "name"', "Extinct", 1, 9, 8), ("europe", "Endangered", 2, 2, 5)],
        "region string, red_list_category string, species_count bigint, geo_key bigint, red_list_key bigint",
    )
    path = new_run_dir(spark, "test-csv")
    write_counts_csv(counts, path)
    write_counts_csv(counts, path)
    raw = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], "rb").read()
    assert raw.startswith(b"Region,Red List Name,Species Count\r\nglobe,Least Concern,3\r\n")
    assert b'"odd, ""name""",Extinct,1\r\n' in raw
    assert [r.line for r in read_lines(spark, path).orderBy("line_no").collect()][0] == "Region,Red List Name,Species Count"
    back = [tuple(r) for r in read_counts_csv(spark, path).orderBy("line_no").collect()]
    assert back == [(1, "globe", "Least Concern", 3), (2, "europe", "Endangered", 2), (3, 'odd, "name"', "Extinct", 1)]


def test_json_snapshot_round_trip(spark, sf001):
    for table, schema in (("forecast_payloads", schemas.FORECAST_PAYLOADS), ("species_assessments", None)):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        path = new_run_dir(spark, "test-snapshot")
        write_snapshot(rows, path)
        back = read_snapshot(spark, path, schema or rows.schema)
        assert rows_of(back) == rows_of(rows)


def test_stream_equals_batch_and_restarts_without_repeats(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/forecast_payloads.parquet")
    locations = spark.read.parquet(f"{sf001}/locations.parquet")
    run = new_run_dir(spark, "test-stream")
    bounds = [0, 80, 160, 10**9]
    for lo, hi in zip(bounds, bounds[1:]):
        payloads.where((F.col("payload_id") >= lo) & (F.col("payload_id") < hi)).coalesce(1).write.mode("append").parquet(
            f"{run}/landed-{lo}"
        )

    def fresh_store(label):
        store = TableStore(spark, new_run_dir(spark, label))
        for name in ("weather", "weather_details"):
            store.seed(name, spark.read.parquet(f"{sf001}/{name}.parquet"), schemas.LOCATION_STORE[name])
        return store

    streamed = fresh_store("test-stream-store")
    landing = f"{run}/landing"
    for lo in bounds[:2]:
        spark.read.parquet(f"{run}/landed-{lo}").coalesce(1).write.mode("append").parquet(landing)
    stream_weather_ingest(spark, landing, streamed, locations, f"{run}/checkpoint", f"{run}/out")
    spark.read.parquet(f"{run}/landed-{bounds[2]}").coalesce(1).write.mode("append").parquet(landing)
    out = stream_weather_ingest(spark, landing, streamed, locations, f"{run}/checkpoint", f"{run}/out")
    again = stream_weather_ingest(spark, landing, streamed, locations, f"{run}/checkpoint", f"{run}/out")

    batch_store = fresh_store("test-batch-store")
    batch = load_weather(spark, batch_store, payloads, locations).rows
    cols = ["location_id", "date", "temperature", "humidity", "precipitation", "wind_speed", "new_weather", "new_details"]
    out_rows = rows_of(out)
    assert out_rows == rows_of(batch.select(*cols))
    assert rows_of(again) == out_rows
    assert rows_of(streamed.read("weather").drop("weather_id")) == rows_of(batch_store.read("weather").drop("weather_id"))
    stored = rows_of(streamed.read("weather")), rows_of(streamed.read("weather_details"))
    # A lost checkpoint replays every batch: published plans are reused and nothing is stored twice.
    replayed = stream_weather_ingest(spark, landing, streamed, locations, f"{run}/checkpoint-lost", f"{run}/out")
    assert rows_of(replayed) == out_rows
    assert (rows_of(streamed.read("weather")), rows_of(streamed.read("weather_details"))) == stored


def test_status_matrix_takes_the_later_count_and_fills_zero(spark):
    from ecoledger.plans.assessments import status_matrix

    counts = spark.createDataFrame(
        [(1, "globe", "Endangered", 3), (2, "globe", "Endangered", 5), (3, "africa", "Extinct", 1), (4, "africa", "Not Evaluated", 9)],
        "line_no bigint, region string, red_list_category string, species_count bigint",
    )
    rows = [tuple(r) for r in status_matrix(counts).collect()]
    assert rows == [("africa", 0, 0, 0, 0, 0, 0, 1), ("globe", 0, 0, 0, 5, 0, 0, 0)]


def test_bodies_with_trailing_text_or_single_quotes_are_not_json(spark):
    good = '{"DailyForecasts": [{"Date": "2031-02-03T07:00:00-05:00"}]}'
    bodies = [good, good + " xx", good.replace('"', "'"), good + "," + good, "[" + good + "]"]
    bodies += [good + "] xx", good + "]", good[:-3] + ', "Temperature": {"Maximum": {"Value": NaN}}}]}']
    rows = spark.createDataFrame([(i, 200, 5, b) for i, b in enumerate(bodies)], "payload_id long, http_status int, days int, body string")
    assert [r.payload_id for r in forecast.unwrap_forecast_payload(rows).collect()] == [0]


def test_a_list_inside_a_species_card_does_not_end_it():
    card = (
        '<li class="list-results__item"><ul><li>made up</li></ul><h2 class="list-results__title">Name</h2>'
        '<p class="list-results__subtitle">Latin name</p></li>'
    )
    parser = html_pages._SpeciesCards()
    parser.feed(card)
    assert [c["title"] for c in parser.cards] == ["Name"]


def test_series_order_holds_for_large_page_ids(spark):
    big = (1 << 40) + 5
    rows = [(big, 1, "globe", 2000, 0.3), (big, 0, "globe", 1999, 0.2), (1, 0, "africa", 1990, 0.1), (2, 0, "globe", 1998, 0.1)]
    frame = spark.createDataFrame(rows, "page_id long, row_position int, region string, year int, anomaly double")
    got = [(r.region, r.year) for r in sorted(scrape.union_region_series(frame).collect())]
    regions = [r for r in vocab.REGIONS if r in ("globe", "africa")]
    want = {"globe": [("globe", 1998), ("globe", 1999), ("globe", 2000)], "africa": [("africa", 1990)]}
    assert got == [x for r in regions for x in want[r]]
