from pyspark.sql import Window
from pyspark.sql import functions as F

from ecoledger.operators import conform, ids
from ecoledger.operators.dedupe import first_wins, last_values_first_position

# City names made up for the tests; two of them contain "San".
CITIES = [
    (1, "Alderwick"), (2, "Bramholt"), (3, "Port Calder"), (4, "Dunmere"), (5, "Eastvale"),
    (6, "Fernhollow"), (7, "Granby Cross"), (8, "Hollin Bay"), (9, "Ironford"), (10, "Juniper Flats"),
    (11, "Kestrel Point"), (12, "Lowmarsh"), (13, "Mirefield"), (14, "San Orvello"), (15, "Northwold"),
    (16, "Oakhaven"), (17, "Pellamy"), (18, "Santorra"), (19, "Tarnbrook"), (20, "Umberley"),
]
MEMBERS = [("globe", i) for i in range(1, 21)] + [("africa", 4), ("africa", 8), ("africa", 20), ("africa", 8)] + [
    ("gulfOfAmerica", i) for i in (2, 5, 9, 11, 18)
]


def test_dense_ids_match_a_global_row_number_across_buckets(spark):
    rows = spark.createDataFrame([(k, p) for k in range(0, 50, 3) for p in (2, 0, 1)], "k bigint, p int")
    got = ids.assign_dense_ids(rows, ["k", "p"], start=100, id_column="id", bucket_width=4)
    want = rows.withColumn("id", F.row_number().over(Window.orderBy("k", "p")) + 100)
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_total_is_exclusive(spark):
    rows = spark.createDataFrame([(i, w) for i, w in enumerate([3, 0, 5, 1, 2, 7])], "k bigint, w bigint")
    got = {r.k: r.before for r in ids.running_total(rows, ["k"], "w", "before", bucket_width=2).collect()}
    assert got == {0: 0, 1: 3, 2: 3, 3: 8, 4: 9, 5: 11}


def test_high_water_mark_of_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "id bigint")
    assert ids.stored_max(empty) == 0


def test_first_wins_ignores_later_arrivals(spark):
    rows = spark.createDataFrame([(1, 5, 0, "late"), (1, 2, 1, "first"), (1, 2, 3, "second"), (2, 9, 0, "only")], "k int, p int, pos int, v string")
    got = {r.k: r.v for r in first_wins(rows, ["k"], ["p", "pos"], ["v"]).collect()}
    assert got == {1: "first", 2: "only"}


def test_last_values_keep_first_position_and_null_overrides(spark):
    rows = spark.createDataFrame([(0, "A", "x"), (1, "B", "y"), (2, "A", None)], "seq bigint, name string, v string")
    got = {r.name: (r.first_seq, r.last_seq, r.v) for r in last_values_first_position(rows, "name", "seq", ["v"]).collect()}
    assert got == {"A": (0, 2, None), "B": (1, 1, "y")}


def test_scope_resolution_rules(spark):
    locations = spark.createDataFrame(CITIES, "location_id bigint, city_name string")
    members = spark.createDataFrame(MEMBERS, "region string, location_id bigint")
    scopes = ["Global", "Pan-Africa", "Eastern Africa", "Mediterranean", "Europe", "Gulf of America", "Persian Gulf", "San", "", "Port Calder"]
    assessments = spark.createDataFrame(
        [(i, s) for i, s in enumerate(scopes)] + [(len(scopes), None)], "seq bigint, assessment_scopes string"
    )
    out = conform.resolve_assessment_locations(spark, assessments, locations, members).collect()
    by_scope = {}
    for r in out:
        by_scope.setdefault(r.scope, set()).add((r.location_id, r.matched_by))
    assert by_scope["Global"] == {(i, "alias") for i in range(1, 21)}
    assert by_scope["Pan-Africa"] == {(4, "alias"), (8, "alias"), (20, "alias")}
    assert by_scope["Mediterranean"] == {(4, "alias"), (8, "alias"), (20, "alias")}
    assert by_scope["Gulf of America"] == {(i, "alias") for i in (2, 5, 9, 11, 18)}
    assert by_scope["Eastern Africa"] == {(None, "none")}
    assert by_scope["Europe"] == {(None, "none")}
    assert by_scope["Persian Gulf"] == {(None, "none")}
    assert by_scope["San"] == {(14, "name")}
    assert by_scope[""] == {(1, "name")}
    assert by_scope["Port Calder"] == {(3, "name")}
    assert by_scope[None] == {(None, "none")}
    assert len(out) == 20 + 3 + 3 + 5 + 1 + 1 + 1 + 1 + 1 + 1 + 1


def test_contains_matches_is_case_sensitive_and_literal(spark):
    locations = spark.createDataFrame([(1, "San Ilario"), (2, "Santerra"), (3, "san"), (4, "a.b")], "location_id bigint, city_name string")
    scopes = spark.createDataFrame([("San",), ("",), (".",), ("a.b",)], "scope string")
    got = sorted(tuple(r) for r in conform.contains_matches(scopes, locations).collect())
    assert got == sorted([("San", 1), ("San", 2), ("", 1), ("", 2), ("", 3), ("", 4), (".", 4), ("a.b", 4)])


def test_fan_out_counts_a_repeated_pair_once(spark):
    members = spark.createDataFrame(MEMBERS, "region string, location_id bigint")
    rows = spark.createDataFrame([(0, "africa"), (1, "AFRICA"), (2, "europe"), (3, " globe")], "seq bigint, region string")
    got = sorted((r.seq, r.location_id) for r in conform.fan_out_regions(rows, members).collect())
    assert got == [(0, 4), (0, 8), (0, 20)]


def test_seed_dimension_keeps_existing_labels(spark):
    from ecoledger.operators.dimensions import seed_dimension
    from ecoledger.session import new_run_dir
    from ecoledger.tables import TableStore

    store = TableStore(spark, new_run_dir(spark, "test-dimension"))
    assert seed_dimension(store, "noaa_regions", "region", ["globe", "africa"], base=0) == 2
    assert seed_dimension(store, "noaa_regions", "region", ["GLOBE", "africa", "europe"], base=0) == 1
    assert sorted(tuple(r) for r in store.read("noaa_regions").collect()) == [(0, "globe"), (1, "africa"), (2, "europe")]
    assert seed_dimension(store, "regions_by_label", "region", ["globe", "africa"], base=1, match_on="label") == 2
    assert seed_dimension(store, "regions_by_label", "region", ["globe", "africa"], base=1, match_on="label") == 0
