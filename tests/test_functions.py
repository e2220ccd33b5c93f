import datetime as dt

from pyspark.sql import functions as F

from ecoledger.functions import casting, encode, forecast, text


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_text_removes_unicode_space_only_at_the_ends(spark):
    values = [" \tMarsh Owl \n", "   ", "Café Owl", None, "　Ibis "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(text.strip_text(F.col("v"))).collect()]
    assert once == ["Marsh Owl", "", "Café Owl", None, "Ibis"]
    twice = [r[0] for r in df.select(text.strip_text(text.strip_text(F.col("v")))).collect()]
    assert twice == once


def test_first_scope_splits_on_comma_space_only(spark):
    cases = {"Global, Europe": "Global", "Global,Europe": "Global,Europe", "": "", " Europe": " Europe"}
    for value, want in cases.items():
        assert _one(spark, text.first_scope, value) == want
    assert _one(spark, text.first_scope, None) is None


def test_normalise_scope_removes_plain_spaces(spark):
    assert _one(spark, lambda c: text.normalise_scope(text.first_scope(c)), "Gulf of America, Europe") == "gulfofamerica"
    assert _one(spark, text.normalise_scope, "Pan-Africa") == "pan-africa"
    assert _one(spark, text.normalise_scope, "a\tB c") == "a\tb c"


def test_classify_scope_follows_region_order(spark):
    expected = {
        "Global": 0,
        "Pan-Africa": 1,
        "Eastern Africa": 1,
        "Mediterranean": 0,
        "Europe": 2,
        "Gulf of America": 3,
        "Persian Gulf": 0,
        "San": 0,
        "": 0,
        "Europe, Africa": 2,
    }
    df = spark.createDataFrame([(k,) for k in expected] + [(None,)], "v string")
    got = dict(df.select("v", encode.classify_scope(F.col("v"))).collect())
    assert got == {**expected, None: 0}


def test_label_positions_default_to_zero(spark):
    df = spark.createDataFrame(
        [("Least Concern",), ("least concern",), ("Regionally Extinct",), ("",), (None,), ("Extinct",)], "v string"
    )
    assert [r[0] for r in df.select(encode.red_list_key(F.col("v"))).collect()] == [2, 0, 0, 0, 0, 8]


def test_region_id_ignores_case_but_not_spaces(spark):
    df = spark.createDataFrame([("AFRICA",), ("arctic",), (" globe",), ("gulfofamerica",)], "v string")
    assert [r[0] for r in df.select(encode.region_id_ignoring_case(F.col("v"))).collect()] == [1, None, None, 3]


def test_local_date_ignores_offset_and_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [("2030-01-02T07:00:00+10:00",), ("2030-02-30T07:00:00+00:00",), ("junk",), (None,)], "v string"
        )
        got = [r[0] for r in df.select(forecast.local_date(F.col("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2030, 1, 2), None, None, None]


def test_precipitation_score_and_nested_default(spark):
    df = spark.createDataFrame([(True, 3.5), (False, None), (None, None)], "wet boolean, wind double")
    rows = df.select(
        forecast.precipitation_score(F.col("wet")).alias("p"), forecast.nested_value_or_default(F.col("wind")).alias("w")
    ).collect()
    assert [(r.p, r.w) for r in rows] == [(50.0, 3.5), (0.0, 0.0), (0.0, 0.0)]


def test_payload_key_round_trips(spark):
    df = spark.createDataFrame([("10100000", 5), ("a_b", 10)], "k string, d int")
    keyed = df.select(forecast.payload_key(F.col("k"), F.col("d")).alias("key"))
    provider, days = forecast.split_payload_key(F.col("key"))
    assert [tuple(r) for r in keyed.select(provider, days).collect()] == [("10100000", 5), ("a_b", 10)]


def test_text_casts_never_fail(spark):
    df = spark.createDataFrame(
        [(" 2021", "1.29"), ("2021*", "n/a"), ("1999", ""), ("2000", "1.29°C"), ("\t2001 ", " -0.5 ")],
        "y string, a string",
    )
    rows = df.select(casting.text_to_int(F.col("y")), casting.text_to_double(F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [(2021, 1.29), (None, None), (1999, None), (2000, None), (2001, -0.5)]
