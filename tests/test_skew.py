"""One key holding a third of all rows: results equal brute-force window
versions, and the plans combine map-side before shuffling."""

import contextlib
import datetime as dt
import io

from pyspark.sql import Window
from pyspark.sql import functions as F

from ecoledger.operators.dedupe import first_wins
from tests.conftest import rows_of


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_first_wins_with_a_hot_key(spark):
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997 + 1).alias("k"),
        (F.lit(100000) - F.col("id")).alias("p"),
        (F.col("id") % 5).cast("int").alias("pos"),
        F.col("id").cast("string").alias("v"),
    )
    got = first_wins(rows, ["k"], ["p", "pos"], ["v"])
    w = Window.partitionBy("k").orderBy("p", "pos")
    brute = rows.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("k", "p", "pos", "v")
    assert rows_of(got) == rows_of(brute)
    assert "partial_min" in _plan(got)
