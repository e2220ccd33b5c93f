"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.tables import Steps


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, longs).

    The root is the smallest node reachable. Each step points a node's
    neighbours at the smallest of them, once for larger and once for smaller
    neighbours; the number of steps grows with the logarithm of the graph's
    size. Steps are written to the shared run folder, so a lost executor costs
    one step at most; only the last one is kept. Loops and repeated links don't matter; null ends are
    ignored, and no links give no rows.
    """
    steps = Steps(spark, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = steps.write("0", links)
    state, step = None, 0
    while state != (state := links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()):
        step += 1
        links = steps.write(str(step), _small_star(_large_star(links)))
        steps.remove(str(step - 1))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node among it and its neighbours."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node, and its smaller neighbours, at the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(lowest.select("a", "m")).distinct()
