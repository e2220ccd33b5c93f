"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document's expected number of
copies is its source's target over its source's size; whole copies are taken as
they are, and the fractions are rounded so that the words taken stay on target:
two fractions at a time exchange words, in a random direction that keeps both
expectations, until one of them is 0 or 1. Small random groups are worked off in
parallel, and the one fraction left of each goes to the next level of a
reduction tree, until a source has a single one left. A source therefore misses
its target by half a document at most.

Everything runs as DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm.expressions import let, words_of
from ecoledger.llm.ordered_files import place, with_running_total
from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
GROUP_SIZE = 128
NEARLY = 1e-9


def cycled_weights(spark: SparkSession, sources: DataFrame, weights: tuple = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn, over sources by code point, null last."""
    path = new_run_dir(spark, "sources")
    order = [F.col("source").isNull(), F.col("source")]
    sources.withColumn("one", F.lit(1)).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    ranked = with_running_total(spark, path, spark.read.parquet(path).select("*", *place()), "one", "rank")
    return ranked.withColumn("weight", F.array(*map(F.lit, weights))[(F.col("rank") % len(weights)).cast("int")]).drop("one", "rank")


def with_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, from ``source_size`` and ``weight``.

    All sizes together are shared out by weight; no target exceeds
    ``max_repeats`` times its source's size, and what is cut off is shared
    among the others until none is above.
    """
    ceiling = F.col("source_size") * max_repeats
    level, capped = None, F.lit(False)
    while True:
        sums = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(capped, ceiling).otherwise(0)).alias("fixed"),
            F.sum(F.when(capped, 0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        last, level = level, (sums["all"] - sums["fixed"]) / sums["weight"] if sums["weight"] else level or 0.0
        if level == last or not sums["all"]:
            return sources.withColumn("target", F.least(ceiling.cast("double"), F.col("weight") * F.lit(float(level))))
        capped = ceiling < F.col("weight") * F.lit(float(level))


def _exchange(a: Column, b: Column) -> Column:
    """Let two fractions exchange words; the finished one (0 or 1) and the one that goes on."""
    drawn = (F.xxhash64(a["order"], b["order"]) / F.lit(2.0**64)) + 0.5

    def moved(d: Column) -> Column:
        to_a = drawn * (d["up"] + d["down"]) < d["down"]
        words = F.when(to_a, d["up"]).otherwise(-d["down"])
        pa, pb = a["p"] + words / a["size"], b["p"] - words / b["size"]
        return F.struct(pa.alias("a"), pb.alias("b"))

    def sorted_out(p: Column) -> Column:
        a_done = (p["a"] < NEARLY) | (p["a"] > 1 - NEARLY)
        return F.struct(
            F.when(a_done, a.withField("p", F.round(p["a"]))).otherwise(b.withField("p", F.round(p["b"]))).alias("done"),
            F.when(a_done, b.withField("p", p["b"])).otherwise(a.withField("p", p["a"])).alias("left"),
        )

    up = F.least(a["size"] * (1 - a["p"]), b["size"] * b["p"])
    down = F.least(b["size"] * (1 - b["p"]), a["size"] * a["p"])
    settled = (a["p"] < NEARLY) | (a["p"] > 1 - NEARLY)
    return F.when(settled, F.struct(a.withField("p", F.round(a["p"])).alias("done"), b.alias("left"))).otherwise(
        let(let(F.struct(up.alias("up"), down.alias("down")), moved), sorted_out)
    )


def _work_off(units: Column) -> Column:
    """Fold a group of fractions; ``done`` lists the finished ones, ``left`` is what remains."""
    first = F.struct(F.slice(units, 1, 0).alias("done"), units[0].alias("left"))

    def step(state: Column, unit: Column) -> Column:
        return let(
            _exchange(state["left"], unit),
            lambda x: F.struct(F.concat(state["done"], F.array(x["done"])).alias("done"), x["left"].alias("left")),
        )

    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), first, step)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    One row per distinct (``source``, ``doc_id``, ``size`` in words), with the
    number of such ``rows``, the ``copies`` taken of them together,
    ``source_size`` and ``target``. Reruns agree. Texts without words, null ones
    too, are never taken; null sources count as one source; an empty table gives
    no rows. Other columns are ignored.
    """
    folder = new_run_dir(spark, "mixing")
    sized = docs.select(
        docs[source].alias("source"), docs[id_column].alias("doc_id"),
        F.coalesce(F.size(words_of(docs[text])), F.lit(0)).cast("long").alias("size"),
    )
    counted = materialise(
        spark, sized.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows")), f"{folder}/sizes"
    )
    sources = counted.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("n_units")
    )
    targets = materialise(spark, with_targets(cycled_weights(spark, sources, weights), max_repeats), f"{folder}/targets")
    largest = targets.agg(F.max("n_units")).first()[0] or 0

    wanted = F.when(F.col("size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        counted.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "source_size", "target", "n_units", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("p"))
    )
    plain = ["source", "doc_id", "size", "rows", "source_size", "target", "whole", "p"]
    unit = F.struct(F.xxhash64("doc_id", "size").alias("order"), *plain)
    is_whole = (F.col("p") < NEARLY) | (F.col("p") > 1 - NEARLY)
    settled = [plan.where(is_whole).select(*plain)]
    units = plan.where(~is_whole).select("source", "n_units", unit.alias("unit"))
    level = 0
    while largest > 0:
        level += 1
        groups = F.ceil(F.col("n_units") / GROUP_SIZE)
        dealt = units.groupBy("source", groups.alias("n_units"), F.pmod(F.xxhash64("unit.order", F.lit(level)), groups).alias("group"))
        worked = dealt.agg(F.sort_array(F.collect_list("unit")).alias("units")).select("source", "n_units", _work_off(F.col("units")).alias("w"))
        worked = materialise(spark, worked, f"{folder}/level-{level}")
        settled.append(worked.select(F.explode("w.done").alias("u")).select("u.*").select(*plain))
        units = worked.select("source", "n_units", F.col("w.left").alias("unit"))
        largest = 0 if largest <= GROUP_SIZE else -(-largest // GROUP_SIZE)
    # One fraction a source is left; rounding it to the nearer side keeps the source within half a document.
    drawn = (F.col("p") >= 0.5).cast("double")
    if level:
        settled.append(units.select("unit.*").withColumn("p", drawn).select(*plain))
    result = settled[0]
    for rows in settled[1:]:
        result = result.union(rows)
    return result.withColumn("copies", (F.col("whole") + F.round("p")).cast("long")).drop("whole", "p")


def take_mix(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    key = F.struct(docs[id_column].alias("id"), F.xxhash64(*[docs[c] for c in docs.columns]).alias("hash"))
    # Rows travel whole, so that none of their columns can clash with those of the mix.
    keyed = docs.select(key.alias("key"), docs[text].alias("text"), docs[source].alias("source"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    mixed = mix_sources(spark, keyed.drop("row"), id_column="key")
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias("taken"), "copies")
    # Fully equal rows are one row here; their copies come back together.
    once = keyed.select("key", "row").dropDuplicates(["key"])
    joined = once.join(taken, once["key"] == taken["taken"])
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every landed document."""
    mixed = mix_sources(spark, read_table(spark, data_dir, "documents"))
    row = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    each = F.expr("copies div rows") + (F.col("row") <= F.col("copies") % F.col("rows")).cast("long")
    return mixed.withColumn("row", row).select("doc_id", "size", "source_size", "target", (each * F.col("size")).alias("taken"))
