"""Secrets in documents: known shapes, and strings that look random.

Known shapes are assignments to secret-like names, access keys and long runs of
hexadecimal digits. Beyond those, long unbroken strings are put through a test
battery against the alphabet of the encoding they seem to use: a chi-squared
test that kinds of symbols are as frequent as chance makes them, a runs test and
a test of serial correlation. Strings for which randomness is rejected are
ordinary text. Rejections are controlled for false discoveries over the whole
corpus, separately for each encoding and length class, because short strings
give weaker evidence; whatever survives is reported as ``random``.

Everything runs as DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoledger.llm.expressions import let
from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
# A run that is too short has no later start that is long enough, so these find what
# taking every run and dropping the short ones would.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

FALSE_DISCOVERY_RATE = 0.1
# Shares of upper-case letters, lower-case letters, digits and other symbols in random strings.
ENCODINGS = {
    "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", (0, 6 / 16, 10 / 16, 0)),
    "base32": (r"^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567", (26 / 32, 0, 6 / 32, 0)),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (26 / 64, 26 / 64, 10 / 64, 2 / 64)),
}


# Matches are folded in blocks: appending to one growing list takes time with the square of its length.
BLOCK = 256
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def blocks_of(items: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK`` elements."""
    starts = lambda known: F.sequence(F.lit(1), F.greatest(F.size(known), F.lit(1)), F.lit(BLOCK))
    return let(items, lambda known: F.transform(starts(known), lambda at: F.slice(known, at, BLOCK)))


def spans_of(text: Column, pattern: str, kind: str, then=None) -> Column:
    """Matches of a pattern as structs of start, kind's rank, kind and end; code points, end exclusive.

    ``then`` works on the spans and their matched strings.
    """

    def located(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("length")))
        none = F.array().cast(SPANS)

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + part["gap"]
            end = start + part["length"]
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def step_block(state: Column, block: Column) -> Column:
            inner = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), step)
            return let(inner, lambda i: F.struct(i["at"].alias("at"), F.concat(state["blocks"], F.array(i["spans"])).alias("blocks")))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        spans = F.when(F.size(hits) == 0, none).otherwise(F.aggregate(blocks_of(parts), begin, step_block, lambda s: F.flatten(s["blocks"])))
        return then(spans, hits) if then else spans

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def base_spans(text: Column) -> Column:
    """Spans of the known shapes, by start, then kind."""

    def long_enough(spans: Column, _: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
        kept = F.zip_with(spans, values, lambda span, value: F.when(F.length(value) >= MIN_ASSIGNED, span))
        return F.filter(kept, lambda span: span.isNotNull())

    return F.sort_array(
        F.concat(spans_of(text, ASSIGNMENT, "assign", long_enough), spans_of(text, ACCESS_KEY, "access"), spans_of(text, HEX_RUN, "hex"))
    )


def outside_assignments(candidates: Column, base: Column) -> Column:
    """The candidates, in order, that overlap no assignment; each block is compared with the assignments in its reach."""

    def check(block: Column) -> Column:
        first, last = F.element_at(block, 1)["span"]["start"], F.element_at(block, -1)["span"]["end"]
        near = F.filter(base, lambda b: (b["kind"] == "assign") & (b["start"] < last) & (first < b["end"]))
        return let(near, lambda n: F.filter(block, lambda c: ~F.exists(n, lambda b: (b["start"] < c["span"]["end"]) & (c["span"]["start"] < b["end"]))))

    return F.when(F.size(candidates) == 0, candidates).otherwise(F.flatten(F.transform(blocks_of(candidates), check)))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z``, to about four digits."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070565 * z * z * z))


def _battery(value: Column, encoding: str) -> Column:
    """Combined p-value of the three tests for randomness in one encoding."""
    _, alphabet, shares = ENCODINGS[encoding]
    plain = F.rtrim(value, F.lit("="))
    if encoding != "base64":
        plain = F.lower(plain)
        shares = (0, shares[0] + shares[1], shares[2], 0)

    def tests(ranks: Column) -> Column:
        n = F.size(ranks).cast("double")
        counts = [F.regexp_count(plain, F.lit(c)) for c in ("[A-Z]", "[a-z]", "[0-9]", "[^A-Za-z0-9]")]
        expected = [(c, s) for c, s in zip(counts, shares) if s]
        squares = sum((c * c / (s * n) for c, s in expected[1:]), expected[0][0] * expected[0][0] / (expected[0][1] * n)) - n
        df = len(expected) - 1
        # The cube root of a chi-squared variable is nearly normal.
        chi = _upper_tail((F.cbrt(F.greatest(squares, F.lit(0.0)) / df) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5)
        half = len(alphabet) / 2
        high = F.aggregate(ranks, F.lit(0), lambda a, r: a + (r >= half).cast("int")).cast("double")
        neighbours = F.zip_with(
            F.slice(ranks, 1, F.size(ranks) - 1), F.slice(ranks, 2, F.size(ranks) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
        )
        turns = F.aggregate(neighbours, F.lit(1), lambda s, x: s + ((x["a"] >= half) != (x["b"] >= half)).cast("int"))
        mean = 2 * high * (n - high) / n + 1
        runs = 2 * _upper_tail(F.abs(turns - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-3))))
        middle, variance = (len(alphabet) - 1) / 2, (len(alphabet) ** 2 - 1) / 12
        product = F.aggregate(neighbours, F.lit(0.0), lambda s, x: s + (x["a"] - middle) * (x["b"] - middle))
        serial = 2 * _upper_tail(F.abs(product) / (variance * F.sqrt(n - 1)))
        # Fisher's combination of three p-values has a closed form.
        evidence = -sum((F.log(F.greatest(p, F.lit(1e-30))) for p in (runs, serial)), F.log(F.greatest(chi, F.lit(1e-30))))
        return F.exp(-evidence) * (1 + evidence + evidence * evidence / 2)

    symbols = F.split(plain if encoding != "base64" else F.translate(plain, "-_", "+/"), "")
    return let(F.transform(F.filter(symbols, lambda c: c != ""), lambda c: F.call_function("instr", F.lit(alphabet), c) - 1), tests)


def tested(value: Column) -> Column:
    """Class (encoding and length class) and p-value, rounded up to two digits of its logarithm, of a string."""
    name = F.when(value.rlike(ENCODINGS["hex"][0]), "hex").when(value.rlike(ENCODINGS["base32"][0]), "base32").otherwise("base64")
    p = F.when(name == "hex", _battery(value, "hex")).when(name == "base32", _battery(value, "base32")).otherwise(_battery(value, "base64"))
    length = F.floor(2 * F.log2(F.length(value))).cast("string")
    step = F.ceil(F.log(F.greatest(p, F.lit(1e-30))) * 100).cast("int")
    return F.struct(F.concat_ws("-", name, length).alias("class"), step.alias("step"))


def rejection_steps(found: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[str, int]:
    """Per class, the largest p-value (as a step) at which randomness is rejected.

    The step-up rule of Benjamini and Hochberg over counts by step: of the
    rejected strings, at most ``rate`` are expected to be random.
    """
    steps = found.select(F.explode("candidates").alias("c")).groupBy("c.class", "c.step").count()
    up_to = F.sum("count").over(Window.partitionBy("class").orderBy("step"))
    ranked = steps.select("class", "step", up_to.alias("rank"), F.sum("count").over(Window.partitionBy("class")).alias("m"))
    passing = ranked.where(F.exp(F.col("step") / 100) <= rate * F.col("rank") / F.col("m"))
    return {r["class"]: r["step"] for r in passing.groupBy("class").agg(F.max("step").alias("step")).collect()}


def find_secrets(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``extra`` spans (start, rank, kind, end) of every row.

    Null and empty texts have none; repeated rows are scanned each, and count
    each towards the false-discovery control; an empty table gives no rows.
    Other columns are ignored.
    """
    whole = F.coalesce(docs[text], F.lit(""))

    def candidates(spans: Column, hits: Column) -> Column:
        test = lambda span, t: F.struct(span.alias("span"), t["class"].alias("class"), t["step"].alias("step"))
        # A string that holds a key or a long hexadecimal run is reported already.
        known = lambda hit: hit.rlike(ACCESS_KEY) | hit.rlike(HEX_RUN)
        tests = F.zip_with(spans, hits, lambda span, hit: F.when(~known(hit), let(tested(hit), lambda t: test(span, t))))
        return F.filter(tests, lambda t: t.isNotNull())

    scanned = docs.select(
        docs[id_column].alias("doc_id"), base_spans(whole).alias("base"), spans_of(whole, CANDIDATE, "random", candidates).alias("candidates")
    )
    outside = outside_assignments(F.col("candidates"), F.col("base"))
    found = materialise(spark, scanned.withColumn("candidates", outside), new_run_dir(spark, "secrets"))
    limits = rejection_steps(found)
    if limits:
        table = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        surviving = F.filter("candidates", lambda c: c["step"] > F.coalesce(table[c["class"]], F.lit(-(10**6))))
    else:
        surviving = F.col("candidates")
    return found.select("doc_id", "base", F.transform(surviving, lambda c: c["span"]).alias("extra"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every landed document: counts by kind, a digest of the known shapes and all spans."""
    found = find_secrets(spark, read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base", "extra"))).alias("spans"),
    )
