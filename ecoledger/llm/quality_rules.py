"""Quality rules for documents, judged by document and by host.

Each document is measured and held against a few rules. A host (the site or
feed a document came from) is then judged by how often its documents break each
rule. Small hosts have few documents to go by, so their rates are shrunk
towards the rate of all hosts with a beta prior fitted to the hosts' own rates.
A document is kept when it passes the base rules and its host passes.

Everything runs as DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm.expressions import SPACES, let, words_of
from ecoledger.session import new_run_dir
from ecoledger.tables import materialise, read_table

SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.5
MAX_REPEATED_LINES = 0.5
MAX_HOST_RATE = 0.6

RULES = ("too_short", "repetitive", "symbol_heavy", "repeated_lines")


def repeated_word_count(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the list."""

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted by hash.
        def twin(x: Column, j: Column) -> Column:
            same = lambda other: F.coalesce(other["h"] == x["h"], F.lit(False))
            return F.when(same(F.get(ordered, j - 1)) | same(F.get(ordered, j + 1)), x["i"])

        starts = F.array_compact(F.transform(ordered, twin))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def count(found: Column) -> Column:
        paired = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(F.sort_array(paired), covered)
        )

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def line_counts(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated")
        )

    def of(x: Column) -> Column:
        return F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            (F.length(x["text"]) - F.regexp_count(x["text"], F.lit(SPACES))).cast("long").alias("word_chars"),
            F.regexp_count(x["text"], F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            x["lines"]["n"].cast("long").alias("n_lines"),
            x["lines"]["repeated"].cast("long").alias("n_dup_lines"),
            repeated_word_count(x["words"]).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.struct(text.alias("text"), words_of(text).alias("words"), let(lines, line_counts).alias("lines")), of
    )


def measure_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: id, host, its counts and which rules it breaks."""
    m = docs.select(
        docs[id_column].alias("doc_id"), docs[host].alias("host"), measures(docs[text]).alias("m")
    ).select("doc_id", "host", "m.*")
    return m.withColumns(
        {
            "too_short": F.col("n_words") < MIN_WORDS,
            "repetitive": F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"),
            "symbol_heavy": F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"),
            "repeated_lines": F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"),
        }
    )


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, and ``host_kept``.

    The beta prior of a rule comes from how much more its failures vary between
    hosts than within them, each host counting by its documents, so that many
    small hosts don't hide a few large ones. Hosts that all agree give a strong
    prior; a single host, or none, gives a weak one.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES]
    )
    moments = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n").alias("n"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares"),
        *[F.sum(r).alias(f"{r}_sum") for r in RULES],
        *[F.sum(F.col(r).cast("double") * F.col(r) / F.col("n")).alias(f"{r}_squares") for r in RULES],
    ).first()
    n, others = moments["n"] or 0, moments["hosts"] - 1
    kept = F.lit(True)
    rates = {}
    for rule in RULES:
        failures = moments[f"{rule}_sum"] or 0
        mean = (failures + 0.5) / (n + 1)
        strength = 2.0
        if others > 0:
            between = (moments[f"{rule}_squares"] - failures * failures / n) / others
            within = (failures - moments[f"{rule}_squares"]) / (n - others - 1) if n > others + 1 else mean * (1 - mean)
            size = (n - moments["n_squares"] / n) / others
            # The correlation of two documents of a host is 1 / (strength + 1).
            alike = (between - within) / max(between + (size - 1) * within, 1e-12)
            strength = min(max(1 / max(alike, 1e-4) - 1, 2.0), 1000.0)
        rates[f"{rule}_rate"] = (F.col(rule) + mean * strength) / (F.col("n") + strength)
        kept = kept & (rates[f"{rule}_rate"] <= max_rate)
    return hosts.select("host", "n", *[c.alias(k) for k, c in rates.items()], kept.alias("host_kept"))


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """Measures, broken rules, host rates and ``kept`` for every row of ``docs``.

    Null and empty texts have no words and fail; rows with a null host share
    one host; repeated rows are judged each; an empty table gives no rows.
    Other columns of ``docs`` are ignored.
    """
    measured = materialise(spark, measure_documents(docs, id_column, text, host), new_run_dir(spark, "quality"))
    hosts = host_verdicts(measured)
    judged = measured.alias("d").join(
        hosts.select("host", "host_kept", *[f"{r}_rate" for r in RULES]).alias("h"),
        F.col("d.host").eqNullSafe(F.col("h.host")),
        "left",
    )
    failed = F.col("too_short") | F.col("repetitive")
    return judged.select(
        "d.*", *[f"{r}_rate" for r in RULES], "host_kept", failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept")
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every landed document."""
    return apply_quality_rules(spark, read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
