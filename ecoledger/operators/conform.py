"""Conforming landed keys to the shared city and region keys.

Provider keys and region names are equi-joined to the city dimension. Scope
text is matched to city names by substring; to keep that an equi-join
instead of a scope-by-city product, every city name is indexed by its short
substrings (up to three characters), scopes are joined to the cities holding
their leading characters, and each candidate is confirmed with ``contains``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger import vocab
from ecoledger.functions.text import first_scope


def conform_location_id(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Payload rows joined to every city with the same provider key (exact).

    Cities with a NULL key match nothing; unmapped keys give no row.
    """
    # Sorted, not broadcast: a table's files can be far smaller than its rows in the driver's memory.
    cities = locations.where(F.col("provider_key").isNotNull()).select("provider_key", "location_id").hint("merge")
    return payloads.join(cities, "provider_key")


def region_cities(region_members: DataFrame) -> DataFrame:
    """Distinct (region, location_id) pairs; a pair listed twice counts once."""
    return region_members.select("region", "location_id").distinct()


def fan_out_regions(rows: DataFrame, region_members: DataFrame) -> DataFrame:
    """Copy each row to every member city of its region (exact, case-sensitive)."""
    return rows.join(region_cities(region_members), "region")


def alias_table(spark: SparkSession) -> DataFrame:
    """Scope alias -> region, from the fixed alias vocabulary (nine rows)."""
    return spark.createDataFrame(list(vocab.SCOPE_ALIASES.items()), "scope string, region string")


GRAM = 3


def name_grams(locations: DataFrame, gram: int = GRAM) -> DataFrame:
    """(location_id, city_name, fragment) for every distinct substring of a city
    name up to ``gram`` characters long, the empty string included."""
    fragments = F.expr(
        "array_distinct(concat(array(''), flatten(transform(sequence(1, greatest(char_length(city_name), 1)),"
        f" i -> transform(sequence(1, least({int(gram)}, greatest(char_length(city_name) - i + 1, 1))),"
        " n -> substring(city_name, i, n))))))"
    )
    return locations.select("location_id", "city_name", F.explode(fragments).alias("fragment"))


def contains_matches(scopes: DataFrame, locations: DataFrame, gram: int = GRAM) -> DataFrame:
    """(scope, location_id) for every city whose name contains the scope literally.

    Exact and join-based: a scope is joined to the cities holding its first
    ``gram`` characters (the whole scope when shorter), and each candidate is
    confirmed with ``contains``. The gram index is linear in name length, so
    no scope-by-city product is formed.
    """
    distinct_scopes = scopes.where(F.col("scope").isNotNull()).select("scope").distinct()
    keyed = distinct_scopes.withColumn("fragment", F.substring("scope", 1, gram))
    candidates = keyed.join(name_grams(locations, gram), "fragment")
    return candidates.where(F.contains(F.col("city_name"), F.col("scope"))).select("scope", "location_id")


def resolve_scopes(spark: SparkSession, scopes: DataFrame, locations: DataFrame, region_members: DataFrame) -> DataFrame:
    """Per distinct non-NULL scope: its cities and how they were found.

    An alias gives the member cities of its region. When that gives none, the
    city with the smallest id whose name contains the scope. Scopes matching
    neither get one row with a NULL city and matched_by 'none'. One chain of
    joins does all three, so the scopes are gathered once.
    """
    aliased = (
        scopes.where(F.col("scope").isNotNull()).select("scope").distinct()
        .join(F.broadcast(alias_table(spark)), "scope", "left")
        .join(region_cities(region_members).withColumnRenamed("location_id", "member"), "region", "left")
    )
    keyed = aliased.select("scope", "member", F.when(F.col("member").isNull(), F.substring("scope", 1, GRAM)).alias("start"))
    names = name_grams(locations)
    found = keyed.join(names, (keyed["start"] == names["fragment"]) & F.contains(names["city_name"], keyed["scope"]), "left")
    return found.groupBy("scope", "member").agg(F.min("location_id").alias("named")).select(
        "scope",
        F.coalesce("member", "named").alias("location_id"),
        F.when(F.col("member").isNotNull(), "alias").when(F.col("named").isNotNull(), "name").otherwise("none").alias("matched_by"),
    )


def resolve_assessment_locations(
    spark: SparkSession, assessments: DataFrame, locations: DataFrame, region_members: DataFrame
) -> DataFrame:
    """Each assessment's first scope resolved to cities: (seq, scope, location_id, matched_by).

    Scopes are resolved once per distinct value and joined back, so a scope
    shared by a third of the assessments is looked up once.
    """
    rows = assessments.select("seq", first_scope(F.col("assessment_scopes")).alias("scope"))
    resolved = resolve_scopes(spark, rows, locations, region_members)
    return rows.join(resolved, "scope", "left").select(
        "seq", "scope", "location_id", F.coalesce("matched_by", F.lit("none")).alias("matched_by")
    )
