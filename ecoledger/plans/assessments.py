"""Scraped species assessments: cleaning, encoding and the region-by-category counts.

An *entry* is one scientific name: it keeps the position of its first
appearance and the values of its last (a later re-assessment wins). Entries
are encoded to region, trend and Red List keys with the fixed vocabularies
and counted per region and category for the conservation-status report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoledger import vocab
from ecoledger.functions import encode
from ecoledger.functions.text import first_scope, normalise_scope, strip_text
from ecoledger.operators import conform
from ecoledger.operators.dedupe import last_values_first_position
from ecoledger.operators.ids import assign_dense_ids
from ecoledger.session import new_run_dir
from ecoledger.sinks.csv import read_lines, write_counts_csv
from ecoledger.sources.csv import read_counts_csv
from ecoledger.tables import materialise, read_table

ASSESSMENT_VALUES = ["common_name", "population_trend", "red_list_category", "assessment_scopes"]


def dedupe_last_wins(assessments: DataFrame) -> DataFrame:
    """One row per scientific name: first and last seq, values of the last row."""
    return last_values_first_position(assessments, "scientific_name", "seq", ASSESSMENT_VALUES)


def entries(assessments: DataFrame) -> DataFrame:
    """Entries numbered 1, 2, ... by first appearance, encoded with the vocabularies.

    Columns: id, first_seq, species (scientific name), common_name,
    population_trend, red_list_category, assessment_scopes, population_status_key,
    geo_key, red_list_key.
    """
    deduped = dedupe_last_wins(assessments)
    numbered = assign_dense_ids(deduped, ["first_seq"], start=0, id_column="id")
    return numbered.select(
        "id",
        "first_seq",
        F.col("scientific_name").alias("species"),
        *ASSESSMENT_VALUES,
        encode.population_status_key(F.col("population_trend")).alias("population_status_key"),
        encode.classify_scope(F.col("assessment_scopes")).alias("geo_key"),
        encode.red_list_key(F.col("red_list_category")).alias("red_list_key"),
    )


def count_by_region_category(encoded: DataFrame) -> DataFrame:
    """Entries per (geo_key, red_list_key); empty combinations are absent."""
    return encoded.groupBy("geo_key", "red_list_key").agg(F.count(F.lit(1)).alias("species_count"))


def filter_min_category(encoded: DataFrame, min_key: int = vocab.MIN_RED_LIST_KEY) -> DataFrame:
    """Entries whose Red List key is at least ``min_key`` (Least Concern upward)."""
    return encoded.where(F.col("red_list_key") >= min_key)


def species_by_region_status(encoded: DataFrame, min_key: int = vocab.MIN_RED_LIST_KEY) -> DataFrame:
    """Species counts per region and category label, from ``min_key`` upward.

    Keys are counted first and decoded after, so labels are looked up once
    per group; keeps geo_key and red_list_key for ordering the CSV.
    """
    counts = count_by_region_category(filter_min_category(encoded, min_key))
    return counts.select(
        encode.label_at(vocab.REGIONS, F.col("geo_key")).alias("region"),
        encode.label_at(vocab.RED_LIST_CATEGORIES, F.col("red_list_key")).alias("red_list_category"),
        F.col("species_count").cast("long"),
        "geo_key",
        "red_list_key",
    )


def known_categories(assessments: DataFrame) -> DataFrame:
    """Assessments whose category is exactly one of the seven matrix labels."""
    return assessments.where(F.col("red_list_category").isin(vocab.MATRIX_CATEGORIES))


def status_matrix(counts: DataFrame) -> DataFrame:
    """Region-by-category matrix with the seven category columns and zero fill.

    ``counts`` has region, red_list_category, species_count and a line order
    ``line_no``; a repeated cell takes the later line's count, not the sum.
    """
    kept = counts.where(F.col("red_list_category").isin(vocab.MATRIX_CATEGORIES))
    pivoted = kept.groupBy("region").pivot("red_list_category", vocab.MATRIX_CATEGORIES).agg(
        F.max_by("species_count", "line_no")
    )
    return pivoted.select(
        "region",
        *[
            F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long").alias(name)
            for label, name in zip(vocab.MATRIX_CATEGORIES, vocab.MATRIX_COLUMNS)
        ],
    ).orderBy("region")


def order_regions_categories(spark: SparkSession, region_status: DataFrame) -> DataFrame:
    """Heat-map axes: regions ranked by name, the seven categories by severity.

    Regions come from the four-entry region vocabulary, so ranking them in one
    ordered window is bounded.
    """

    regions = region_status.select(F.col("region").alias("label")).distinct()
    ranked = regions.select(
        F.lit("region").alias("axis"),
        "label",
        (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("rank"),
    )
    categories = spark.createDataFrame(
        [("category", label, rank) for rank, label in enumerate(vocab.MATRIX_CATEGORIES)],
        "axis string, label string, rank int",
    )
    return ranked.unionByName(categories)


def _assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "species_assessments")


def dedupe_last_wins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_last_wins(_assessments(spark, data_dir))


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (common_name, population_trend, red_list_category); NULLs compare equal."""
    return _assessments(spark, data_dir).select("common_name", "population_trend", "red_list_category").distinct()


def strip_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assessments(spark, data_dir).select("seq", strip_text(F.col("common_name")).alias("common_name"))


def first_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assessments(spark, data_dir).select("seq", first_scope(F.col("assessment_scopes")).alias("scope"))


def normalise_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assessments(spark, data_dir).select(
        "seq", normalise_scope(first_scope(F.col("assessment_scopes"))).alias("norm")
    )


def classify_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assessments(spark, data_dir).select(
        "seq",
        first_scope(F.col("assessment_scopes")).alias("scope"),
        encode.classify_scope(F.col("assessment_scopes")).alias("geo_key"),
    )


def encode_with_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assessments(spark, data_dir).select(
        "seq",
        encode.population_status_key(F.col("population_trend")).alias("population_status_key"),
        encode.red_list_key(F.col("red_list_category")).alias("red_list_key"),
    )


def filter_known_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_categories(_assessments(spark, data_dir)).select("seq", "red_list_category")


def count_by_region_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_region_category(entries(_assessments(spark, data_dir)))


def filter_min_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_min_category(entries(_assessments(spark, data_dir))).select("id", "species", "red_list_key")


def species_by_region_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per region and category, also saved as the counts CSV."""

    counts = materialise(
        spark, species_by_region_status(entries(_assessments(spark, data_dir))), f"{new_run_dir(spark, 'region-status')}/counts"
    )
    write_counts_csv(counts, new_run_dir(spark, "species-counts-csv"))
    return counts.select("region", "red_list_category", "species_count")


def order_regions_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_regions_categories(spark, species_by_region_status(entries(_assessments(spark, data_dir))))


def resolve_assessment_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.resolve_assessment_locations(
        spark,
        _assessments(spark, data_dir),
        read_table(spark, data_dir, "locations"),
        read_table(spark, data_dir, "region_members"),
    )


def contains_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scopes = _assessments(spark, data_dir).select(first_scope(F.col("assessment_scopes")).alias("scope"))
    return conform.contains_matches(scopes, read_table(spark, data_dir, "locations"))


# SQL statements of the same answers, for checking against DuckDB.
_ENTRIES_SQL = """
WITH e AS (
  SELECT scientific_name, min(seq) AS first_seq, arg_max_null(red_list_category, seq) AS red_list_category,
         arg_max_null(assessment_scopes, seq) AS assessment_scopes
  FROM species_assessments GROUP BY scientific_name),
k AS (
  SELECT *, coalesce(list_position(['Not Evaluated','Data Deficient','Least Concern','Near Threatened','Vulnerable',
             'Endangered','Critically Endangered','Extinct in the Wild','Extinct'], red_list_category) - 1, 0) AS red_list_key,
         replace(lower(split_part(assessment_scopes, ', ', 1)), ' ', '') AS norm
  FROM e),
g AS (
  SELECT *, CASE WHEN norm IS NULL THEN 0 WHEN contains(norm, 'globe') THEN 0 WHEN contains(norm, 'africa') THEN 1
                 WHEN contains(norm, 'europe') THEN 2 WHEN contains(norm, 'gulfofamerica') THEN 3 ELSE 0 END AS geo_key
  FROM k)
"""

COUNT_BY_REGION_CATEGORY_SQL = _ENTRIES_SQL + """
SELECT CAST(geo_key AS BIGINT) AS geo_key, CAST(red_list_key AS BIGINT) AS red_list_key, count(*) AS species_count
FROM g GROUP BY ALL
"""

SPECIES_BY_REGION_STATUS_SQL = _ENTRIES_SQL + """
SELECT ['globe','africa','europe','gulfOfAmerica'][geo_key + 1] AS region,
       ['Not Evaluated','Data Deficient','Least Concern','Near Threatened','Vulnerable','Endangered',
        'Critically Endangered','Extinct in the Wild','Extinct'][red_list_key + 1] AS red_list_category,
       count(*) AS species_count
FROM g WHERE red_list_key >= 2 GROUP BY ALL
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT common_name, population_trend, red_list_category FROM species_assessments"

FILTER_KNOWN_CATEGORIES_SQL = """
SELECT seq, red_list_category FROM species_assessments
WHERE red_list_category IN ('Least Concern','Near Threatened','Vulnerable','Endangered','Critically Endangered',
                            'Extinct in the Wild','Extinct')
"""

FIRST_SCOPE_SQL = """
SELECT seq, CASE WHEN assessment_scopes IS NULL THEN NULL
                 WHEN strpos(assessment_scopes, ', ') = 0 THEN assessment_scopes
                 ELSE substr(assessment_scopes, 1, strpos(assessment_scopes, ', ') - 1) END AS scope
FROM species_assessments
"""


def _write_region_status_csv(spark: SparkSession, data_dir: str) -> str:

    path = new_run_dir(spark, "species-counts-csv")
    write_counts_csv(species_by_region_status(entries(_assessments(spark, data_dir))), path)
    return path


def sink_counts_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts CSV and return its lines as read back, header first."""

    return read_lines(spark, _write_region_status_csv(spark, data_dir))


def scan_counts_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts CSV, then read it back by header name."""

    return read_counts_csv(spark, _write_region_status_csv(spark, data_dir))


def status_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat-map matrix built from the counts CSV as read back."""

    counts = read_counts_csv(spark, _write_region_status_csv(spark, data_dir)).withColumnRenamed(
        "red_list_name", "red_list_category"
    )
    return status_matrix(counts)

DEDUPE_LAST_WINS_SQL = """
SELECT scientific_name, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max_null(common_name, seq) AS common_name, arg_max_null(population_trend, seq) AS population_trend,
       arg_max_null(red_list_category, seq) AS red_list_category, arg_max_null(assessment_scopes, seq) AS assessment_scopes
FROM species_assessments GROUP BY scientific_name
"""

NORMALISE_SCOPE_SQL = """
SELECT seq, replace(lower(CASE WHEN strpos(assessment_scopes, ', ') = 0 THEN assessment_scopes
                                ELSE substr(assessment_scopes, 1, strpos(assessment_scopes, ', ') - 1) END), ' ', '') AS norm
FROM species_assessments
"""

CLASSIFY_REGION_SQL = """
WITH s AS (SELECT seq, CASE WHEN strpos(assessment_scopes, ', ') = 0 THEN assessment_scopes
                            ELSE substr(assessment_scopes, 1, strpos(assessment_scopes, ', ') - 1) END AS scope
           FROM species_assessments),
n AS (SELECT seq, scope, replace(lower(scope), ' ', '') AS norm FROM s)
SELECT seq, scope, CAST(CASE WHEN norm IS NULL THEN 0 WHEN contains(norm, 'globe') THEN 0 WHEN contains(norm, 'africa') THEN 1
                             WHEN contains(norm, 'europe') THEN 2 WHEN contains(norm, 'gulfofamerica') THEN 3 ELSE 0 END AS BIGINT) AS geo_key
FROM n
"""

ENCODE_WITH_DEFAULT_SQL = """
SELECT seq,
       CAST(coalesce(list_position(['Unknown','Stable','Decreasing','Increasing'], population_trend) - 1, 0) AS BIGINT) AS population_status_key,
       CAST(coalesce(list_position(['Not Evaluated','Data Deficient','Least Concern','Near Threatened','Vulnerable','Endangered',
                                    'Critically Endangered','Extinct in the Wild','Extinct'], red_list_category) - 1, 0) AS BIGINT) AS red_list_key
FROM species_assessments
"""

FILTER_MIN_CATEGORY_SQL = """
WITH e AS (SELECT scientific_name, min(seq) AS first_seq, arg_max_null(red_list_category, seq) AS red_list_category
           FROM species_assessments GROUP BY scientific_name),
k AS (SELECT row_number() OVER (ORDER BY first_seq) AS id, scientific_name AS species,
             CAST(coalesce(list_position(['Not Evaluated','Data Deficient','Least Concern','Near Threatened','Vulnerable',
                  'Endangered','Critically Endangered','Extinct in the Wild','Extinct'], red_list_category) - 1, 0) AS BIGINT) AS red_list_key
      FROM e)
SELECT id, species, red_list_key FROM k WHERE red_list_key >= 2
"""

STATUS_MATRIX_SQL = _ENTRIES_SQL + """,
counts AS (
  SELECT ['globe','africa','europe','gulfOfAmerica'][geo_key + 1] AS region,
         ['Not Evaluated','Data Deficient','Least Concern','Near Threatened','Vulnerable','Endangered',
          'Critically Endangered','Extinct in the Wild','Extinct'][red_list_key + 1] AS red_list_category,
         count(*) AS species_count
  FROM g WHERE red_list_key >= 2 GROUP BY ALL)
SELECT region,
  coalesce(max(species_count) FILTER (WHERE red_list_category = 'Least Concern'), 0) AS least_concern,
  coalesce(max(species_count) FILTER (WHERE red_list_category = 'Near Threatened'), 0) AS near_threatened,
  coalesce(max(species_count) FILTER (WHERE red_list_category = 'Vulnerable'), 0) AS vulnerable,
  coalesce(max(species_count) FILTER (WHERE red_list_category = 'Endangered'), 0) AS endangered,
  coalesce(max(species_count) FILTER (WHERE red_list_category = 'Critically Endangered'), 0) AS critically_endangered,
  coalesce(max(species_count) FILTER (WHERE red_list_category = 'Extinct in the Wild'), 0) AS extinct_in_the_wild,
  coalesce(max(species_count) FILTER (WHERE red_list_category = 'Extinct'), 0) AS extinct
FROM counts GROUP BY region
"""

CONTAINS_TEXT_SQL = """
WITH s AS (SELECT DISTINCT CASE WHEN strpos(assessment_scopes, ', ') = 0 THEN assessment_scopes
                                ELSE substr(assessment_scopes, 1, strpos(assessment_scopes, ', ') - 1) END AS scope
           FROM species_assessments WHERE assessment_scopes IS NOT NULL)
SELECT s.scope, l.location_id FROM s JOIN locations l ON contains(l.city_name, s.scope)
"""

RESOLVE_ASSESSMENT_LOCATIONS_SQL = """
WITH a(scope, region) AS (VALUES ('Global','globe'), ('Africa','africa'), ('Northern Africa','africa'),
        ('Western Africa','africa'), ('Pan-Africa','africa'), ('Mediterranean','africa'),
        ('Gulf of America','gulfOfAmerica'), ('Europe','europe')),
s AS (SELECT seq, CASE WHEN strpos(assessment_scopes, ', ') = 0 THEN assessment_scopes
                       ELSE substr(assessment_scopes, 1, strpos(assessment_scopes, ', ') - 1) END AS scope
      FROM species_assessments),
m AS (SELECT DISTINCT region, location_id FROM region_members),
by_alias AS (SELECT s.seq, s.scope, m.location_id, 'alias' AS matched_by FROM s JOIN a ON s.scope = a.scope JOIN m ON a.region = m.region),
by_name AS (SELECT s.seq, s.scope, (SELECT min(location_id) FROM locations l WHERE contains(l.city_name, s.scope)) AS location_id, 'name' AS matched_by
            FROM s WHERE s.scope IS NOT NULL AND s.seq NOT IN (SELECT seq FROM by_alias)),
found AS (SELECT * FROM by_alias UNION ALL SELECT * FROM by_name WHERE location_id IS NOT NULL)
SELECT * FROM found
UNION ALL SELECT seq, scope, NULL, 'none' FROM s WHERE seq NOT IN (SELECT seq FROM found)
"""

ORDER_REGIONS_CATEGORIES_SQL = """
SELECT 'region' AS axis, region AS label, CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS rank
FROM (SELECT DISTINCT region FROM (""" + SPECIES_BY_REGION_STATUS_SQL + """))
UNION ALL
SELECT 'category', label, CAST(rank AS INTEGER)
FROM (VALUES ('Least Concern', 0), ('Near Threatened', 1), ('Vulnerable', 2), ('Endangered', 3),
             ('Critically Endangered', 4), ('Extinct in the Wild', 5), ('Extinct', 6)) t(label, rank)
"""
