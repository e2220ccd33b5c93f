"""Fixed vocabularies shared by the encoders, the reports and the heat map.

These lists fix the meaning of stored keys: their order defines the integer
keys stored in the region store and the columns of the status matrix.
"""

from __future__ import annotations

# Climate regions, in region-id order (0-based in the region store,
# 1-based in the migrated location store).
REGIONS = ["globe", "africa", "europe", "gulfOfAmerica"]

# IUCN Red List categories, least to most severe; the position is red_list_key.
RED_LIST_CATEGORIES = [
    "Not Evaluated",
    "Data Deficient",
    "Least Concern",
    "Near Threatened",
    "Vulnerable",
    "Endangered",
    "Critically Endangered",
    "Extinct in the Wild",
    "Extinct",
]

# Population trends; the position is population_status_key.
POPULATION_TRENDS = ["Unknown", "Stable", "Decreasing", "Increasing"]

# The seven assessed categories shown as heat-map columns, with column names.
MATRIX_CATEGORIES = RED_LIST_CATEGORIES[2:]
MATRIX_COLUMNS = [
    "least_concern",
    "near_threatened",
    "vulnerable",
    "endangered",
    "critically_endangered",
    "extinct_in_the_wild",
    "extinct",
]

# Assessment scope aliases resolved to a climate region's member cities.
# "Persian Gulf" is a known scope that deliberately maps to no region.
SCOPE_ALIASES = {
    "Global": "globe",
    "Africa": "africa",
    "Northern Africa": "africa",
    "Western Africa": "africa",
    "Pan-Africa": "africa",
    "Mediterranean": "africa",
    "Gulf of America": "gulfOfAmerica",
    "Europe": "europe",
    "Persian Gulf": None,
}

# Defaults used by the loaders and reports.
SINCE_YEAR = 2020
MIN_RED_LIST_KEY = 2
LOAD_BATCH_ROWS = 25
FORECAST_DAYS = 5
FORECAST_ENTRY_LIMIT = 5
FETCH_BUDGET = 5
REQUESTS_PER_HOUR = 50
PLACEHOLDER_HUMIDITY = 50.0
WET_DAY_SCORE = 50.0
DRY_DAY_SCORE = 0.0
