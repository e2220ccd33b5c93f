"""Label-to-key encoders written as expressions over the fixed vocabularies.

The vocabularies are a handful of literals, so each lookup is an
``array_position`` or a chain of ``contains`` tests that stays inside
whole-stage codegen instead of a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecoledger import vocab
from ecoledger.functions.text import first_scope, normalise_scope


def _position(labels: list[str], value: Column) -> Column:
    """1-based position of value in labels, 0 when absent, NULL for NULL."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), value)


def position_or_default(labels: list[str], value: Column, default: int = 0) -> Column:
    """0-based exact position of value in labels; ``default`` on a miss or NULL."""
    pos = _position(labels, value)
    return F.coalesce(F.when(pos > 0, pos - 1), F.lit(default)).cast("long")


def position_or_null(labels: list[str], value: Column) -> Column:
    """0-based exact position, NULL on a miss."""
    pos = _position(labels, value)
    return F.when(pos > 0, pos - 1).cast("long")


def label_at(labels: list[str], position: Column) -> Column:
    """The label at a 0-based position; NULL for NULL."""
    # Asked for explicitly: with a null index, element_at on an array without nulls gives its last element.
    return F.when(position.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), (position + 1).cast("int")))


def red_list_key(category: Column) -> Column:
    return position_or_default(vocab.RED_LIST_CATEGORIES, category)


def population_status_key(trend: Column) -> Column:
    return position_or_default(vocab.POPULATION_TRENDS, trend)


def region_id_ignoring_case(region: Column) -> Column:
    """0-based region id by case-insensitive, untrimmed equality; NULL when unknown."""
    return position_or_null([r.lower() for r in vocab.REGIONS], F.lower(region))


def classify_scope(scopes: Column) -> Column:
    """Region key of the first region whose lower-cased name occurs in the
    normalised first scope; globe (0) when none does or the scope is NULL."""
    norm = normalise_scope(first_scope(scopes))
    key = F.lit(0)
    for position in reversed(range(len(vocab.REGIONS))):
        key = F.when(F.contains(norm, F.lit(vocab.REGIONS[position].lower())), F.lit(position)).otherwise(key)
    return F.coalesce(key, F.lit(0)).cast("long")


def migrated_region_key(region: Column) -> Column:
    """1-based region id of the migrated store, exact match; NULL when unknown."""
    pos = _position(vocab.REGIONS, region)
    return F.when(pos > 0, pos).cast("long")
