"""Expressions over forecast day records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecoledger import vocab


def local_date(date_text: Column) -> Column:
    """The local calendar day: the first ten characters of an ISO timestamp.

    Parsing the full timestamp would convert it to the session zone and can
    move the day; the text before 'T' already is the local day. Anything that
    is not a valid YYYY-MM-DD date gives NULL.
    """
    head = F.substring(date_text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def precipitation_score(has_precipitation: Column, wet: float = vocab.WET_DAY_SCORE, dry: float = vocab.DRY_DAY_SCORE) -> Column:
    """50.0 when the daytime flag is true; 0.0 when false, NULL or absent."""
    return F.when(has_precipitation, F.lit(wet)).otherwise(F.lit(dry)).cast("double")


def nested_value_or_default(value: Column, default: float = 0.0) -> Column:
    """A nested numeric field, or the default when any level is absent or null."""
    return F.coalesce(value.cast("double"), F.lit(default))


def payload_key(provider_key: Column, days: Column) -> Column:
    """The cache key '<provider key>_<days>'."""
    return F.concat_ws("_", provider_key, days.cast("string"))


def split_payload_key(key: Column) -> tuple[Column, Column]:
    """Inverse of payload_key: split at the last '_'."""
    provider = F.regexp_extract(key, r"^(.*)_([^_]*)$", 1)
    days = F.regexp_extract(key, r"^(.*)_([^_]*)$", 2)
    return provider, days.try_cast("int")
