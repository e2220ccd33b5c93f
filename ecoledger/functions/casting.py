"""Casting scraped text to numbers without ever failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM = r"(?U)^\s+|\s+$"


def text_to_int(text: Column) -> Column:
    """An integer literal after trimming white space, else NULL ('2021*' is NULL)."""
    trimmed = F.regexp_replace(text, _TRIM, "")
    return F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast("int"))


def text_to_double(text: Column) -> Column:
    """A decimal number after trimming white space, else NULL ('n/a', '' and '1.2°C' are NULL)."""
    trimmed = F.regexp_replace(text, _TRIM, "")
    return F.when(
        trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), trimmed.try_cast("double")
    )
