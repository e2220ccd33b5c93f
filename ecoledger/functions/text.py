"""String expressions used when cleaning scraped text and matching scopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the \s class with UNICODE_CHARACTER_CLASS covers
# tabs, line breaks, no-break spaces and the Zs, Zl and Zp separators.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(text: Column) -> Column:
    """Remove Unicode white space from both ends; inner text is unchanged."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def first_scope(scopes: Column) -> Column:
    """The part of a comma-space separated list before its first ', '."""
    return F.substring_index(scopes, ", ", 1)


def normalise_scope(scope: Column) -> Column:
    """Lower-case and drop U+0020 spaces (other white space stays)."""
    return F.replace(F.lower(scope), F.lit(" "), F.lit(""))


def tidy_text(text: Column) -> Column:
    """No white space at the ends, and one ordinary space for every run of it inside."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
