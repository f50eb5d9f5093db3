"""Normal forms of free-text names, for telling real renames from variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_name(c: Column) -> Column:
    """Trim both ends, collapse inner runs of white space to one space, lower-case."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def loose_name(c: Column) -> Column:
    """Remove all white space and lower-case the rest."""
    return F.lower(F.regexp_replace(c, r"\s+", ""))
