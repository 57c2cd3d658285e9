"""Text folding used to spot name variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def fold_name(c: Column) -> Column:
    """Trim white space, then lower-case: names equal after this differ only by case or spacing."""
    return F.lower(strip_white_space(c))
