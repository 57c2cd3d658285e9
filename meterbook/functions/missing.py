"""Missing-value handling of the spreadsheet and CSV readers.

The original reports were produced by readers that turn a fixed set of cell
texts into "missing". A report row whose group key is one of these texts is
silently dropped, so every operator that groups or filters on a key must treat
them exactly as the readers did: exact, case-sensitive and untrimmed matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the readers treat as a missing value, compared exactly.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when a text value is null or one of the reader tokens; never null."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def is_present(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when a text value is neither null nor a reader token; never null."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*tokens)


def null_if_token(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The text value, or null when it is a reader token."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def clean_double(c: Column | str) -> Column:
    """The double value, or null when it is NaN."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))
