"""Expressions that read market, delivery month and file name from a file path.

Deliveries are laid out as ``<M>_RAW_FILE/<YYYY-MM>/<file>``, optionally below
a landing prefix, so the market and month of a row follow from its path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_from_path(path: Column | str) -> Column:
    """M of the ``M_RAW_FILE`` folder segment; null when the path has none."""
    m = F.regexp_extract(_col(path), r"(?:^|/)([^/]+)_RAW_FILE/", 1)
    return F.when(m != "", m)


def delivery_month(path: Column | str) -> Column:
    """The folder segment right after ``M_RAW_FILE/`` (a 'YYYY-MM' month)."""
    m = F.regexp_extract(_col(path), r"(?:^|/)[^/]+_RAW_FILE/([^/]+)/", 1)
    return F.when(m != "", m)


def file_name(path: Column | str) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
