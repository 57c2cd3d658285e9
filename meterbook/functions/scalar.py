"""Scalar expressions: rounding, instance counts, keys and UTC calendar parts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Usage units that make up one instance; a parameter everywhere it is used.
DEFAULT_UNITS_PER_INSTANCE = 585

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_quantity(c: Column | str) -> Column:
    """Round half-to-even to a whole number, as a long (292.5 -> 292, 877.5 -> 878)."""
    return F.bround(_col(c), 0).cast("long")


def instance_count(quantity: Column | str, units: int = DEFAULT_UNITS_PER_INSTANCE) -> Column:
    """Rounded quantity divided by the units of one instance, rounded half-to-even.

    Zero and negative counts are kept: credits reduce the count.
    """
    return F.bround(_col(quantity).cast("double") / F.lit(float(units)), 0).cast("long")


def normalize_subscription_id(c: Column | str) -> Column:
    """Lower-case a reseller-side subscription id; nothing is trimmed, null stays null."""
    return F.lower(_col(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(ts: Column | str) -> Column:
    """First day of the timestamp's UTC month, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_month_text(ts: Column | str) -> Column:
    """The timestamp's UTC month as 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def quantity_parts(value: Column) -> list[Column]:
    """A quantity as exact decimals, by size, so that sums do not depend on the order of their rows.

    All but one part are null. From 1e15 on, a double has no more than three
    decimals; from 1e24 on, it stays a double.
    """
    size = F.abs(value)
    return [
        F.when(size < 1e15, value).cast("decimal(38,12)"),
        F.when((size >= 1e15) & (size < 1e24), value).cast("decimal(38,3)"),
        F.when(size >= 1e24, value),
    ]


def quantity_total(sums: Sequence[Column]) -> Column:
    """The sums of the parts as one double; 0 when there was no quantity."""
    return reduce(add, [F.coalesce(s.cast("double"), F.lit(0.0)) for s in sums])
