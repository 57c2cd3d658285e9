"""Reseller lookup: the mean pivot, surviving pairs, one reseller per subscription.

The original built its lookup by averaging every numeric export column per
(lower-cased subscription, reseller) pair, dropping pairs with no numeric value,
writing the pivot out and reading it back. Only the first reseller of each
subscription, in code-point order, kept its key through that round trip, so the
report never fans out. These operators state that effect directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions import MISSING_TOKENS, clean_double, is_present, normalize_subscription_id
from meterbook.functions.sqltext import present
from meterbook.schemas import RESELLER_MEASURES


def first_member_rows(resellers: DataFrame) -> DataFrame:
    """Rows of each archive's first stored member, the only one the reports read."""
    return resellers.where(F.col("MemberIndex") == 0)


def has_numeric(measures: Sequence[str] = RESELLER_MEASURES) -> Column:
    """True when some numeric column of the row holds a value (not null, not NaN)."""
    cond = F.lit(False)
    for m in measures:
        cond = cond | clean_double(F.col(m)).isNotNull()
    return cond


def pair_rows(resellers: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """First-member rows with both subscription and reseller present, keyed by the lower-cased id."""
    rows = first_member_rows(resellers).where(
        is_present("SubscriptionId", tokens) & is_present("ResellerCompanyName", tokens)
    )
    return rows.withColumn("SubscriptionKey", normalize_subscription_id("SubscriptionId"))


def reseller_pivot_mean(
    resellers: DataFrame,
    measures: Sequence[str] = RESELLER_MEASURES,
    by: Sequence[str] = ("Market",),
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Mean of each numeric column per scope, lower-cased subscription and reseller.

    Groups whose means are all null are dropped; repeated rows count.
    """
    rows = pair_rows(resellers, tokens)
    means = rows.groupBy(*by, "SubscriptionKey", "ResellerCompanyName").agg(
        *[F.avg(clean_double(F.col(m))).alias(m) for m in measures]
    )
    return means.where(has_numeric(measures))


def reseller_pairs(
    resellers: DataFrame,
    measures: Sequence[str] = RESELLER_MEASURES,
    by: Sequence[str] = ("Market",),
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Distinct (subscription key, reseller) pairs that survive the mean pivot.

    A pair survives when one of its rows has a numeric value, so the pivot is
    never materialised: rows without values are filtered before the distinct.
    """
    rows = pair_rows(resellers, tokens).where(has_numeric(measures))
    return rows.select(*by, "SubscriptionKey", "ResellerCompanyName").distinct()


def first_reseller(
    resellers: DataFrame,
    measures: Sequence[str] = RESELLER_MEASURES,
    by: Sequence[str] = ("Market",),
    tokens: tuple[str, ...] = MISSING_TOKENS,
    with_count: bool = True,
) -> DataFrame:
    """One reseller per scope and subscription key: the smallest surviving name.

    Names compare in code-point order. This is a single hash aggregation over
    the rows with a numeric value, since the smallest name of the surviving
    pairs is the smallest name among those rows.
    """
    rows = pair_rows(resellers, tokens).where(has_numeric(measures))
    aggs = [F.min("ResellerCompanyName").alias("ResellerCompanyName")]
    if with_count:
        aggs.append(F.count_distinct("ResellerCompanyName").alias("ResellerCount"))
    return rows.groupBy(*by, "SubscriptionKey").agg(*aggs)


def attach_reseller(
    totals: DataFrame,
    lookup: DataFrame,
    by: Sequence[str] = ("Market",),
    key: str = "SubscriptionId",
) -> DataFrame:
    """Many-to-one left join of totals to a one-reseller-per-key lookup.

    The usage id is compared exactly with the lower-cased lookup key, so an
    upper-case usage id never matches. Row count and measures are unchanged.
    Neither side is forced to broadcast: the lookup grows with subscriptions,
    and adaptive execution broadcasts it only when its measured size allows.
    """
    right = lookup.select(*by, F.col("SubscriptionKey").alias(key), "ResellerCompanyName")
    joined = totals.join(right, on=[*by, key], how="left")
    return joined.select(*totals.columns, "ResellerCompanyName")


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    exact_keys: Sequence[str] = (),
) -> DataFrame:
    """Many-to-many left join on raw keys where null matches null.

    ``exact_keys`` are compared with ordinary equality (for example a market
    column that is never null), the rest null-safely. Every matching right row
    gives one output row; unmatched left rows appear once with nulls.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in on], *columns)
    cond = None
    for k in on:
        c = (F.col(k) == F.col(f"_r_{k}")) if k in exact_keys else F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "left")
    return joined.select(*left.columns, *columns)


_PAIR_ROWS_SQL = f"""
SELECT Market, lower(SubscriptionId) AS SubscriptionKey, ResellerCompanyName,
       CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
       CASE WHEN isnan(Seats) THEN NULL ELSE Seats END AS Seats
FROM reseller_lines
WHERE MemberIndex = 0 AND {present('SubscriptionId')} AND {present('ResellerCompanyName')}
"""

RESELLER_PIVOT_MEAN_SQL = f"""
SELECT Market, SubscriptionKey, ResellerCompanyName, AVG(Amount) AS Amount, AVG(Seats) AS Seats
FROM ({_PAIR_ROWS_SQL}) p
GROUP BY Market, SubscriptionKey, ResellerCompanyName
HAVING AVG(Amount) IS NOT NULL OR AVG(Seats) IS NOT NULL
"""

RESELLER_PAIRS_SQL = f"""
SELECT Market, SubscriptionKey, ResellerCompanyName FROM ({RESELLER_PIVOT_MEAN_SQL}) m
"""

FIRST_RESELLER_SQL = f"""
SELECT Market, SubscriptionKey, MIN(ResellerCompanyName) AS ResellerCompanyName,
       COUNT(*) AS ResellerCount
FROM ({RESELLER_PAIRS_SQL}) p
GROUP BY Market, SubscriptionKey
"""
