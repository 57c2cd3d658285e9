"""The virtual-machine instance report and its variants.

For each market, customer, subscription, service type, resource and region:
how much virtual-machine usage there was, how many instances that is at a
fixed number of units each, and which reseller owns the subscription.

The plan is one lazy DataFrame: filter -> partial/final hash aggregate ->
round -> left join to a one-row-per-subscription lookup -> sort. Both sides
are aggregated before the join, so the join never sees raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import instance_count, round_quantity
from meterbook.functions.scalar import DEFAULT_UNITS_PER_INSTANCE
from meterbook.functions.sqltext import REPORT_KEYS_PRESENT
from meterbook.operators.resellers import FIRST_RESELLER_SQL, attach_reseller, first_reseller
from meterbook.operators.usage import DEFAULT_SERVICE, sum_usage
from meterbook.schemas import REPORT_COLUMNS, REPORT_KEYS


def report_order(by: Sequence[str] = ("Market",)) -> list:
    """Report order: scope, then quantity descending, then the keys ascending."""
    return [*[F.col(b).asc() for b in by], F.col("ConsumedQuantity").desc(), *[F.col(k).asc() for k in REPORT_KEYS]]


def report_rows(
    usage: DataFrame,
    resellers: DataFrame,
    service: str = DEFAULT_SERVICE,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
    by: Sequence[str] = ("Market",),
) -> DataFrame:
    """Unordered report rows: rounded totals, instance counts and reseller."""
    totals = sum_usage(usage, service=service, by=by).select(
        *by,
        *REPORT_KEYS,
        round_quantity("ConsumedQuantity").alias("ConsumedQuantity"),
    )
    totals = totals.withColumn("InstanceCount", instance_count("ConsumedQuantity", units_per_instance))
    lookup = first_reseller(resellers, by=by, with_count=False)
    return attach_reseller(totals, lookup, by=by).select(*by, *REPORT_COLUMNS)


def instance_report_all_markets(
    usage: DataFrame,
    resellers: DataFrame,
    service: str = DEFAULT_SERVICE,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
    markets: Sequence[str] | None = None,
) -> DataFrame:
    """The report for every market at once, ordered within each market.

    A reseller lookup never crosses markets because Market is part of the
    join key. ``markets`` restricts the scan (the predicate reaches Parquet).
    """
    if markets is not None:
        usage = usage.where(F.col("Market").isin(*markets))
        resellers = resellers.where(F.col("Market").isin(*markets))
    rows = report_rows(usage, resellers, service, units_per_instance, by=("Market",))
    return rows.orderBy(*report_order(("Market",)))


def instance_report(
    usage: DataFrame,
    resellers: DataFrame,
    market: str = "US",
    service: str = DEFAULT_SERVICE,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
) -> DataFrame:
    """One market's report, without the Market column, in report order."""
    rows = report_rows(
        usage.where(F.col("Market") == market),
        resellers.where(F.col("Market") == market),
        service,
        units_per_instance,
        by=("Market",),
    )
    return rows.orderBy(*report_order(())).select(*REPORT_COLUMNS)


ATTACH_RESELLER_SQL = f"""
WITH totals AS (
  SELECT Market, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
         COALESCE(SUM(CASE WHEN isnan(ConsumedQuantity) THEN NULL ELSE ConsumedQuantity END), 0)
           AS ConsumedQuantity,
         CAST(COALESCE(SUM(PostTaxTotal), 0) AS DECIMAL(38,8)) AS PostTaxTotal,
         CAST(COALESCE(SUM(ResellerCost), 0) AS DECIMAL(38,8)) AS ResellerCost
  FROM usage_lines
  WHERE ServiceName = 'Virtual Machines' AND {REPORT_KEYS_PRESENT}
  GROUP BY ALL
)
SELECT t.*, l.ResellerCompanyName
FROM totals t LEFT JOIN ({FIRST_RESELLER_SQL}) l
  ON t.Market = l.Market AND t.SubscriptionId = l.SubscriptionKey
"""


def _report_sql(usage_source: str) -> str:
    return f"""
WITH totals AS (
  SELECT Market, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
         CAST(round_even(COALESCE(SUM(CASE WHEN isnan(ConsumedQuantity) THEN NULL
                                          ELSE ConsumedQuantity END), 0), 0) AS BIGINT) AS q
  FROM {usage_source}
  WHERE ServiceName = 'Virtual Machines' AND {REPORT_KEYS_PRESENT}
  GROUP BY ALL
)
SELECT t.Market, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
       q AS ConsumedQuantity, CAST(round_even(q / 585.0, 0) AS BIGINT) AS InstanceCount,
       l.ResellerCompanyName
FROM totals t LEFT JOIN ({FIRST_RESELLER_SQL}) l
  ON t.Market = l.Market AND t.SubscriptionId = l.SubscriptionKey
"""


INSTANCE_REPORT_ALL_MARKETS_SQL = _report_sql("usage_lines")

INSTANCE_REPORT_SQL = f"""
SELECT CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
       ConsumedQuantity, InstanceCount, ResellerCompanyName
FROM ({INSTANCE_REPORT_ALL_MARKETS_SQL}) r WHERE Market = 'US'
"""
