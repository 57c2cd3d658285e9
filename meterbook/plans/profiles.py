"""Profiles of usage lines: services, regions, days, months, customers and resources.

All are single hash aggregations (with map-side partial aggregation) over the
usage lines, or over their current versions where stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import is_present, utc_date, utc_month, utc_month_text
from meterbook.functions.sqltext import present
from meterbook.functions.text import fold_name
from meterbook.operators.resellers import first_member_rows
from meterbook.schemas import USAGE_LINEAGE
from meterbook.operators.usage import (
    DEFAULT_SERVICE,
    LATEST_USAGE_LINES_SQL,
    filter_service,
    money_sum,
    quantity_sum,
)


def _present_or_null(c: str):
    return F.when(is_present(c), F.col(c))


def service_mix_by_market(usage: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Lines, quantity and billing per raw service name, flagging the one the report keeps."""
    mix = usage.groupBy("Market", "ServiceName").agg(
        F.count(F.lit(1)).alias("Lines"),
        quantity_sum().alias("ConsumedQuantity"),
        money_sum("PostTaxTotal").alias("PostTaxTotal"),
    )
    return mix.withColumn("InReport", F.coalesce(F.col("ServiceName") == F.lit(service), F.lit(False)))


def region_usage_totals(usage: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Virtual-machine quantity and subscriptions per market and exact region."""
    rows = filter_service(usage, service).where(is_present("Region"))
    return rows.groupBy("Market", "Region").agg(
        quantity_sum().alias("ConsumedQuantity"),
        F.count_distinct(_present_or_null("SubscriptionId")).alias("Subscriptions"),
    )


def daily_vm_usage(current_lines: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Daily virtual-machine lines, quantity and subscriptions per market."""
    rows = filter_service(current_lines, service).where(F.col("UsageDate").isNotNull())
    return rows.groupBy("Market", utc_date("UsageDate").alias("UsageDay")).agg(
        F.count(F.lit(1)).alias("Lines"),
        quantity_sum().alias("ConsumedQuantity"),
        F.count_distinct(_present_or_null("SubscriptionId")).alias("Subscriptions"),
    )


def month_over_month_usage(current_lines: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Each subscription's monthly quantity next to its previous calendar month.

    The window runs per subscription over at most one row per month, so its
    partitions stay small even for the heaviest subscription.
    """
    rows = filter_service(current_lines, service).where(
        F.col("UsageDate").isNotNull() & is_present("SubscriptionId")
    )
    monthly = rows.groupBy("Market", "SubscriptionId", utc_month("UsageDate").alias("UsageMonth")).agg(
        quantity_sum().alias("Quantity")
    )
    w = Window.partitionBy("Market", "SubscriptionId").orderBy("UsageMonth")
    prev = F.lag(F.struct("UsageMonth", "Quantity")).over(w)
    with_prev = monthly.withColumn("_prev", prev)
    previous = F.when(
        F.col("_prev.UsageMonth") == F.add_months(F.col("UsageMonth"), -1), F.col("_prev.Quantity")
    )
    return with_prev.select(
        "Market",
        "SubscriptionId",
        "UsageMonth",
        "Quantity",
        previous.alias("PreviousQuantity"),
        (F.col("Quantity") - previous).alias("Change"),
    )


def reconciliation_by_market_month(current_lines: DataFrame) -> DataFrame:
    """Billed amounts and reseller costs per market and usage month (null month kept)."""
    return current_lines.groupBy("Market", utc_month_text("UsageDate").alias("UsageMonth")).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct(_present_or_null("SubscriptionId")).alias("Subscriptions"),
        money_sum("PostTaxTotal").alias("PostTaxTotal"),
        money_sum("ResellerCost").alias("ResellerCost"),
    )


def customers_spanning_markets(usage: DataFrame) -> DataFrame:
    """Customer names with usage in two or more markets.

    The market set per name is bounded by the number of markets.
    """
    rows = usage.where(is_present("CustomerCompanyName"))
    per_name = rows.groupBy("CustomerCompanyName").agg(
        F.sort_array(F.collect_set("Market")).alias("Markets"),
        F.count_distinct(_present_or_null("SubscriptionId")).alias("Subscriptions"),
    )
    return per_name.where(F.size("Markets") >= 2)


def subscription_activity_span(usage: DataFrame) -> DataFrame:
    """First and last day of use, active days, services and lines per subscription."""
    rows = usage.where(is_present("SubscriptionId"))
    return rows.groupBy("Market", "SubscriptionId").agg(
        F.min("UsageDate").alias("FirstUsage"),
        F.max("UsageDate").alias("LastUsage"),
        F.count_distinct("UsageDate").alias("ActiveDays"),
        F.count_distinct(_present_or_null("ServiceName")).alias("Services"),
        F.count(F.lit(1)).alias("Lines"),
    )


def unit_consistency_by_service(usage: DataFrame) -> DataFrame:
    """Lines and quantity per service and unit, with the number of units per service."""
    per_unit = usage.groupBy("Market", "ServiceName", "Unit").agg(
        F.count(F.lit(1)).alias("Lines"),
        quantity_sum().alias("ConsumedQuantity"),
    )
    w = Window.partitionBy("Market", "ServiceName")
    return per_unit.withColumn("UnitsForService", F.count(F.col("Unit")).over(w))


def resource_catalog(usage: DataFrame) -> DataFrame:
    """Distinct service, type and resource combinations with where and when they occur."""
    rows = usage.where(is_present("ServiceName") & is_present("ServiceType") & is_present("ResourceName"))
    return rows.groupBy("ServiceName", "ServiceType", "ResourceName").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sort_array(F.collect_set("Market")).alias("Markets"),
        F.min("UsageDate").alias("FirstSeen"),
        F.max(F.length("ResourceName")).cast("int").alias("MaxNameLength"),
    )


def customer_name_variants(usage: DataFrame) -> DataFrame:
    """Subscriptions whose lines carry more than one spelling of the customer name."""
    rows = usage.where(is_present("SubscriptionId") & is_present("CustomerCompanyName"))
    names = rows.groupBy("Market", "SubscriptionId").agg(
        F.sort_array(F.collect_set("CustomerCompanyName")).alias("Names")
    )
    folded = F.size(F.array_distinct(F.transform("Names", fold_name)))
    return names.where(F.size("Names") >= 2).withColumn("SameAfterFolding", folded == 1)


def reseller_name_variants(resellers: DataFrame) -> DataFrame:
    """Reseller names equal after trimming and lower-casing, which the report keeps apart."""
    rows = first_member_rows(resellers).where(is_present("ResellerCompanyName"))
    groups = rows.groupBy("Market", fold_name(F.col("ResellerCompanyName")).alias("NormalName")).agg(
        F.sort_array(F.collect_set("ResellerCompanyName")).alias("Variants"),
        F.count(F.lit(1)).alias("Rows"),
    )
    return groups.where(F.size("Variants") >= 2)


def source_file_summary(usage: DataFrame) -> DataFrame:
    """Rows, distinct line ids and data columns contributed by each usage workbook."""
    data_columns = len([c for c in usage.columns if c not in USAGE_LINEAGE])
    return usage.groupBy("SourceFile").agg(
        F.any_value("Market").alias("Market"),
        F.any_value("ArrivedAt").alias("ArrivedAt"),
        F.count(F.lit(1)).alias("DataRows"),
        F.count_distinct("LineId").alias("DistinctLines"),
        F.lit(data_columns).cast("int").alias("DataColumns"),
    )


_QTY = "CASE WHEN isnan(ConsumedQuantity) THEN NULL ELSE ConsumedQuantity END"
_CURRENT = f"({LATEST_USAGE_LINES_SQL})"

SERVICE_MIX_BY_MARKET_SQL = f"""
SELECT Market, ServiceName, COUNT(*) AS Lines, COALESCE(SUM({_QTY}), 0) AS ConsumedQuantity,
       CAST(COALESCE(SUM(PostTaxTotal), 0) AS DECIMAL(38,8)) AS PostTaxTotal,
       COALESCE(ServiceName = 'Virtual Machines', false) AS InReport
FROM usage_lines GROUP BY Market, ServiceName
"""

REGION_USAGE_TOTALS_SQL = f"""
SELECT Market, Region, COALESCE(SUM({_QTY}), 0) AS ConsumedQuantity,
       COUNT(DISTINCT CASE WHEN {present('SubscriptionId')} THEN SubscriptionId END) AS Subscriptions
FROM usage_lines WHERE ServiceName = 'Virtual Machines' AND {present('Region')}
GROUP BY Market, Region
"""

DAILY_VM_USAGE_SQL = f"""
SELECT Market, CAST(timezone('UTC', UsageDate) AS DATE) AS UsageDay, COUNT(*) AS Lines,
       COALESCE(SUM({_QTY}), 0) AS ConsumedQuantity,
       COUNT(DISTINCT CASE WHEN {present('SubscriptionId')} THEN SubscriptionId END) AS Subscriptions
FROM {_CURRENT} c WHERE ServiceName = 'Virtual Machines' AND UsageDate IS NOT NULL
GROUP BY ALL
"""

MONTH_OVER_MONTH_USAGE_SQL = f"""
WITH m AS (
  SELECT Market, SubscriptionId,
         CAST(date_trunc('month', timezone('UTC', UsageDate)) AS DATE) AS UsageMonth,
         COALESCE(SUM({_QTY}), 0) AS Quantity
  FROM {_CURRENT} c
  WHERE ServiceName = 'Virtual Machines' AND UsageDate IS NOT NULL AND {present('SubscriptionId')}
  GROUP BY ALL)
SELECT a.Market, a.SubscriptionId, a.UsageMonth, a.Quantity, b.Quantity AS PreviousQuantity,
       a.Quantity - b.Quantity AS Change
FROM m a LEFT JOIN m b ON a.Market = b.Market AND a.SubscriptionId = b.SubscriptionId
  AND b.UsageMonth = CAST(a.UsageMonth - INTERVAL 1 MONTH AS DATE)
"""

RECONCILIATION_BY_MARKET_MONTH_SQL = f"""
SELECT Market, strftime(timezone('UTC', UsageDate), '%Y-%m') AS UsageMonth, COUNT(*) AS Lines,
       COUNT(DISTINCT CASE WHEN {present('SubscriptionId')} THEN SubscriptionId END) AS Subscriptions,
       CAST(COALESCE(SUM(PostTaxTotal), 0) AS DECIMAL(38,8)) AS PostTaxTotal,
       CAST(COALESCE(SUM(ResellerCost), 0) AS DECIMAL(38,8)) AS ResellerCost
FROM {_CURRENT} c GROUP BY ALL
"""

CUSTOMERS_SPANNING_MARKETS_SQL = f"""
SELECT CustomerCompanyName, list_sort(list_distinct(list(Market))) AS Markets,
       COUNT(DISTINCT CASE WHEN {present('SubscriptionId')} THEN SubscriptionId END) AS Subscriptions
FROM usage_lines WHERE {present('CustomerCompanyName')}
GROUP BY CustomerCompanyName HAVING COUNT(DISTINCT Market) >= 2
"""

SUBSCRIPTION_ACTIVITY_SPAN_SQL = f"""
SELECT Market, SubscriptionId, MIN(UsageDate) AS FirstUsage, MAX(UsageDate) AS LastUsage,
       COUNT(DISTINCT UsageDate) AS ActiveDays,
       COUNT(DISTINCT CASE WHEN {present('ServiceName')} THEN ServiceName END) AS Services,
       COUNT(*) AS Lines
FROM usage_lines WHERE {present('SubscriptionId')} GROUP BY ALL
"""

UNIT_CONSISTENCY_BY_SERVICE_SQL = f"""
SELECT Market, ServiceName, Unit, COUNT(*) AS Lines, COALESCE(SUM({_QTY}), 0) AS ConsumedQuantity,
       COUNT(Unit) OVER (PARTITION BY Market, ServiceName) AS UnitsForService
FROM usage_lines GROUP BY Market, ServiceName, Unit
"""

RESOURCE_CATALOG_SQL = f"""
SELECT ServiceName, ServiceType, ResourceName, COUNT(*) AS Lines,
       list_sort(list_distinct(list(Market))) AS Markets, MIN(UsageDate) AS FirstSeen,
       CAST(MAX(length(ResourceName)) AS INT) AS MaxNameLength
FROM usage_lines
WHERE {present('ServiceName')} AND {present('ServiceType')} AND {present('ResourceName')}
GROUP BY ALL
"""

CUSTOMER_NAME_VARIANTS_SQL = f"""
SELECT Market, SubscriptionId, list_sort(list_distinct(list(CustomerCompanyName))) AS Names,
       COUNT(DISTINCT lower(trim(CustomerCompanyName))) = 1 AS SameAfterFolding
FROM usage_lines WHERE {present('SubscriptionId')} AND {present('CustomerCompanyName')}
GROUP BY ALL HAVING COUNT(DISTINCT CustomerCompanyName) >= 2
"""

RESELLER_NAME_VARIANTS_SQL = f"""
SELECT Market, lower(trim(ResellerCompanyName)) AS NormalName,
       list_sort(list_distinct(list(ResellerCompanyName))) AS Variants, COUNT(*) AS Rows
FROM reseller_lines WHERE MemberIndex = 0 AND {present('ResellerCompanyName')}
GROUP BY ALL HAVING COUNT(DISTINCT ResellerCompanyName) >= 2
"""

SOURCE_FILE_SUMMARY_SQL = """
SELECT SourceFile, any_value(Market) AS Market, any_value(ArrivedAt) AS ArrivedAt,
       COUNT(*) AS DataRows, COUNT(DISTINCT LineId) AS DistinctLines, CAST(12 AS INT) AS DataColumns
FROM usage_lines GROUP BY SourceFile
"""
