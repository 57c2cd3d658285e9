"""Roll-ups of the instance report per reseller, customer and instance count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.plans.reports import INSTANCE_REPORT_ALL_MARKETS_SQL


def reseller_instance_totals(report: DataFrame) -> DataFrame:
    """Usage and instance counts per market and reseller; null is its own group."""
    return report.groupBy("Market", "ResellerCompanyName").agg(
        F.count_distinct("SubscriptionId").alias("Subscriptions"),
        F.count(F.lit(1)).alias("ReportRows"),
        F.sum("ConsumedQuantity").alias("ConsumedQuantity"),
        F.sum("InstanceCount").alias("InstanceCount"),
    )


def customer_instance_totals(report: DataFrame) -> DataFrame:
    """Usage and instance counts per market and exact customer name."""
    return report.groupBy("Market", "CustomerCompanyName").agg(
        F.count_distinct("SubscriptionId").alias("Subscriptions"),
        F.sum("ConsumedQuantity").alias("ConsumedQuantity"),
        F.sum("InstanceCount").alias("InstanceCount"),
    )


def top_customers_by_usage(report: DataFrame, k: int = 10) -> DataFrame:
    """The k largest customers of each market by rounded quantity.

    The ``row_number() <= k`` filter lets Spark keep only k rows per market in
    each task before the shuffle, so no task ever holds a whole market.
    """
    totals = customer_instance_totals(report)
    w = Window.partitionBy("Market").orderBy(F.col("ConsumedQuantity").desc(), F.col("CustomerCompanyName").asc())
    ranked = totals.withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= k)
    return ranked.select(
        "Market", F.col("Rank").cast("int"), "CustomerCompanyName", "ConsumedQuantity", "InstanceCount"
    )


def instance_count_distribution(report: DataFrame) -> DataFrame:
    """Report rows and quantity per market and instance count."""
    return report.groupBy("Market", "InstanceCount").agg(
        F.count(F.lit(1)).alias("ReportRows"),
        F.sum("ConsumedQuantity").alias("ConsumedQuantity"),
    )


RESELLER_INSTANCE_TOTALS_SQL = f"""
SELECT Market, ResellerCompanyName, COUNT(DISTINCT SubscriptionId) AS Subscriptions,
       COUNT(*) AS ReportRows, SUM(ConsumedQuantity)::BIGINT AS ConsumedQuantity,
       SUM(InstanceCount)::BIGINT AS InstanceCount
FROM ({INSTANCE_REPORT_ALL_MARKETS_SQL}) r GROUP BY ALL
"""

CUSTOMER_INSTANCE_TOTALS_SQL = f"""
SELECT Market, CustomerCompanyName, COUNT(DISTINCT SubscriptionId) AS Subscriptions,
       SUM(ConsumedQuantity)::BIGINT AS ConsumedQuantity, SUM(InstanceCount)::BIGINT AS InstanceCount
FROM ({INSTANCE_REPORT_ALL_MARKETS_SQL}) r GROUP BY ALL
"""

TOP_CUSTOMERS_BY_USAGE_SQL = f"""
SELECT Market, Rank, CustomerCompanyName, ConsumedQuantity, InstanceCount FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY Market
                 ORDER BY ConsumedQuantity DESC, CustomerCompanyName) AS INT) AS Rank
  FROM ({CUSTOMER_INSTANCE_TOTALS_SQL}) t)
WHERE Rank <= 10
"""

INSTANCE_COUNT_DISTRIBUTION_SQL = f"""
SELECT Market, InstanceCount, COUNT(*) AS ReportRows, SUM(ConsumedQuantity)::BIGINT AS ConsumedQuantity
FROM ({INSTANCE_REPORT_ALL_MARKETS_SQL}) r GROUP BY ALL
"""
