"""Monthly instance reports on current line versions, and their month-to-month changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import delivery_month, utc_month
from meterbook.functions.scalar import DEFAULT_UNITS_PER_INSTANCE, instance_count
from meterbook.functions.sqltext import TOKENS_SQL
from meterbook.operators.usage import DEFAULT_SERVICE, LATEST_USAGE_LINES_SQL, latest_usage_lines
from meterbook.plans.reports import _report_sql, report_order, report_rows
from meterbook.schemas import REPORT_COLUMNS, REPORT_KEYS
from meterbook.session import frozen

MONTHLY_SCOPE = ("Market", "UsageMonth")


def instance_report_current_lines(usage: DataFrame, resellers: DataFrame) -> DataFrame:
    """The all-markets report over the current version of each usage line."""
    rows = report_rows(latest_usage_lines(usage), resellers, by=("Market",))
    return rows.orderBy(*report_order(("Market",)))


def monthly_instance_report(
    current_lines: DataFrame,
    resellers: DataFrame,
    service: str = DEFAULT_SERVICE,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
) -> DataFrame:
    """The instance report per market and usage month.

    ``current_lines`` are current line versions. Each month's reseller comes
    from the export delivered in that month's folder.
    """
    usage = current_lines.where(F.col("UsageDate").isNotNull()).withColumn(
        "UsageMonth", utc_month("UsageDate")
    )
    export_month = F.to_date(F.concat(delivery_month("ExportFile"), F.lit("-01")), "yyyy-MM-dd")
    monthly_resellers = resellers.withColumn("UsageMonth", export_month)
    rows = report_rows(usage, monthly_resellers, service, units_per_instance, by=MONTHLY_SCOPE)
    return rows.select(*MONTHLY_SCOPE, *REPORT_COLUMNS)


def reseller_coverage_by_month(monthly_report: DataFrame) -> DataFrame:
    """Share of report rows and quantity that found a reseller, per market and month."""
    matched = F.col("ResellerCompanyName").isNotNull()
    return monthly_report.groupBy(*MONTHLY_SCOPE).agg(
        F.count(F.lit(1)).alias("ReportRows"),
        F.count("ResellerCompanyName").alias("MatchedRows"),
        F.sum("ConsumedQuantity").alias("Quantity"),
        F.coalesce(F.sum(F.when(matched, F.col("ConsumedQuantity"))), F.lit(0).cast("long")).alias(
            "MatchedQuantity"
        ),
    )


def report_month_diff(monthly_report: DataFrame) -> DataFrame:
    """New, gone and changed instance counts of each month against the calendar month before."""
    keys = ["Market", "UsageMonth", *REPORT_KEYS]
    monthly_report = frozen(monthly_report.select(*keys, "InstanceCount"), "monthly-report")
    current = monthly_report.select(*keys, F.col("InstanceCount").alias("CurrentCount"))
    previous = monthly_report.select(
        "Market",
        F.add_months("UsageMonth", 1).alias("UsageMonth"),
        *REPORT_KEYS,
        F.col("InstanceCount").alias("PreviousCount"),
    )
    months = monthly_report.select("Market", "UsageMonth").distinct()
    both = current.join(previous, on=keys, how="full_outer").join(months, on=["Market", "UsageMonth"], how="left_semi")
    change = (
        F.when(F.col("PreviousCount").isNull(), F.lit("new"))
        .when(F.col("CurrentCount").isNull(), F.lit("gone"))
        .when(F.col("PreviousCount") != F.col("CurrentCount"), F.lit("changed"))
    )
    diff = both.withColumn("Change", change).where(F.col("Change").isNotNull())
    return diff.select(*keys, "Change", "PreviousCount", "CurrentCount")


INSTANCE_REPORT_CURRENT_LINES_SQL = _report_sql(f"({LATEST_USAGE_LINES_SQL})")

MONTHLY_INSTANCE_REPORT_SQL = f"""
WITH cur AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', UsageDate)) AS DATE) AS UsageMonth
  FROM ({LATEST_USAGE_LINES_SQL}) l WHERE UsageDate IS NOT NULL),
totals AS (
  SELECT Market, UsageMonth, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
         CAST(round_even(COALESCE(SUM(CASE WHEN isnan(ConsumedQuantity) THEN NULL
                                          ELSE ConsumedQuantity END), 0), 0) AS BIGINT) AS q
  FROM cur
  WHERE ServiceName = 'Virtual Machines'
    AND CustomerCompanyName IS NOT NULL AND CustomerCompanyName NOT IN ({TOKENS_SQL})
    AND SubscriptionId IS NOT NULL AND SubscriptionId NOT IN ({TOKENS_SQL})
    AND ServiceType IS NOT NULL AND ServiceType NOT IN ({TOKENS_SQL})
    AND ResourceName IS NOT NULL AND ResourceName NOT IN ({TOKENS_SQL})
    AND Region IS NOT NULL AND Region NOT IN ({TOKENS_SQL})
  GROUP BY ALL),
lookup AS (
  SELECT Market, CAST(regexp_extract(ExportFile, '(?:^|/)[^/]+_RAW_FILE/([^/]+)/', 1) || '-01' AS DATE)
           AS UsageMonth,
         lower(SubscriptionId) AS k, MIN(ResellerCompanyName) AS ResellerCompanyName
  FROM reseller_lines
  WHERE MemberIndex = 0
    AND SubscriptionId IS NOT NULL AND SubscriptionId NOT IN ({TOKENS_SQL})
    AND ResellerCompanyName IS NOT NULL AND ResellerCompanyName NOT IN ({TOKENS_SQL})
    AND ((Amount IS NOT NULL AND NOT isnan(Amount)) OR (Seats IS NOT NULL AND NOT isnan(Seats)))
  GROUP BY ALL)
SELECT t.Market, t.UsageMonth, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
       q AS ConsumedQuantity, CAST(round_even(q / 585.0, 0) AS BIGINT) AS InstanceCount,
       l.ResellerCompanyName
FROM totals t LEFT JOIN lookup l
  ON t.Market = l.Market AND t.UsageMonth = l.UsageMonth AND t.SubscriptionId = l.k
"""

RESELLER_COVERAGE_BY_MONTH_SQL = f"""
SELECT Market, UsageMonth, COUNT(*) AS ReportRows, COUNT(ResellerCompanyName) AS MatchedRows,
       SUM(ConsumedQuantity)::BIGINT AS Quantity,
       COALESCE(SUM(CASE WHEN ResellerCompanyName IS NOT NULL THEN ConsumedQuantity END), 0)::BIGINT
         AS MatchedQuantity
FROM ({MONTHLY_INSTANCE_REPORT_SQL}) r GROUP BY Market, UsageMonth
"""

REPORT_MONTH_DIFF_SQL = f"""
WITH r AS ({MONTHLY_INSTANCE_REPORT_SQL}),
cur AS (SELECT Market, UsageMonth, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName,
               Region, InstanceCount FROM r),
prev AS (SELECT Market, CAST(UsageMonth + INTERVAL 1 MONTH AS DATE) AS UsageMonth, CustomerCompanyName,
                SubscriptionId, ServiceType, ResourceName, Region, InstanceCount FROM r),
months AS (SELECT DISTINCT Market, UsageMonth FROM r),
j AS (
  SELECT COALESCE(c.Market, p.Market) AS Market, COALESCE(c.UsageMonth, p.UsageMonth) AS UsageMonth,
         COALESCE(c.CustomerCompanyName, p.CustomerCompanyName) AS CustomerCompanyName,
         COALESCE(c.SubscriptionId, p.SubscriptionId) AS SubscriptionId,
         COALESCE(c.ServiceType, p.ServiceType) AS ServiceType,
         COALESCE(c.ResourceName, p.ResourceName) AS ResourceName,
         COALESCE(c.Region, p.Region) AS Region,
         p.InstanceCount AS PreviousCount, c.InstanceCount AS CurrentCount
  FROM cur c FULL OUTER JOIN prev p
    ON c.Market = p.Market AND c.UsageMonth = p.UsageMonth
   AND c.CustomerCompanyName = p.CustomerCompanyName AND c.SubscriptionId = p.SubscriptionId
   AND c.ServiceType = p.ServiceType AND c.ResourceName = p.ResourceName AND c.Region = p.Region)
SELECT j.Market, j.UsageMonth, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
       CASE WHEN PreviousCount IS NULL THEN 'new' WHEN CurrentCount IS NULL THEN 'gone'
            ELSE 'changed' END AS Change,
       PreviousCount, CurrentCount
FROM j JOIN months m ON j.Market = m.Market AND j.UsageMonth = m.UsageMonth
WHERE PreviousCount IS NULL OR CurrentCount IS NULL OR PreviousCount <> CurrentCount
"""


def steady_instance_counts(monthly_report: DataFrame) -> DataFrame:
    """Instances that each subscription, family and region kept running in every month since its first.

    A month without usage counts as 0, up to the market's latest month.
    """
    group = ["Market", "SubscriptionId", "ServiceType", "Region"]
    counts = monthly_report.groupBy(*group, "UsageMonth").agg(instance_count(F.sum("ConsumedQuantity")).alias("_count"))
    counts = frozen(counts, "monthly-counts")
    latest = counts.groupBy("Market").agg(F.max("UsageMonth").alias("_latest"))
    seen = counts.groupBy(*group).agg(
        F.min("UsageMonth").alias("FromMonth"),
        F.count(F.lit(1)).alias("_seen"),
        F.min("_count").alias("_least"),
        F.max("_count").alias("_most"),
    )
    # One row per market.
    out = seen.join(F.broadcast(latest), "Market").withColumn(
        "Months", F.months_between("_latest", "FromMonth").cast("long") + 1
    )
    gap = F.when(F.col("_seen") < F.col("Months"), F.lit(0).cast("long"))  # null without one, which least and greatest skip
    return out.select(
        *group,
        "FromMonth",
        "Months",
        F.least("_least", gap).alias("SteadyCount"),
        F.greatest("_most", gap).alias("HighestCount"),
    )


STEADY_INSTANCE_COUNTS_SQL = f"""
WITH r AS ({MONTHLY_INSTANCE_REPORT_SQL}),
g AS (SELECT Market, SubscriptionId, ServiceType, Region, MIN(UsageMonth) AS FromMonth FROM r GROUP BY ALL),
m AS (SELECT g.*, CAST(unnest(generate_series(FromMonth, (SELECT MAX(UsageMonth) FROM r WHERE r.Market = g.Market), INTERVAL 1 MONTH)) AS DATE) AS Mo FROM g),
c AS (
  SELECT m.Market, m.SubscriptionId, m.ServiceType, m.Region, m.FromMonth, m.Mo,
         CAST(round_even(COALESCE(SUM(ConsumedQuantity), 0) / 585.0, 0) AS BIGINT) AS n
  FROM m LEFT JOIN r ON r.Market = m.Market AND r.SubscriptionId = m.SubscriptionId AND r.ServiceType = m.ServiceType
                    AND r.Region = m.Region AND r.UsageMonth = m.Mo
  GROUP BY ALL)
SELECT Market, SubscriptionId, ServiceType, Region, FromMonth, COUNT(*) AS Months, MIN(n) AS SteadyCount, MAX(n) AS HighestCount
FROM c GROUP BY ALL
"""
