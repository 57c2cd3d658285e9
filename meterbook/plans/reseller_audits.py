"""Audits of the reseller exports: stale members, orphans, conflicts, history, misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import delivery_month, is_present
from meterbook.functions.sqltext import present
from meterbook.operators.resellers import (
    FIRST_RESELLER_SQL,
    pair_rows,
    first_member_rows,
    first_reseller,
    has_numeric,
    left_lookup,
)
from meterbook.functions.missing import MISSING_TOKENS
from meterbook.plans.reports import INSTANCE_REPORT_ALL_MARKETS_SQL
from meterbook.schemas import REPORT_COLUMNS


def stale_archive_members(resellers: DataFrame) -> DataFrame:
    """Extra archive members the reports ignore, and the subscriptions only they list."""
    key = F.lower("SubscriptionId")
    extra = resellers.where(F.col("MemberIndex") > 0)
    extra_keys = (
        extra.where(is_present("SubscriptionId"))
        .select("ExportFile", "MemberIndex", key.alias("_k"))
        .distinct()
    )
    first_keys = (
        first_member_rows(resellers)
        .where(F.col("SubscriptionId").isNotNull())
        .select("ExportFile", key.alias("_k"))
        .distinct()
    )
    only_extra = (
        extra_keys.join(first_keys, on=["ExportFile", "_k"], how="left_anti")
        .groupBy("ExportFile", "MemberIndex")
        .agg(F.count(F.lit(1)).alias("NotInFirst"))
    )
    members = extra.groupBy("ExportFile", "MemberIndex").agg(
        F.any_value("MemberName").alias("MemberName"),
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct(F.when(is_present("SubscriptionId"), key)).alias("Subscriptions"),
    )
    joined = members.join(only_extra, on=["ExportFile", "MemberIndex"], how="left")
    return joined.select(
        "ExportFile",
        "MemberIndex",
        "MemberName",
        "Rows",
        "Subscriptions",
        F.coalesce("NotInFirst", F.lit(0).cast("long")).alias("NotInFirst"),
    )


def _key_form(c: str):
    return F.trim(F.lower(F.col(c)))


def orphan_reseller_rows(usage: DataFrame, resellers: DataFrame) -> DataFrame:
    """Subscriptions listed in exports that never appear in the same market's usage.

    Keys are lower-cased and trimmed on both sides; the usage side is reduced
    to distinct keys before the anti join.
    """
    rows = first_member_rows(resellers).where(is_present("SubscriptionId"))
    rows = rows.withColumn("SubscriptionKey", _key_form("SubscriptionId"))
    used = (
        usage.where(F.col("SubscriptionId").isNotNull())
        .select("Market", _key_form("SubscriptionId").alias("SubscriptionKey"))
        .distinct()
    )
    orphans = rows.join(used, on=["Market", "SubscriptionKey"], how="left_anti")
    return orphans.groupBy("Market", "SubscriptionKey").agg(
        F.count(F.lit(1)).alias("ExportRows"),
        F.count_distinct(F.when(is_present("ResellerCompanyName"), F.col("ResellerCompanyName"))).alias(
            "Resellers"
        ),
    )


def unmatched_subscriptions(report: DataFrame, resellers: DataFrame) -> DataFrame:
    """Why report rows found no reseller: case, space, no numeric values, or absent."""
    misses = (
        report.where(F.col("ResellerCompanyName").isNull())
        .groupBy("Market", "SubscriptionId")
        .agg(F.count(F.lit(1)).alias("ReportRows"), F.sum("ConsumedQuantity").alias("ConsumedQuantity"))
    )
    keys = first_reseller(resellers, with_count=False).select("Market", "SubscriptionKey")
    case_keys = keys.select("Market", F.col("SubscriptionKey").alias("_case"), F.lit(True).alias("_is_case"))
    space_keys = keys.select("Market", F.trim("SubscriptionKey").alias("_space")).distinct().withColumn(
        "_is_space", F.lit(True)
    )
    listed = (
        first_member_rows(resellers)
        .where(F.col("SubscriptionId").isNotNull() & is_present("ResellerCompanyName"))
        .select("Market", F.lower("SubscriptionId").alias("_listed"))
        .distinct()
        .withColumn("_is_listed", F.lit(True))
    )
    m = misses.withColumn("_case", F.lower("SubscriptionId")).withColumn(
        "_space", F.lower(F.trim("SubscriptionId"))
    ).withColumn("_listed", F.lower("SubscriptionId"))
    m = m.join(case_keys, on=["Market", "_case"], how="left")
    m = m.join(space_keys, on=["Market", "_space"], how="left")
    m = m.join(listed, on=["Market", "_listed"], how="left")
    reason = (
        F.when(F.col("_is_case"), F.lit("case"))
        .when(F.col("_is_space"), F.lit("space"))
        .when(F.col("_is_listed"), F.lit("no_values"))
        .otherwise(F.lit("absent"))
    )
    return m.select("Market", "SubscriptionId", reason.alias("Reason"), "ReportRows", "ConsumedQuantity")


def _monthly_pairs(resellers: DataFrame) -> DataFrame:
    rows = pair_rows(resellers, MISSING_TOKENS).where(has_numeric())
    return rows.withColumn("ExportMonth", delivery_month("ExportFile"))


def reseller_conflicts(resellers: DataFrame) -> DataFrame:
    """Subscriptions one monthly export assigns to several resellers.

    The name list per subscription is bounded by the resellers of a market.
    """
    names = _monthly_pairs(resellers).groupBy("Market", "ExportMonth", "SubscriptionKey").agg(
        F.sort_array(F.collect_set("ResellerCompanyName")).alias("Names")
    )
    return names.where(F.size("Names") >= 2).withColumn("Chosen", F.col("Names")[0])


def _month_number(month_text) -> F.Column:
    return F.substring(month_text, 1, 4).cast("int") * 12 + F.substring(month_text, 6, 2).cast("int")


def reseller_assignment_history(resellers: DataFrame) -> DataFrame:
    """Runs of calendar-consecutive export months with the same chosen reseller.

    Each subscription has at most one row per month, so the window partitions
    stay small however the data grows.
    """
    chosen = _monthly_pairs(resellers).groupBy("Market", "SubscriptionKey", "ExportMonth").agg(
        F.min("ResellerCompanyName").alias("ResellerCompanyName")
    )
    chosen = chosen.withColumn("_m", _month_number(F.col("ExportMonth")))
    w = Window.partitionBy("Market", "SubscriptionKey").orderBy("_m")
    prev = F.lag(F.struct("_m", "ResellerCompanyName")).over(w)
    starts = chosen.withColumn("_prev", prev).withColumn(
        "_new",
        F.when(
            (F.col("_prev._m") == F.col("_m") - 1)
            & (F.col("_prev.ResellerCompanyName") == F.col("ResellerCompanyName")),
            F.lit(0),
        ).otherwise(F.lit(1)),
    )
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("Market", "SubscriptionKey", "_run").agg(
        F.any_value("ResellerCompanyName").alias("ResellerCompanyName"),
        F.min("ExportMonth").alias("FromMonth"),
        F.max("ExportMonth").alias("ToMonth"),
        F.count(F.lit(1)).cast("int").alias("Months"),
    ).drop("_run")


def reseller_lookup_changes(resellers: DataFrame) -> DataFrame:
    """Subscriptions whose chosen reseller differs from the one of their latest earlier export.

    Months that lack the subscription are passed over. Names compare exactly.
    """
    chosen = _monthly_pairs(resellers).groupBy("Market", "SubscriptionKey", "ExportMonth").agg(
        F.min("ResellerCompanyName").alias("ResellerCompanyName")
    )
    by_month = Window.partitionBy("Market", "SubscriptionKey").orderBy("ExportMonth")
    earlier = chosen.select(
        "*",
        F.lag("ExportMonth").over(by_month).alias("PreviousMonth"),
        F.lag("ResellerCompanyName").over(by_month).alias("PreviousReseller"),
    )
    return earlier.where(F.col("ResellerCompanyName") != F.col("PreviousReseller"))


def reseller_lookup_raw(report: DataFrame, resellers: DataFrame) -> DataFrame:
    """Report rows joined to every first-member export row by the raw subscription id.

    No case folding or de-duplication: repeats and several resellers fan out,
    and unmatched rows keep a null reseller. Report ids are never null, so
    export rows without one, a crowded key, stay out of the join.
    """
    left = report.drop("ResellerCompanyName")
    right = first_member_rows(resellers).where(F.col("SubscriptionId").isNotNull())
    joined = left_lookup(
        left, right, on=["Market", "SubscriptionId"], columns=["ResellerCompanyName"], exact_keys=["Market"]
    )
    return joined.select("Market", *REPORT_COLUMNS)


_REPORT = f"({INSTANCE_REPORT_ALL_MARKETS_SQL})"

STALE_ARCHIVE_MEMBERS_SQL = f"""
WITH extra AS (SELECT * FROM reseller_lines WHERE MemberIndex > 0),
ek AS (SELECT DISTINCT ExportFile, MemberIndex, lower(SubscriptionId) AS k FROM extra
       WHERE {present('SubscriptionId')}),
fk AS (SELECT DISTINCT ExportFile, lower(SubscriptionId) AS k FROM reseller_lines
       WHERE MemberIndex = 0 AND SubscriptionId IS NOT NULL)
SELECT e.ExportFile, e.MemberIndex, any_value(MemberName) AS MemberName, COUNT(*) AS Rows,
       (SELECT COUNT(*) FROM ek WHERE ek.ExportFile = e.ExportFile AND ek.MemberIndex = e.MemberIndex)
         AS Subscriptions,
       (SELECT COUNT(*) FROM ek WHERE ek.ExportFile = e.ExportFile AND ek.MemberIndex = e.MemberIndex
          AND NOT EXISTS (SELECT 1 FROM fk WHERE fk.ExportFile = ek.ExportFile AND fk.k = ek.k))
         AS NotInFirst
FROM extra e GROUP BY e.ExportFile, e.MemberIndex
"""

ORPHAN_RESELLER_ROWS_SQL = f"""
SELECT Market, trim(lower(SubscriptionId)) AS SubscriptionKey, COUNT(*) AS ExportRows,
       COUNT(DISTINCT CASE WHEN {present('ResellerCompanyName')} THEN ResellerCompanyName END) AS Resellers
FROM reseller_lines r
WHERE MemberIndex = 0 AND {present('SubscriptionId')}
  AND NOT EXISTS (SELECT 1 FROM usage_lines u WHERE u.Market = r.Market
                  AND trim(lower(u.SubscriptionId)) = trim(lower(r.SubscriptionId)))
GROUP BY ALL
"""

UNMATCHED_SUBSCRIPTIONS_SQL = f"""
WITH k AS ({FIRST_RESELLER_SQL}),
m AS (SELECT Market, SubscriptionId, COUNT(*) AS ReportRows, SUM(ConsumedQuantity)::BIGINT AS ConsumedQuantity
      FROM {_REPORT} r WHERE ResellerCompanyName IS NULL GROUP BY ALL)
SELECT Market, SubscriptionId,
  CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.Market = m.Market AND k.SubscriptionKey = lower(m.SubscriptionId))
         THEN 'case'
       WHEN EXISTS (SELECT 1 FROM k WHERE k.Market = m.Market
                    AND trim(k.SubscriptionKey) = lower(trim(m.SubscriptionId))) THEN 'space'
       WHEN EXISTS (SELECT 1 FROM reseller_lines x WHERE x.Market = m.Market AND x.MemberIndex = 0
                    AND {present('x.ResellerCompanyName')}
                    AND lower(x.SubscriptionId) = lower(m.SubscriptionId)) THEN 'no_values'
       ELSE 'absent' END AS Reason,
  ReportRows, ConsumedQuantity
FROM m
"""

_MONTHLY_PAIRS_SQL = f"""
SELECT DISTINCT Market, regexp_extract(ExportFile, '(?:^|/)[^/]+_RAW_FILE/([^/]+)/', 1) AS ExportMonth,
       lower(SubscriptionId) AS SubscriptionKey, ResellerCompanyName
FROM reseller_lines
WHERE MemberIndex = 0 AND {present('SubscriptionId')} AND {present('ResellerCompanyName')}
  AND ((Amount IS NOT NULL AND NOT isnan(Amount)) OR (Seats IS NOT NULL AND NOT isnan(Seats)))
"""

RESELLER_CONFLICTS_SQL = f"""
SELECT Market, ExportMonth, SubscriptionKey, list_sort(list(ResellerCompanyName)) AS Names,
       MIN(ResellerCompanyName) AS Chosen
FROM ({_MONTHLY_PAIRS_SQL}) p GROUP BY ALL HAVING COUNT(*) >= 2
"""

RESELLER_ASSIGNMENT_HISTORY_SQL = f"""
WITH c AS (
  SELECT Market, SubscriptionKey, ExportMonth, MIN(ResellerCompanyName) AS ResellerCompanyName,
         CAST(substr(ExportMonth, 1, 4) AS INT) * 12 + CAST(substr(ExportMonth, 6, 2) AS INT) AS m
  FROM ({_MONTHLY_PAIRS_SQL}) p GROUP BY ALL),
s AS (
  SELECT *, CASE WHEN LAG(m) OVER w = m - 1 AND LAG(ResellerCompanyName) OVER w = ResellerCompanyName
                 THEN 0 ELSE 1 END AS n
  FROM c WINDOW w AS (PARTITION BY Market, SubscriptionKey ORDER BY m)),
r AS (SELECT *, SUM(n) OVER (PARTITION BY Market, SubscriptionKey ORDER BY m
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT Market, SubscriptionKey, any_value(ResellerCompanyName) AS ResellerCompanyName,
       MIN(ExportMonth) AS FromMonth, MAX(ExportMonth) AS ToMonth, CAST(COUNT(*) AS INT) AS Months
FROM r GROUP BY Market, SubscriptionKey, run
"""

RESELLER_LOOKUP_CHANGES_SQL = f"""
WITH c AS (SELECT Market, SubscriptionKey, ExportMonth, MIN(ResellerCompanyName) AS ResellerCompanyName
           FROM ({_MONTHLY_PAIRS_SQL}) p GROUP BY ALL)
SELECT * FROM (
  SELECT *, LAG(ExportMonth) OVER w AS PreviousMonth, LAG(ResellerCompanyName) OVER w AS PreviousReseller
  FROM c WINDOW w AS (PARTITION BY Market, SubscriptionKey ORDER BY ExportMonth))
WHERE ResellerCompanyName <> PreviousReseller
"""

RESELLER_LOOKUP_RAW_SQL = f"""
SELECT r.Market, CustomerCompanyName, r.SubscriptionId, ServiceType, ResourceName, Region,
       ConsumedQuantity, InstanceCount, x.ResellerCompanyName
FROM {_REPORT} r LEFT JOIN (SELECT * FROM reseller_lines WHERE MemberIndex = 0) x
  ON r.Market = x.Market AND r.SubscriptionId IS NOT DISTINCT FROM x.SubscriptionId
"""


def monthly_reseller_choice(resellers: DataFrame) -> DataFrame:
    """The reseller chosen per market, export month and subscription key."""
    return _monthly_pairs(resellers).groupBy("Market", "SubscriptionKey", "ExportMonth").agg(
        F.min("ResellerCompanyName").alias("ResellerCompanyName")
    )


def extend_assignment_history(history: DataFrame, choices: DataFrame) -> DataFrame:
    """Fold one newer export month's choices into a history of reseller runs.

    A run that ended in the month before and keeps its reseller is extended;
    any other choice opens a new run, which leaves the previous run closed.
    ``choices`` holds Market, SubscriptionKey, ExportMonth and
    ResellerCompanyName for a single month later than every run.
    """
    keys = ["Market", "SubscriptionKey"]
    prev_month = F.date_format(F.add_months(F.to_date(F.concat("ExportMonth", F.lit("-01"))), -1), "yyyy-MM")
    c = choices.select(*keys, "ExportMonth", "ResellerCompanyName", prev_month.alias("_prev"))
    extended = history.join(
        c.withColumnRenamed("ResellerCompanyName", "_name"),
        on=keys,
    ).where((F.col("ToMonth") == F.col("_prev")) & (F.col("ResellerCompanyName") == F.col("_name")))
    extended = extended.select(
        *keys,
        "ResellerCompanyName",
        "FromMonth",
        F.col("ExportMonth").alias("ToMonth"),
        (F.col("Months") + 1).cast("int").alias("Months"),
    )
    untouched = history.join(extended.select(*keys, "FromMonth"), on=[*keys, "FromMonth"], how="left_anti")
    opened = c.join(extended.select(*keys), on=keys, how="left_anti").select(
        *keys,
        "ResellerCompanyName",
        F.col("ExportMonth").alias("FromMonth"),
        F.col("ExportMonth").alias("ToMonth"),
        F.lit(1).cast("int").alias("Months"),
    )
    return untouched.unionByName(extended).unionByName(opened)
