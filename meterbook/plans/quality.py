"""Data quality of the deliveries: workbook profiles, validation and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.functions import clean_double, delivery_month, is_missing
from meterbook.functions.sqltext import TOKENS_SQL, present
from meterbook.operators.usage import DEFAULT_SERVICE, keys_present
from meterbook.schemas import REPORT_KEYS

MAX_TEXT_LENGTH = 255


def usage_quality_report(usage: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Per delivered workbook: the defects that change report results.

    Rows of one workbook with an equal LineId are copies, so a line is reduced
    to its defects and its number of copies before anything is shuffled.
    """
    q = clean_double(F.col("ConsumedQuantity"))

    variant = (F.col("ServiceName") != F.lit(service)) & (
        F.lower(F.trim("ServiceName")) == F.lit(service.lower())
    )
    defects = {
        "MissingKey": ~keys_present(REPORT_KEYS),
        "MissingQuantity": q.isNull(),
        "NegativeQuantity": F.col("ConsumedQuantity") < 0,
        "ServiceVariant": variant,
        "UpperCaseId": F.col("SubscriptionId").rlike(r"\p{Lu}"),
    }
    lines = usage.groupBy("SourceFile", "LineId").agg(
        F.count(F.lit(1)).alias("Rows"), *[F.count_if(defect).alias(name) for name, defect in defects.items()]
    )
    return lines.groupBy("SourceFile").agg(
        F.sum("Rows").alias("Rows"),
        *[F.sum(name).alias(name) for name in defects],
        (F.sum("Rows") - F.count(F.lit(1))).alias("RepeatedRows"),
    )


VALIDATION_REASONS = (
    "currency",
    "missing_customer",
    "missing_date",
    "missing_key",
    "missing_quantity",
    "missing_service",
    "missing_subscription",
    "too_long",
)


def validate_usage(usage: DataFrame, settings: DataFrame) -> DataFrame:
    """Usage lines with a sorted array of the reasons each one fails validation.

    ``settings`` holds one row per market (a fixed, small table), so it is
    broadcast.
    """
    currencies = F.broadcast(settings.select("Market", F.col("Currency").alias("_market_currency")))
    rows = usage.join(currencies, on="Market", how="left")
    text_cols = [f.name for f in usage.schema.fields if isinstance(f.dataType, T.StringType)]
    too_long = F.lit(False)
    for c in text_cols:
        too_long = too_long | F.coalesce(F.length(c) > MAX_TEXT_LENGTH, F.lit(False))
    checks = {
        "currency": ~F.col("Currency").eqNullSafe(F.col("_market_currency")),
        "missing_customer": is_missing("CustomerCompanyName"),
        "missing_date": F.col("UsageDate").isNull(),
        "missing_key": is_missing("ServiceType") | is_missing("ResourceName") | is_missing("Region"),
        "missing_quantity": clean_double(F.col("ConsumedQuantity")).isNull(),
        "missing_service": is_missing("ServiceName"),
        "missing_subscription": is_missing("SubscriptionId"),
        "too_long": too_long,
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_REASONS]))
    return rows.withColumn("Reasons", reasons).drop("_market_currency")


def usage_validation_quarantine(usage: DataFrame, settings: DataFrame) -> DataFrame:
    """Failing usage lines with all their reasons (repeats kept)."""
    checked = validate_usage(usage, settings)
    return checked.where(F.size("Reasons") > 0).select("LineId", "SourceFile", "Reasons")


def split_valid_lines(usage: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined whole lines with their reasons)."""
    checked = validate_usage(usage, settings)
    clean = checked.where(F.size("Reasons") == 0).drop("Reasons")
    return clean, checked.where(F.size("Reasons") > 0)


def delivery_completeness(usage: DataFrame, resellers: DataFrame, settings: DataFrame) -> DataFrame:
    """Whether each market and month received both a usage workbook and a reseller export.

    Every market of ``settings`` gets a row for every month seen in either
    table. The distinct delivery months (a calendar-bounded list, not data
    rows) are brought to the driver and exploded over the settings rows.
    """
    correction = F.col("SourceFile").endswith("_correction.xlsx")
    usage_files = (
        usage.select("Market", delivery_month("SourceFile").alias("Month"), "SourceFile")
        .groupBy("Market", "Month")
        .agg(
            F.count_distinct(F.when(~correction, F.col("SourceFile"))).alias("UsageFiles"),
            F.count_distinct(F.when(correction, F.col("SourceFile"))).alias("CorrectionFiles"),
        )
    )
    export_files = (
        resellers.select("Market", delivery_month("ExportFile").alias("Month"), "ExportFile")
        .groupBy("Market", "Month")
        .agg(F.count_distinct("ExportFile").alias("ExportFiles"))
    )
    months = sorted(
        r[0] for r in usage_files.select("Month").union(export_files.select("Month")).distinct().collect()
        if r[0] is not None
    )
    grid = settings.select("Market", F.explode(F.array(*[F.lit(m) for m in months])).alias("Month"))
    out = grid.join(usage_files, on=["Market", "Month"], how="left").join(
        export_files, on=["Market", "Month"], how="left"
    )
    zero = F.lit(0).cast("long")
    out = out.select(
        "Market",
        "Month",
        F.coalesce("UsageFiles", zero).alias("UsageFiles"),
        F.coalesce("CorrectionFiles", zero).alias("CorrectionFiles"),
        F.coalesce("ExportFiles", zero).alias("ExportFiles"),
    )
    return out.withColumn("Complete", (F.col("UsageFiles") >= 1) & (F.col("ExportFiles") >= 1))


_MISSING_KEY = " OR ".join(f"NOT {present(k)}" for k in REPORT_KEYS)

USAGE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, COUNT(*) AS n FROM usage_lines GROUP BY ALL)
SELECT SourceFile, SUM(n)::BIGINT AS Rows,
       SUM(CASE WHEN {_MISSING_KEY} THEN n ELSE 0 END)::BIGINT AS MissingKey,
       SUM(CASE WHEN ConsumedQuantity IS NULL OR isnan(ConsumedQuantity) THEN n ELSE 0 END)::BIGINT
         AS MissingQuantity,
       SUM(CASE WHEN ConsumedQuantity < 0 THEN n ELSE 0 END)::BIGINT AS NegativeQuantity,
       SUM(CASE WHEN ServiceName <> 'Virtual Machines' AND lower(trim(ServiceName)) = 'virtual machines'
                THEN n ELSE 0 END)::BIGINT AS ServiceVariant,
       SUM(CASE WHEN regexp_matches(SubscriptionId, '[A-Z]') THEN n ELSE 0 END)::BIGINT AS UpperCaseId,
       (SUM(n) - COUNT(*))::BIGINT AS RepeatedRows
FROM d GROUP BY SourceFile
"""


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({TOKENS_SQL}))"


_TEXT_COLS = (
    "Market", "SourceFile", "CustomerCompanyName", "SubscriptionId", "ServiceName", "ServiceType",
    "ResourceName", "Region", "Unit", "Currency",
)

USAGE_VALIDATION_QUARANTINE_SQL = f"""
WITH v AS (
  SELECT u.LineId, u.SourceFile, list_filter([
    CASE WHEN u.Currency IS DISTINCT FROM s.Currency THEN 'currency' END,
    CASE WHEN {_missing_sql('CustomerCompanyName')} THEN 'missing_customer' END,
    CASE WHEN UsageDate IS NULL THEN 'missing_date' END,
    CASE WHEN {_missing_sql('ServiceType')} OR {_missing_sql('ResourceName')} OR {_missing_sql('Region')}
         THEN 'missing_key' END,
    CASE WHEN ConsumedQuantity IS NULL OR isnan(ConsumedQuantity) THEN 'missing_quantity' END,
    CASE WHEN {_missing_sql('ServiceName')} THEN 'missing_service' END,
    CASE WHEN {_missing_sql('SubscriptionId')} THEN 'missing_subscription' END,
    CASE WHEN {' OR '.join(f'COALESCE(length(u.{c}) > 255, false)' for c in _TEXT_COLS)} THEN 'too_long' END
  ], lambda x: x IS NOT NULL) AS Reasons
  FROM usage_lines u LEFT JOIN market_settings s ON u.Market = s.Market)
SELECT * FROM v WHERE len(Reasons) > 0
"""

_MONTH = "regexp_extract({c}, '(?:^|/)[^/]+_RAW_FILE/([^/]+)/', 1)"

DELIVERY_COMPLETENESS_SQL = f"""
WITH u AS (
  SELECT Market, {_MONTH.format(c='SourceFile')} AS Month,
         COUNT(DISTINCT CASE WHEN NOT SourceFile LIKE '%\\_correction.xlsx' ESCAPE '\\' THEN SourceFile END)
           AS UsageFiles,
         COUNT(DISTINCT CASE WHEN SourceFile LIKE '%\\_correction.xlsx' ESCAPE '\\' THEN SourceFile END)
           AS CorrectionFiles
  FROM usage_lines GROUP BY ALL),
e AS (SELECT Market, {_MONTH.format(c='ExportFile')} AS Month, COUNT(DISTINCT ExportFile) AS ExportFiles
      FROM reseller_lines GROUP BY ALL),
months AS (SELECT Month FROM u UNION SELECT Month FROM e)
SELECT s.Market, m.Month, COALESCE(u.UsageFiles, 0) AS UsageFiles,
       COALESCE(u.CorrectionFiles, 0) AS CorrectionFiles, COALESCE(e.ExportFiles, 0) AS ExportFiles,
       COALESCE(u.UsageFiles, 0) >= 1 AND COALESCE(e.ExportFiles, 0) >= 1 AS Complete
FROM market_settings s CROSS JOIN months m
LEFT JOIN u ON u.Market = s.Market AND u.Month = m.Month
LEFT JOIN e ON e.Market = s.Market AND e.Month = m.Month
"""
