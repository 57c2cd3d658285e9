"""Operators over usage lines: filtering, missing values, sums and versions.

Every operator keeps the partitioning decisions to Catalyst: filters are plain
predicates (pushed to the Parquet scan), sums are hash aggregates with a
map-side partial step, so a hot subscription is combined before it is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import (
    MISSING_TOKENS,
    clean_double,
    delivery_month,
    is_present,
    null_if_token,
    quantity_parts,
    quantity_total,
    utc_month_text,
)
from meterbook.functions.sqltext import REPORT_KEYS_PRESENT, token_null
from meterbook.schemas import REPORT_KEYS, USAGE_LINES

DEFAULT_SERVICE = "Virtual Machines"

# Text columns of a usage line that come from the workbook and can hold tokens.
USAGE_TEXT_COLUMNS: tuple[str, ...] = (
    "CustomerCompanyName",
    "SubscriptionId",
    "ServiceName",
    "ServiceType",
    "ResourceName",
    "Region",
    "Unit",
    "Currency",
)


def filter_service(usage: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Keep the lines of one service, matched exactly (case and spaces count)."""
    return usage.where(F.col("ServiceName") == F.lit(service))


def normalize_missing(
    usage: DataFrame,
    text_columns: Sequence[str] = USAGE_TEXT_COLUMNS,
    double_columns: Sequence[str] = ("ConsumedQuantity",),
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Turn reader tokens in text columns and NaN in double columns into nulls."""
    text, dbl = set(text_columns), set(double_columns)
    cols = []
    for name in usage.columns:
        if name in text:
            cols.append(null_if_token(F.col(name), tokens).alias(name))
        elif name in dbl:
            cols.append(clean_double(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return usage.select(*cols)


def keys_present(keys: Sequence[str] = REPORT_KEYS, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when every key is neither null nor a reader token."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & is_present(F.col(k), tokens)
    return cond


def drop_null_keys(
    usage: DataFrame, keys: Sequence[str] = REPORT_KEYS, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Drop lines lacking any grouping key, as the original grouping silently did."""
    return usage.where(keys_present(keys, tokens))


def quantity_sum(c: str = "ConsumedQuantity") -> Column:
    """Sum of the non-null, non-NaN values, in whatever order they come; 0 when there are none."""
    return quantity_total([F.sum(part) for part in quantity_parts(clean_double(F.col(c)))])


def money_sum(c: str) -> Column:
    """Exact decimal sum of the non-null values; 0 when there are none."""
    return F.coalesce(F.sum(F.col(c)), F.lit(0).cast("decimal(38,8)")).cast("decimal(38,8)")


def sum_usage(
    usage: DataFrame,
    service: str = DEFAULT_SERVICE,
    keys: Sequence[str] = REPORT_KEYS,
    by: Sequence[str] = ("Market",),
) -> DataFrame:
    """Total every measure per scope and grouping keys, before any rounding.

    Lines of other services and lines with a missing key are dropped first,
    because Spark, unlike the original grouping, would keep null groups.
    """
    rows = drop_null_keys(filter_service(usage, service), keys)
    return rows.groupBy(*by, *keys).agg(
        quantity_sum().alias("ConsumedQuantity"),
        money_sum("PostTaxTotal").alias("PostTaxTotal"),
        money_sum("ResellerCost").alias("ResellerCost"),
    )


_SLOTS = 1 << 25  # bits that mark repeated ids: at most 2**19 rows are broadcast


def by_repetition(usage: DataFrame, key: str = "LineId") -> tuple[DataFrame, DataFrame]:
    """The lines whose id may occur more than once, and the lines that surely are alone with theirs.

    Few ids repeat, so work on equal ids needs to shuffle few whole lines. Ids
    alone are counted first; a bit for the hash of each repeated one then tells
    the lines apart where they are read. Another id with the same bit only
    brings its line to the first part.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_SLOTS))
    word, bit = F.floor(slot / 64), (slot % 64).cast("int")
    repeated = usage.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    marks = repeated.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")
    )
    marked = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return usage.join(F.broadcast(marks), marked, "left_semi"), usage.join(F.broadcast(marks), marked, "left_anti")


def usage_line_dedup(usage: DataFrame) -> DataFrame:
    """One row per distinct line, with the number of copies it had.

    Grouping compares null with null and NaN with NaN as equal.
    """
    repeated, single = by_repetition(usage)
    copies = repeated.groupBy(*usage.columns).agg(F.count(F.lit(1)).alias("Copies"))
    return copies.unionByName(single.withColumn("Copies", F.lit(1).cast("long")))


_VERSION_ORDER = ("ArrivedAt", "SourceFile")


def latest_usage_lines(usage: DataFrame) -> DataFrame:
    """The current version of each line id: greatest ArrivedAt, then greatest SourceFile.

    Copies of a line within one file are identical, so the choice is unique
    and the result does not change when a delivery is read twice. Only lines
    whose id may repeat are shuffled, and only the columns used downstream are
    read.
    """
    repeated, single = by_repetition(usage)
    newest_first = Window.partitionBy("LineId").orderBy(
        F.col("ArrivedAt").desc(), F.col("SourceFile").desc()
    )
    ranked = repeated.withColumn("_version", F.row_number().over(newest_first))
    return ranked.where(F.col("_version") == 1).drop("_version").unionByName(single)


def merge_latest_lines(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into a table of current line versions.

    Merging the same delivery twice leaves the table unchanged.
    """
    return latest_usage_lines(current.unionByName(delivery))


def restated_line_changes(usage: DataFrame) -> DataFrame:
    """Line ids delivered by two or more files, with first and current version."""
    version = F.struct(*_VERSION_ORDER)
    row = F.struct("Market", "SourceFile", "ConsumedQuantity", "PostTaxTotal")
    per_line = usage.groupBy("LineId").agg(
        F.count_distinct("SourceFile").alias("Versions"),
        F.min_by(row, version).alias("_first"),
        F.max_by(row, version).alias("_current"),
    )
    return per_line.where(F.col("Versions") >= 2).select(
        "LineId",
        F.col("_current.Market").alias("Market"),
        F.col("_first.SourceFile").alias("FirstFile"),
        F.col("_current.SourceFile").alias("CurrentFile"),
        "Versions",
        F.col("_first.ConsumedQuantity").alias("FirstQuantity"),
        F.col("_current.ConsumedQuantity").alias("CurrentQuantity"),
        F.col("_first.PostTaxTotal").alias("FirstPostTaxTotal"),
        F.col("_current.PostTaxTotal").alias("CurrentPostTaxTotal"),
    )


def _month_index(month_text: Column) -> Column:
    return F.substring(month_text, 1, 4).cast("int") * 12 + F.substring(month_text, 6, 2).cast("int")


def late_usage_lines(usage: DataFrame) -> DataFrame:
    """Lines used in a month earlier than the month of the file that delivered them."""
    rows = usage.where(F.col("UsageDate").isNotNull()).select(
        "Market",
        "LineId",
        delivery_month("SourceFile").alias("FileMonth"),
        utc_month_text("UsageDate").alias("UsageMonth"),
    )
    late = rows.where(F.col("UsageMonth") < F.col("FileMonth"))
    return late.groupBy("Market", "FileMonth", "UsageMonth").agg(
        (_month_index(F.col("FileMonth")) - _month_index(F.col("UsageMonth"))).alias("MonthsLate"),
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("LineId").alias("DistinctLines"),
    ).select("Market", "FileMonth", "UsageMonth", F.col("MonthsLate").cast("int"), "Lines", "DistinctLines")


USAGE_COLUMNS: tuple[str, ...] = tuple(f.name for f in USAGE_LINES.fields)


FILTER_SERVICE_SQL = "SELECT * FROM usage_lines WHERE ServiceName = 'Virtual Machines'"

NORMALIZE_MISSING_SQL = f"""
SELECT LineId, Market, SourceFile, ArrivedAt,
       {token_null('CustomerCompanyName')} AS CustomerCompanyName,
       {token_null('SubscriptionId')} AS SubscriptionId,
       {token_null('ServiceName')} AS ServiceName,
       {token_null('ServiceType')} AS ServiceType,
       {token_null('ResourceName')} AS ResourceName,
       {token_null('Region')} AS Region,
       UsageDate,
       {token_null('Unit')} AS Unit,
       CASE WHEN isnan(ConsumedQuantity) THEN NULL ELSE ConsumedQuantity END AS ConsumedQuantity,
       PostTaxTotal, ResellerCost,
       {token_null('Currency')} AS Currency
FROM usage_lines
"""

DROP_NULL_KEYS_SQL = f"SELECT * FROM usage_lines WHERE {REPORT_KEYS_PRESENT}"

SUM_USAGE_SQL = f"""
SELECT Market, CustomerCompanyName, SubscriptionId, ServiceType, ResourceName, Region,
       COALESCE(SUM(CASE WHEN isnan(ConsumedQuantity) THEN NULL ELSE ConsumedQuantity END), 0)
         AS ConsumedQuantity,
       CAST(COALESCE(SUM(PostTaxTotal), 0) AS DECIMAL(38,8)) AS PostTaxTotal,
       CAST(COALESCE(SUM(ResellerCost), 0) AS DECIMAL(38,8)) AS ResellerCost
FROM usage_lines
WHERE ServiceName = 'Virtual Machines' AND {REPORT_KEYS_PRESENT}
GROUP BY ALL
"""

USAGE_LINE_DEDUP_SQL = """
SELECT *, COUNT(*) AS Copies FROM usage_lines GROUP BY ALL
"""

LATEST_USAGE_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY LineId ORDER BY ArrivedAt DESC, SourceFile DESC) AS rn
  FROM usage_lines)
WHERE rn = 1
"""

RESTATED_LINE_CHANGES_SQL = """
WITH v AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY LineId ORDER BY ArrivedAt, SourceFile) AS f,
         ROW_NUMBER() OVER (PARTITION BY LineId ORDER BY ArrivedAt DESC, SourceFile DESC) AS c,
         COUNT(DISTINCT SourceFile) OVER (PARTITION BY LineId) AS Versions
  FROM usage_lines)
SELECT a.LineId, b.Market, a.SourceFile AS FirstFile, b.SourceFile AS CurrentFile, a.Versions,
       a.ConsumedQuantity AS FirstQuantity, b.ConsumedQuantity AS CurrentQuantity,
       a.PostTaxTotal AS FirstPostTaxTotal, b.PostTaxTotal AS CurrentPostTaxTotal
FROM v a JOIN v b ON a.LineId = b.LineId AND a.f = 1 AND b.c = 1
WHERE a.Versions >= 2
"""

LATE_USAGE_LINES_SQL = """
WITH r AS (
  SELECT Market, LineId,
         regexp_extract(SourceFile, '(?:^|/)[^/]+_RAW_FILE/([^/]+)/', 1) AS FileMonth,
         strftime(timezone('UTC', UsageDate), '%Y-%m') AS UsageMonth
  FROM usage_lines WHERE UsageDate IS NOT NULL)
SELECT Market, FileMonth, UsageMonth,
       CAST((CAST(substr(FileMonth, 1, 4) AS INT) * 12 + CAST(substr(FileMonth, 6, 2) AS INT))
          - (CAST(substr(UsageMonth, 1, 4) AS INT) * 12 + CAST(substr(UsageMonth, 6, 2) AS INT)) AS INT)
         AS MonthsLate,
       COUNT(*) AS Lines, COUNT(DISTINCT LineId) AS DistinctLines
FROM r WHERE UsageMonth < FileMonth
GROUP BY Market, FileMonth, UsageMonth
"""
