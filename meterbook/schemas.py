"""Declared schemas of the landed tables and of the report.

Inputs are bound by column name against these schemas: extra columns are
ignored and a missing required column fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(28, 8)

# The five grouping keys of the instance report, in report order.
REPORT_KEYS: tuple[str, ...] = (
    "CustomerCompanyName",
    "SubscriptionId",
    "ServiceType",
    "ResourceName",
    "Region",
)

# Columns of the instance report after its keys.
REPORT_MEASURES: tuple[str, ...] = ("ConsumedQuantity", "InstanceCount", "ResellerCompanyName")
REPORT_COLUMNS: tuple[str, ...] = REPORT_KEYS + REPORT_MEASURES

USAGE_LINES = T.StructType(
    [
        T.StructField("LineId", T.LongType()),
        T.StructField("Market", T.StringType()),
        T.StructField("SourceFile", T.StringType()),
        T.StructField("ArrivedAt", T.TimestampType()),
        T.StructField("CustomerCompanyName", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("ServiceName", T.StringType()),
        T.StructField("ServiceType", T.StringType()),
        T.StructField("ResourceName", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("UsageDate", T.TimestampType()),
        T.StructField("Unit", T.StringType()),
        T.StructField("ConsumedQuantity", T.DoubleType()),
        T.StructField("PostTaxTotal", MONEY),
        T.StructField("ResellerCost", MONEY),
        T.StructField("Currency", T.StringType()),
    ]
)

# Lineage columns added when a workbook is landed; the rest are workbook columns.
USAGE_LINEAGE: tuple[str, ...] = ("LineId", "Market", "SourceFile", "ArrivedAt")

RESELLER_LINES = T.StructType(
    [
        T.StructField("Market", T.StringType()),
        T.StructField("ExportFile", T.StringType()),
        T.StructField("MemberIndex", T.IntegerType()),
        T.StructField("MemberName", T.StringType()),
        T.StructField("ExportedAt", T.TimestampType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("ResellerCompanyName", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Seats", T.DoubleType()),
    ]
)

# Numeric reseller-export columns; a subscription/reseller pair survives the
# mean pivot only if one of them has a value.
RESELLER_MEASURES: tuple[str, ...] = ("Amount", "Seats")

FILE_ARRIVALS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MARKET_SETTINGS = T.StructType(
    [
        T.StructField("Market", T.StringType()),
        T.StructField("Priority", T.IntegerType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("ConfigSection", T.StringType()),
        T.StructField("InputFolder", T.StringType()),
        T.StructField("OutputFolder", T.StringType()),
        T.StructField("UsageFile", T.StringType()),
        T.StructField("ResellerFile", T.StringType()),
        T.StructField("ReportFile", T.StringType()),
    ]
)

# Typed columns of a usage workbook, bound by header text.
WORKBOOK_USAGE = T.StructType(
    [
        T.StructField("CustomerCompanyName", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("ServiceName", T.StringType()),
        T.StructField("ServiceType", T.StringType()),
        T.StructField("ResourceName", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("ConsumedQuantity", T.DoubleType()),
        T.StructField("PostTaxTotal", MONEY),
        T.StructField("ResellerCost", MONEY),
        T.StructField("Unit", T.StringType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("LineId", T.LongType()),
    ]
)

# Columns of a reseller export CSV, bound by header text.
RESELLER_CSV = T.StructType(
    [
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("ResellerCompanyName", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Seats", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "usage_lines": USAGE_LINES,
    "reseller_lines": RESELLER_LINES,
    "file_arrivals": FILE_ARRIVALS,
    "later_arrivals": FILE_ARRIVALS,
    "finished_reports": FILE_ARRIVALS,
    "market_settings": MARKET_SETTINGS,
}
