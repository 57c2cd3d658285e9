"""The report as an outline sheet shows it, and back.

The original wrote its grouped totals to a spreadsheet with merged group
labels, re-read the sheet and filled only three of the four merged labels back.
``instance_report_legacy`` reproduces that output (resource names go blank
when a row repeats the first four labels of the row above);
``outline_report_labels`` and ``forward_fill_labels`` are the two halves of the
round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterbook.operators.ordered import forward_fill, suppress_repeated_labels, with_positions
from meterbook.plans.reports import INSTANCE_REPORT_ALL_MARKETS_SQL, report_order
from meterbook.schemas import REPORT_COLUMNS, REPORT_KEYS

OUTLINE_LABELS = REPORT_KEYS[:4]
SCOPE = ("Market",)


def positioned_report(report: DataFrame) -> DataFrame:
    """Report rows with their 1-based position within the market in report order."""
    return with_positions(report, report_order(SCOPE), scope=SCOPE)


def _ordered(df: DataFrame) -> DataFrame:
    # Ranges follow report order, market by market.
    return df.orderBy("_range", "_index").select("Market", *REPORT_COLUMNS)


def outline_report_labels(report: DataFrame) -> DataFrame:
    """Blank repeated leading labels of the ordered report (Region is never blanked)."""
    outlined = suppress_repeated_labels(positioned_report(report), REPORT_KEYS, OUTLINE_LABELS, SCOPE)
    return _ordered(outlined)


def forward_fill_labels(report: DataFrame) -> DataFrame:
    """Outline the report, then fill each blank label from the nearest earlier row."""
    outlined = suppress_repeated_labels(positioned_report(report), REPORT_KEYS, OUTLINE_LABELS, SCOPE)
    return _ordered(forward_fill(outlined, OUTLINE_LABELS, SCOPE))


def instance_report_legacy(report: DataFrame) -> DataFrame:
    """The report as originally emitted: only ResourceName is blanked, by the four-label rule."""
    legacy = suppress_repeated_labels(positioned_report(report), OUTLINE_LABELS, ["ResourceName"], SCOPE)
    return _ordered(legacy)


def instance_report_legacy_rows(report: DataFrame) -> DataFrame:
    """Legacy report rows with ``ReportRow``, their 1-based position in report order per market."""
    legacy = suppress_repeated_labels(positioned_report(report), OUTLINE_LABELS, ["ResourceName"], SCOPE)
    return legacy.select("Market", *REPORT_COLUMNS, legacy["_pos"].alias("ReportRow"))


_W = """(PARTITION BY Market ORDER BY ConsumedQuantity DESC, CustomerCompanyName, SubscriptionId,
        ServiceType, ResourceName, Region)"""

OUTLINE_REPORT_LABELS_SQL = f"""
WITH r AS ({INSTANCE_REPORT_ALL_MARKETS_SQL}),
p AS (SELECT *, LAG(CustomerCompanyName) OVER w AS c0, LAG(SubscriptionId) OVER w AS s0,
             LAG(ServiceType) OVER w AS t0, LAG(ResourceName) OVER w AS n0
      FROM r WINDOW w AS {_W})
SELECT Market,
  CASE WHEN c0 = CustomerCompanyName THEN NULL ELSE CustomerCompanyName END AS CustomerCompanyName,
  CASE WHEN c0 = CustomerCompanyName AND s0 = SubscriptionId THEN NULL ELSE SubscriptionId END
    AS SubscriptionId,
  CASE WHEN c0 = CustomerCompanyName AND s0 = SubscriptionId AND t0 = ServiceType THEN NULL
       ELSE ServiceType END AS ServiceType,
  CASE WHEN c0 = CustomerCompanyName AND s0 = SubscriptionId AND t0 = ServiceType AND n0 = ResourceName
       THEN NULL ELSE ResourceName END AS ResourceName,
  Region, ConsumedQuantity, InstanceCount, ResellerCompanyName
FROM p
"""

INSTANCE_REPORT_LEGACY_SQL = f"""
WITH r AS ({INSTANCE_REPORT_ALL_MARKETS_SQL}),
p AS (SELECT *, LAG(CustomerCompanyName) OVER w AS c0, LAG(SubscriptionId) OVER w AS s0,
             LAG(ServiceType) OVER w AS t0, LAG(ResourceName) OVER w AS n0
      FROM r WINDOW w AS {_W})
SELECT Market, CustomerCompanyName, SubscriptionId, ServiceType,
  CASE WHEN c0 = CustomerCompanyName AND s0 = SubscriptionId AND t0 = ServiceType AND n0 = ResourceName
       THEN NULL ELSE ResourceName END AS ResourceName,
  Region, ConsumedQuantity, InstanceCount, ResellerCompanyName
FROM p
"""

FORWARD_FILL_LABELS_SQL = INSTANCE_REPORT_ALL_MARKETS_SQL

