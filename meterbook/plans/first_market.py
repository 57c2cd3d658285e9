"""Report for the first market, by priority, whose newest delivery is complete.

A delivery is complete when its folder holds a readable usage workbook and a
reseller archive whose first member is safe to read. Markets are tried in
priority order and the first complete one ends the search, so the files of
markets after it are never decoded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.plans.delivery_reports import delivery_inputs
from meterbook.plans.reports import report_order, report_rows
from meterbook.schemas import REPORT_COLUMNS
from meterbook.session import checkpoint_root
from meterbook.sources import landing


class NoCompleteMarket(RuntimeError):
    """No market's newest delivery holds both inputs."""


@dataclass
class MarketChoice:
    chosen: str
    incomplete: dict[str, str] = field(default_factory=dict)
    """The markets that come before the chosen one, with what they lack."""


def first_available_market_report(files: DataFrame, settings: DataFrame) -> tuple[DataFrame, MarketChoice]:
    """The chosen market's report (with Market first) and the record of the choice.

    Raises NoCompleteMarket when no market is complete.
    """
    checkpoint_root(files.sparkSession)
    inputs = delivery_inputs(landing.latest_versions(files))
    newest = dict(inputs.groupBy("Market").agg(F.max("Delivery")).collect())  # one row per market
    incomplete = {}
    for (market,) in settings.orderBy("Priority", "Market").select("Market").collect():
        delivered = inputs.where((F.col("Market") == market) & (F.col("Delivery") == newest.get(market, "")))
        archives = delivered.where((F.col("Kind") == "reseller") & F.col("path").endswith(".zip"))
        if landing.archive_member_audit(archives, versions=False).where(F.col("Status") == "ok").isEmpty():
            incomplete[market] = "no readable reseller archive"
            continue
        books = delivered.where(F.col("Kind") == "usage")
        decoded = landing.decode_workbooks(books).checkpoint(eager=True)
        if books.select("path").join(decoded.where(F.col("_reject").isNotNull()), "path", "left_anti").isEmpty():
            incomplete[market] = "no readable usage workbook"
            continue
        usage = decoded.where(F.col("_reject").isNull()).withColumn("Market", F.lit(market))
        resellers = landing.reseller_archive_unpack(archives, versions=False).withColumn("MemberIndex", F.lit(0))
        rows = report_rows(usage, resellers, by=("Market",)).orderBy(*report_order(("Market",)))
        return rows.select("Market", *REPORT_COLUMNS), MarketChoice(market, incomplete)
    raise NoCompleteMarket(f"no market has a complete newest delivery: {incomplete}")
