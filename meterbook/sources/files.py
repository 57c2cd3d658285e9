"""Path-based scans: reseller exports and market folders.

Deliveries live as ``<root>/<M>_RAW_FILE/<delivery>/<file>``. These scans list
files with Spark's ``binaryFile`` source (a glob per market folder, so
unneeded markets are never listed) and decode them in tasks; rows carry the
source path and their market. A listing has one row per path, so file bytes
go straight from the scan to the decoding task without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions import file_name, market_from_path
from meterbook.sources import landing


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``path, modificationTime, length, content`` of the files matching a glob."""
    return spark.read.format("binaryFile").load(pattern).select("path", "modificationTime", "length", "content")


def scan_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """Rows of the reseller exports matching ``pattern``: plain CSV files, and archives' first stored members.

    Columns are bound by header name. Quoted fields may hold commas, doubled
    quotes and line breaks; reader tokens become null. Files that cannot be read
    to their end give no rows (see ``landing.rejected_archives``).
    """
    return landing.readable_exports(landing.decode_reseller_exports(list_files(spark, pattern)))


def scan_markets(
    spark: SparkSession, root: str, markets: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(usage workbook rows, reseller export rows) of all market folders below ``root``.

    Exports may be plain CSV files or archives. Each row carries its Market,
    read from the ``<M>_RAW_FILE`` folder.
    """
    root = root.rstrip("/")
    folders = ",".join(markets) if markets else "*"
    glob = f"{root}/{{{folders}}}_RAW_FILE/*/*" if markets else f"{root}/*_RAW_FILE/*/*"
    files = list_files(spark, glob)
    usage = landing.usage_workbook_scan(files, versions=False)
    kind = landing.file_kind(market_from_path("path"), file_name("path"), exports=(".zip", ".csv"))
    exports = landing.decode_reseller_exports(files.where(kind == "reseller"))
    return usage, landing.readable_exports(exports)


def scan_first_available_market(spark: SparkSession, root: str, settings: DataFrame):
    """The report of the first complete market by priority, from the files below ``root``."""
    from meterbook.plans.first_market import first_available_market_report

    return first_available_market_report(landing.read_landing(spark, root), settings)

