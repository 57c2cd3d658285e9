"""Merging usage deliveries one by one into a monthly report table.

State below ``state_root``:

* ``lines/v=<version>/`` - current line versions of some (Market, UsageMonth)
  partitions, written by one merge;
* ``report/v=<version>/`` - monthly report rows of those partitions, with
  ``UpdatedAt``, the arrival time of the delivery that last changed a row;
* ``manifest/`` - a change log saying which version holds each partition of
  each table; written after the data, so a merge becomes visible at once;
* ``merged/`` - one row per merged delivery.

A delivery touches only the months of its lines and of the versions those
lines replace: only those partitions get new versions. Nothing is deleted;
earlier versions stay readable until someone removes them. A delivery already
listed in ``merged`` is skipped, so a rerun after a stop resumes with the next
one, and merging a delivery again leaves both tables unchanged (the newest
version of a line wins, and unchanged rows keep their ``UpdatedAt``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions import utc_month
from meterbook.operators.usage import latest_usage_lines, merge_latest_lines
from meterbook.plans.monthly import monthly_instance_report
from meterbook.schemas import REPORT_KEYS, USAGE_LINES
from meterbook.sinks.files import path_exists
from meterbook.streaming.changelog import ChangeLog

PARTS = ("Market", "UsageMonth")
# Lines without a date are kept under this month: they may replace dated versions.
UNDATED = "1900-01-01"
_LINE_COLUMNS = [f.name for f in USAGE_LINES.fields]


def _state_month():
    return F.coalesce(utc_month("UsageDate"), F.lit(UNDATED).cast("date"))


def _manifest(state_root: str) -> ChangeLog:
    return ChangeLog(f"{state_root}/manifest", ["Table", *PARTS])


def current_table(spark: SparkSession, state_root: str, table: str) -> DataFrame | None:
    """The current rows of ``table`` ('lines' or 'report'), or None before the first merge."""
    manifest = _manifest(state_root)
    root = f"{state_root}/{table}"
    if not manifest.exists(spark) or not path_exists(spark, root):
        return None
    versions = manifest.current(spark).where(F.col("Table") == table).select(*PARTS, "v")
    # One row per partition of the table: bounded by markets times months.
    data = spark.read.parquet(root)
    return data.join(F.broadcast(versions), on=[*PARTS, "v"], how="left_semi").drop("v")


def merge_delivery(
    spark: SparkSession, state_root: str, delivery: DataFrame, resellers: DataFrame, sequence: int
) -> list:
    """Merge one delivery's usage lines as merge number ``sequence``; return the partitions touched."""
    lines = current_table(spark, state_root, "lines")
    delivery = delivery.select(*_LINE_COLUMNS)
    if lines is not None:
        previous = lines.join(delivery.select("LineId").distinct(), "LineId", "left_semi").select(*_LINE_COLUMNS)
        current = merge_latest_lines(previous, delivery)
    else:
        previous, current = None, latest_usage_lines(delivery)
    current = current.withColumn("UsageMonth", _state_month()).persist()
    touched = current.select(*PARTS)
    if previous is not None:
        touched = touched.union(previous.select("Market", _state_month().alias("UsageMonth")))
    parts = sorted({(r[0], r[1]) for r in touched.distinct().collect()})  # months of one delivery
    if not parts:
        current.unpersist()
        return []
    in_parts = F.struct(*PARTS).isin(*[F.struct(F.lit(m), F.lit(d)) for m, d in parts])
    if lines is not None:
        kept = lines.where(in_parts).join(current.select("LineId"), "LineId", "left_anti")
        new_lines = kept.select(*_LINE_COLUMNS, "UsageMonth").unionByName(current)
    else:
        new_lines = current
    line_version = uuid.uuid4().hex
    new_lines.select(*_LINE_COLUMNS, "UsageMonth").write.mode("errorifexists").parquet(
        f"{state_root}/lines/v={line_version}"
    )
    current.unpersist()

    fresh = spark.read.parquet(f"{state_root}/lines/v={line_version}").drop("UsageMonth")
    rows = monthly_instance_report(fresh, resellers)
    arrived = delivery.agg(F.max("ArrivedAt")).first()[0]
    old = current_table(spark, state_root, "report")
    keys = [*PARTS, *REPORT_KEYS]
    values = F.struct("ConsumedQuantity", "InstanceCount", "ResellerCompanyName")
    if old is not None:
        old = old.where(in_parts).select(*keys, values.alias("_old"), F.col("UpdatedAt").alias("_old_at"))
        joined = rows.join(old, on=keys, how="left")
        same = F.coalesce(F.col("_old").eqNullSafe(values), F.lit(False))
        rows = joined.withColumn("UpdatedAt", F.when(same, F.col("_old_at")).otherwise(F.lit(arrived)))
        rows = rows.drop("_old", "_old_at")
    else:
        rows = rows.withColumn("UpdatedAt", F.lit(arrived))
    report_version = uuid.uuid4().hex
    rows.write.mode("errorifexists").parquet(f"{state_root}/report/v={report_version}")

    entries = [(t, m, d, v) for m, d in parts for t, v in (("lines", line_version), ("report", report_version))]
    switch = spark.createDataFrame(entries, "Table string, Market string, UsageMonth date, v string")
    _manifest(state_root).write(switch, sequence)
    return parts


def merge_deliveries(spark: SparkSession, usage: DataFrame, resellers: DataFrame, state_root: str) -> DataFrame:
    """Merge every delivery of ``usage`` in arrival order, resuming after the last merged one.

    Returns the current report table.
    """
    merged_root = f"{state_root}/merged"
    done = set()
    if path_exists(spark, merged_root):
        done = {r[0] for r in spark.read.parquet(merged_root).select("SourceFile").collect()}
    sequence = len(done)
    deliveries = usage.groupBy("SourceFile").agg(F.max("ArrivedAt").alias("ArrivedAt"))
    # One row per delivered file, in arrival order.
    for r in deliveries.orderBy("ArrivedAt", "SourceFile").collect():
        if r.SourceFile in done:
            continue
        merge_delivery(spark, state_root, usage.where(F.col("SourceFile") == r.SourceFile), resellers, sequence)
        sequence += 1
        record = spark.createDataFrame([(r.SourceFile, r.ArrivedAt)], "SourceFile string, ArrivedAt timestamp")
        record.write.mode("append").parquet(merged_root)
    report = current_table(spark, state_root, "report")
    if report is None:
        empty = monthly_instance_report(usage.limit(0), resellers.limit(0))
        return empty.withColumn("UpdatedAt", F.lit(None).cast("timestamp"))
    return report
