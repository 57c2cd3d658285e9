"""Incremental usage totals, instance report and reseller lookup.

The running sums live in Spark's checkpointed state store (a streaming
aggregation in update mode); each micro-batch hands only the groups it
changed to ``foreachBatch``, which finishes them (rounding, reseller lookup)
and logs them to a change-log table. Restarting from the checkpoint neither
loses nor double-counts rows, and a replayed batch rewrites its own log
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions import instance_count, is_present, round_quantity
from meterbook.functions.scalar import DEFAULT_UNITS_PER_INSTANCE
from meterbook.functions.sqltext import present
from meterbook.operators.resellers import FIRST_RESELLER_SQL, pair_rows, attach_reseller, first_reseller, has_numeric
from meterbook.functions.missing import MISSING_TOKENS
from meterbook.operators.usage import DEFAULT_SERVICE, drop_null_keys, filter_service, quantity_sum
from meterbook.plans.reports import INSTANCE_REPORT_ALL_MARKETS_SQL
from meterbook.schemas import REPORT_COLUMNS, REPORT_KEYS
from meterbook.streaming.changelog import ChangeLog

TOTALS_KEYS = ("Market", "SubscriptionId")
REPORT_TABLE_KEYS = ("Market", *REPORT_KEYS)
LOOKUP_KEYS = ("Market", "SubscriptionKey")


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()


def usage_totals(usage_stream: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Running virtual-machine lines and quantity per market and exact subscription id."""
    rows = filter_service(usage_stream, service).where(is_present("SubscriptionId"))
    return rows.groupBy(*TOTALS_KEYS).agg(
        F.count(F.lit(1)).alias("Lines"),
        quantity_sum().alias("_q"),
    )


def run_usage_totals(
    usage_stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the totals table at ``target`` current; returns the running query."""
    log = ChangeLog(target, TOTALS_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            *TOTALS_KEYS, "Lines", F.col("_q").alias("ConsumedQuantity")
        )
        log.write(changed, batch_id)

    return _start(usage_totals(usage_stream), handle, checkpoint, trigger)


def report_totals(usage_stream: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Running unrounded quantity per market and report keys."""
    rows = drop_null_keys(filter_service(usage_stream, service))
    return rows.groupBy(*REPORT_TABLE_KEYS).agg(quantity_sum().alias("_q"))


def run_instance_report(
    usage_stream: DataFrame,
    resellers: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
) -> StreamingQuery:
    """Keep the all-markets instance report at ``target`` current.

    ``resellers`` is a static table; its one-reseller-per-subscription lookup
    is joined to the changed groups of each micro-batch only.
    """
    log = ChangeLog(target, REPORT_TABLE_KEYS)
    lookup = first_reseller(resellers, with_count=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rounded = batch.select(
            *REPORT_TABLE_KEYS, round_quantity(F.col("_q")).alias("ConsumedQuantity")
        ).withColumn("InstanceCount", instance_count("ConsumedQuantity", units_per_instance))
        changed = attach_reseller(rounded, lookup).select("Market", *REPORT_COLUMNS)
        log.write(changed, batch_id)

    return _start(report_totals(usage_stream), handle, checkpoint, trigger)


def reseller_lookup(reseller_stream: DataFrame) -> DataFrame:
    """Running smallest surviving reseller name and number of names per subscription key.

    The per-key name set kept in state is bounded by the resellers of a market.
    """
    rows = pair_rows(reseller_stream, MISSING_TOKENS).where(has_numeric())
    return rows.groupBy(*LOOKUP_KEYS).agg(
        F.min("ResellerCompanyName").alias("ResellerCompanyName"),
        F.size(F.collect_set("ResellerCompanyName")).cast("long").alias("ResellerCount"),
    )


def run_reseller_lookup(
    reseller_stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the reseller lookup table at ``target`` current."""
    log = ChangeLog(target, LOOKUP_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    return _start(reseller_lookup(reseller_stream), handle, checkpoint, trigger)


STREAMING_USAGE_TOTALS_SQL = f"""
SELECT Market, SubscriptionId, COUNT(*) AS Lines,
       COALESCE(SUM(CASE WHEN isnan(ConsumedQuantity) THEN NULL ELSE ConsumedQuantity END), 0)
         AS ConsumedQuantity
FROM usage_lines WHERE ServiceName = 'Virtual Machines' AND {present('SubscriptionId')}
GROUP BY Market, SubscriptionId
"""

STREAMING_INSTANCE_REPORT_SQL = INSTANCE_REPORT_ALL_MARKETS_SQL

STREAMING_RESELLER_LOOKUP_SQL = FIRST_RESELLER_SQL


def usage_rows_from_arrivals(files_stream: DataFrame) -> DataFrame:
    """Decoded usage rows of the workbooks in a stream of arriving files.

    Each arriving file is decoded once, in the micro-batch that lists it;
    unreadable workbooks give no rows.
    """
    from meterbook.functions import file_name, market_from_path
    from meterbook.sources.landing import decode_workbooks

    books = files_stream.where(F.col("path").endswith(".xlsx") & ~file_name("path").startswith("~$"))
    decoded = decode_workbooks(books.select("path", "content"))
    return decoded.where(F.col("_reject").isNull()).withColumn("Market", market_from_path("path"))


def run_landing_report(
    files_stream: DataFrame,
    resellers: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
) -> StreamingQuery:
    """Keep the instance report current straight from workbooks landing in a watched folder."""
    return run_instance_report(
        usage_rows_from_arrivals(files_stream), resellers, target, checkpoint, trigger, units_per_instance
    )
