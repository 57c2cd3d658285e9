"""Daily virtual-machine totals by usage date, closing days behind a watermark.

The watermark at a delivery is the greatest usage date of all earlier
deliveries of the same market minus a lateness allowance; a day is closed once the watermark has
passed its end. A line whose day was already closed when it arrived is set
aside as late instead of changing a closed total. Deliveries are ordered by
arrival time, inside a micro-batch as well as across batches, so the result
does not depend on how deliveries are split into micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions import utc_date
from meterbook.operators.usage import DEFAULT_SERVICE, filter_service, quantity_sum
from meterbook.streaming.changelog import ChangeLog


def _day_end(day):
    """The instant a UTC calendar day ends, whatever the session time zone."""
    return F.timestamp_seconds((F.unix_date(day) + F.lit(1)).cast("long") * F.lit(86400))


def run_late_usage_watermark(
    usage_stream: DataFrame,
    state_root: str,
    checkpoint: str,
    allowance_days: int = 3,
    trigger: dict | None = None,
    service: str = DEFAULT_SERVICE,
) -> StreamingQuery:
    """Keep day totals, late lines and the watermark under ``state_root``."""
    marks = ChangeLog(f"{state_root}/marks", ["Market", "ArrivedAt"])
    days = ChangeLog(f"{state_root}/days", ["Market", "UsageDay", "batch_id"])
    late = ChangeLog(f"{state_root}/late", ["LineId", "SourceFile", "batch_id"])
    allowance = dt.timedelta(days=allowance_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Read once for the marks, the totals and the late lines.
        rows = filter_service(batch, service).where(F.col("UsageDate").isNotNull()).persist()
        # One row per market and delivery: a small table, also over all batches.
        in_batch = rows.groupBy("Market", "ArrivedAt").agg(F.max("UsageDate").alias("MaxUsage"))
        known = in_batch
        if marks.exists(spark):
            known = known.unionByName(marks.log(spark).where(F.col("batch") < batch_id).select(*in_batch.columns))
        # Only earlier deliveries count: other parts of the same one may come in another batch.
        earlier = Window.partitionBy("Market").orderBy("ArrivedAt").rowsBetween(Window.unboundedPreceding, -1)
        per_delivery = known.groupBy("Market", "ArrivedAt").agg(F.max("MaxUsage").alias("_max"))
        seen_max = F.max("_max").over(earlier)
        wm = per_delivery.withColumn("_watermark", seen_max - F.expr(f"INTERVAL {allowance.days} DAYS"))
        tagged = rows.join(
            F.broadcast(wm.select("Market", "ArrivedAt", "_watermark")), on=["Market", "ArrivedAt"], how="left"
        )
        tagged = tagged.withColumn("UsageDay", utc_date("UsageDate")).withColumn(
            "_late", F.coalesce(_day_end(F.col("UsageDay")) <= F.col("_watermark"), F.lit(False))
        )
        on_time = tagged.where(~F.col("_late")).groupBy("Market", "UsageDay").agg(
            F.count(F.lit(1)).alias("Lines"),
            quantity_sum().alias("ConsumedQuantity"),
        )
        late_rows = tagged.where(F.col("_late")).select(
            "LineId", "SourceFile", "Market", "UsageDay", "UsageDate", "ArrivedAt", "ConsumedQuantity", "_watermark"
        )
        days.write(on_time.withColumn("batch_id", F.lit(batch_id)), batch_id)
        late.write(late_rows.withColumn("batch_id", F.lit(batch_id)), batch_id)
        marks.write(in_batch, batch_id)
        rows.unpersist()

    writer = usage_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_daily_totals(spark, state_root: str, allowance_days: int = 3) -> DataFrame:
    """Per market and usage day: on-time lines and quantity, late lines, and whether the day is closed."""
    days = ChangeLog(f"{state_root}/days", []).log(spark)
    late = ChangeLog(f"{state_root}/late", []).log(spark)
    marks = ChangeLog(f"{state_root}/marks", []).log(spark)
    watermark = marks.groupBy("Market").agg(
        (F.max("MaxUsage") - F.expr(f"INTERVAL {allowance_days} DAYS")).alias("_wm")
    )
    totals = days.groupBy("Market", "UsageDay").agg(
        F.sum("Lines").cast("long").alias("Lines"), F.sum("ConsumedQuantity").alias("ConsumedQuantity")
    )
    late_counts = late.groupBy("Market", "UsageDay").agg(F.count(F.lit(1)).alias("LateLines"))
    out = totals.join(late_counts, on=["Market", "UsageDay"], how="full_outer")
    out = out.join(F.broadcast(watermark), on="Market", how="left")  # one row per market
    return out.select(
        "Market",
        "UsageDay",
        F.coalesce("Lines", F.lit(0).cast("long")).alias("Lines"),
        F.coalesce("ConsumedQuantity", F.lit(0.0)).alias("ConsumedQuantity"),
        F.coalesce("LateLines", F.lit(0).cast("long")).alias("LateLines"),
        F.coalesce(_day_end(F.col("UsageDay")) <= F.col("_wm"), F.lit(False)).alias("Closed"),
    )
