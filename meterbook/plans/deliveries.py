"""The monthly report kept current delivery by delivery, with change times.

Deliveries (usage workbooks) are applied in arrival order. Applying a
delivery replaces the previous version of each line it carries, so a group's
total changes by the new versions' quantities minus the replaced ones'. This
module turns every line version into such +/- contributions, sums them per
group and delivery (a partial/final aggregation), and runs a window per group
over its deliveries only - at most one row per delivery that touched the
group - to find the state after each delivery and when it last changed.
Sums are exact decimals, so adding and removing contributions leaves no
rounding residue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import clean_double, delivery_month, quantity_parts, quantity_total, round_quantity, utc_month
from meterbook.functions.scalar import DEFAULT_UNITS_PER_INSTANCE
from meterbook.operators.resellers import attach_reseller, first_reseller
from meterbook.operators.usage import DEFAULT_SERVICE, keys_present
from meterbook.schemas import REPORT_KEYS

GROUP = ("Market", "UsageMonth", *REPORT_KEYS)
_PARTS = ("_small", "_large", "_huge")


def _contributions(usage: DataFrame, service: str) -> DataFrame:
    needed = ["LineId", "SourceFile", "ArrivedAt", "Market", "ServiceName", *REPORT_KEYS, "UsageDate", "ConsumedQuantity"]
    # Copies of a line within one file are identical: keep one per file. All rows
    # of a line are brought together once, for this step and the window below.
    versions = usage.select(*needed).repartition("LineId").dropDuplicates(["LineId", "SourceFile"])
    qualifies = (
        (F.col("ServiceName") == F.lit(service)) & keys_present(REPORT_KEYS) & F.col("UsageDate").isNotNull()
    )
    v = versions.select(
        "LineId",
        "ArrivedAt",
        "SourceFile",
        F.coalesce(qualifies, F.lit(False)).alias("_ok"),
        F.struct(*[F.col(c) for c in ("Market",)], utc_month("UsageDate").alias("UsageMonth"), *REPORT_KEYS).alias("_g"),
        F.struct(*[part.alias(name) for part, name in zip(quantity_parts(clean_double(F.col("ConsumedQuantity"))), _PARTS)]).alias("_q"),
    )
    # Versions of one line: a handful of rows per window partition.
    w = Window.partitionBy("LineId").orderBy("ArrivedAt", "SourceFile")
    v = v.withColumn("_prev", F.lag(F.struct("_ok", "_g", "_q")).over(w))
    # Each version adds itself to its group and takes the version it replaces
    # out of that version's group: both contributions come from one pass.
    plus = F.when(F.col("_ok"), F.struct(F.col("_g").alias("_g"), F.col("_q").alias("_dq"), F.lit(1).alias("_dn")))
    minus = F.when(
        F.coalesce(F.col("_prev._ok"), F.lit(False)),
        F.struct(F.col("_prev._g").alias("_g"), F.struct(*[(-F.col(f"_prev._q.{p}")).alias(p) for p in _PARTS]).alias("_dq"), F.lit(-1).alias("_dn")),
    )
    events = v.select("ArrivedAt", "SourceFile", F.explode(F.array(plus, minus)).alias("_e")).where(
        F.col("_e").isNotNull()
    )
    return events.select("_e._g", "ArrivedAt", "SourceFile", "_e._dq.*", "_e._dn")


def report_upsert_by_delivery(
    usage: DataFrame,
    resellers: DataFrame,
    service: str = DEFAULT_SERVICE,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
) -> DataFrame:
    """The monthly report after every delivery, with the arrival time of each row's last change."""
    events = _contributions(usage, service)
    per_delivery = events.groupBy("_g", "ArrivedAt", "SourceFile").agg(
        *[F.sum(p).alias(p) for p in _PARTS], F.sum("_dn").alias("_dn")
    )
    w = Window.partitionBy("_g").orderBy("ArrivedAt", "SourceFile")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    states = per_delivery.withColumn("_q", quantity_total([F.sum(p).over(running) for p in _PARTS])).withColumn("_n", F.sum("_dn").over(running))
    states = states.withColumn(
        "_value",
        F.when(F.col("_n") > 0, round_quantity("_q")),
    ).withColumn("_exists", F.col("_n") > 0)
    prev = F.lag(F.struct("_exists", "_value")).over(w)
    states = states.withColumn("_prev", prev).withColumn(
        "_changed",
        F.col("_exists")
        & (
            F.col("_prev").isNull()
            | ~F.col("_prev._exists")
            | (F.col("_prev._value") != F.col("_value"))
        ),
    )
    final = states.groupBy("_g").agg(
        F.max_by(F.struct("_exists", "_value"), F.struct("ArrivedAt", "SourceFile")).alias("_last"),
        F.max(F.when(F.col("_changed"), F.col("ArrivedAt"))).alias("UpdatedAt"),
    )
    final = final.where(F.col("_last._exists")).select(
        "_g.*", F.col("_last._value").alias("ConsumedQuantity"), "UpdatedAt"
    )
    final = final.withColumn(
        "InstanceCount", F.bround(F.col("ConsumedQuantity").cast("double") / F.lit(float(units_per_instance)), 0).cast("long")
    )
    export_month = F.to_date(F.concat(delivery_month("ExportFile"), F.lit("-01")), "yyyy-MM-dd")
    lookup = first_reseller(resellers.withColumn("UsageMonth", export_month), by=("Market", "UsageMonth"), with_count=False)
    out = attach_reseller(final, lookup, by=("Market", "UsageMonth"))
    return out.select(*GROUP, "ConsumedQuantity", "InstanceCount", "ResellerCompanyName", "UpdatedAt")
