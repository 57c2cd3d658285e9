"""Laws the reports keep, and edge cases of the lookups and market choice."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterbook import tables
from meterbook.operators.resellers import left_lookup
from meterbook.plans import reports
from meterbook.plans.deliveries import report_upsert_by_delivery
from meterbook.plans.first_market import NoCompleteMarket, first_available_market_report
from meterbook.plans.monthly import monthly_instance_report
from meterbook.schemas import FILE_ARRIVALS, REPORT_COLUMNS, USAGE_LINES
from meterbook.streaming import late as stream_late
from tests.builders import reseller_rows, usage_rows


def test_all_markets_equals_union_of_single_markets(spark, data_root):
    root = f"{data_root}/sf0.01"
    usage, resellers = tables.usage_lines(spark, root), tables.reseller_lines(spark, root)
    every = reports.instance_report_all_markets(usage, resellers)
    union = None
    for m in [r[0] for r in usage.select("Market").distinct().collect()]:
        one = reports.instance_report(usage, resellers, market=m).withColumn("Market", F.lit(m)).select("Market", *REPORT_COLUMNS)
        union = one if union is None else union.unionByName(one)
    every = every.select("Market", *REPORT_COLUMNS)
    assert every.exceptAll(union).count() == 0 and union.exceptAll(every).count() == 0


def test_report_does_not_depend_on_partitioning(spark, data_root):
    root = f"{data_root}/sf0.01"
    usage, resellers = tables.usage_lines(spark, root), tables.reseller_lines(spark, root)
    base = reports.instance_report_all_markets(usage, resellers).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = reports.instance_report_all_markets(usage.repartition(13), resellers.repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
    totals = reports.report_rows(usage, resellers).groupBy("Market").agg(F.sum("ConsumedQuantity").alias("q"))
    rounded = (
        usage.where((F.col("ServiceName") == "Virtual Machines"))
        .transform(lambda d: reports.sum_usage(d))
        .groupBy("Market")
        .agg(F.sum(F.bround("ConsumedQuantity", 0).cast("long")).alias("q"))
    )
    assert sorted(totals.collect()) == sorted(rounded.collect())


def test_raw_lookup_fans_out_and_matches_null_keys(spark):
    left = spark.createDataFrame(
        [("US", "a", 1), ("US", None, 2), ("US", "z", 3)], "Market string, SubscriptionId string, v int"
    )
    right = spark.createDataFrame(
        [("US", "a", "R1"), ("US", "a", "R1"), ("US", "a", "R2"), ("US", None, "RN"), ("UK", "z", "X")],
        "Market string, SubscriptionId string, ResellerCompanyName string",
    )
    got = sorted(
        (tuple(r) for r in left_lookup(left, right, ["Market", "SubscriptionId"], ["ResellerCompanyName"], ["Market"]).collect()),
        key=str,
    )
    assert got == sorted([
        ("US", "a", 1, "R1"), ("US", "a", 1, "R1"), ("US", "a", 1, "R2"), ("US", None, 2, "RN"), ("US", "z", 3, None)
    ], key=str)


def test_no_complete_market_fails_clearly(spark, data_root):
    settings = tables.market_settings(spark, f"{data_root}/sf0.01")
    t = dt.datetime(2027, 1, 2)
    files = spark.createDataFrame(
        [("landing/US_RAW_FILE/2026-12/US_CMPFile_p000_001.zip", t, 3, b"bad")], FILE_ARRIVALS
    )
    with pytest.raises(NoCompleteMarket):
        first_available_market_report(files, settings)


def test_late_watermark_does_not_depend_on_batches(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    table = pq.read_table(f"{root}/usage_lines.parquet")
    arrived = table.column("ArrivedAt").to_pylist()
    cut = sorted(set(arrived))[len(set(arrived)) // 2]
    import pyarrow.compute as pc

    for name, mask in (("p0", pc.less(table.column("ArrivedAt"), cut)), ("p1", pc.greater_equal(table.column("ArrivedAt"), cut))):
        os.makedirs(f"{scratch}/src/{name}")
        pq.write_table(table.filter(mask), f"{scratch}/src/{name}/usage_lines.parquet")
    now = {"availableNow": True}

    def run(src, base):
        stream = (
            spark.readStream.schema(USAGE_LINES).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "usage_lines.parquet").option("maxFilesPerTrigger", 1).parquet(src)
        )
        q = stream_late.run_late_usage_watermark(stream, f"{base}/state", f"{base}/ckpt", 3, now)
        q.awaitTermination()
        return stream_late.read_daily_totals(spark, f"{base}/state", 3)

    split = run(f"{scratch}/src", f"{scratch}/a")
    whole = run(root, f"{scratch}/b")
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    assert split.agg(F.sum("LateLines")).first()[0] > 0


def test_one_delivery_cut_over_two_batches_gives_the_same_late_lines(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [
        {"LineId": 1, "ArrivedAt": day(5), "UsageDate": day(4)},
        {"LineId": 2, "ArrivedAt": day(20), "UsageDate": day(19)},
        {"LineId": 3, "ArrivedAt": day(20), "UsageDate": day(6)},  # late only if its own delivery counted
        {"LineId": 4, "ArrivedAt": day(25), "UsageDate": day(6)},
    ]

    def totals(name, parts):
        for k, part in enumerate(parts):
            usage_rows(spark, part).coalesce(1).write.parquet(f"{scratch}/{name}/{k}")
            stream = spark.readStream.schema(USAGE_LINES).option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}")
            stream_late.run_late_usage_watermark(stream, f"{scratch}/{name}-state", f"{scratch}/{name}-ckpt", 3, {"availableNow": True}).awaitTermination()
        return sorted(stream_late.read_daily_totals(spark, f"{scratch}/{name}-state", 3).collect())

    whole = totals("whole", [rows[:1], rows[1:3], rows[3:]])
    assert totals("cut", [rows[:2], rows[2:3], rows[3:]]) == whole
    assert [(r.UsageDay.day, r.Lines, r.LateLines) for r in whole] == [(4, 1, 0), (6, 1, 1), (19, 1, 0)]


@pytest.mark.parametrize("quantities, total", [([0.1, 5.3, 0.1], 6), ([1e300, 2e17, 0.5, -1e300, -2e17, 1.0], 2)])
def test_sums_do_not_depend_on_row_order(spark, quantities, total):
    day = dt.datetime(2026, 1, 3)
    resellers = reseller_rows(spark, [{"SubscriptionId": "S1"}])
    found = set()
    for order in (quantities, quantities[1:] + quantities[:1]):
        usage = usage_rows(spark, [{"LineId": k, "ConsumedQuantity": q, "UsageDate": day} for k, q in enumerate(order)]).coalesce(1)
        found.add(reports.report_rows(usage, resellers).first().ConsumedQuantity)
        found.add(monthly_instance_report(usage, resellers).first().ConsumedQuantity)
        found.add(report_upsert_by_delivery(usage, resellers).first().ConsumedQuantity)
    assert found == {total}
