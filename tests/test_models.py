"""Checks for the jobs without an SQL statement: brute force and constructed cases (data made up for the tests)."""

import datetime as dt
import io
import zipfile

from meterbook import tables
from meterbook.plans import reports
from meterbook.plans.first_market import first_available_market_report
from meterbook.plans.forecasting import monthly_usage_forecast, usage_anomaly_detection
from meterbook.plans.segments import customer_usage_clustering
from tests.builders import usage_rows


def _monthly_lines(spark, quantities, sub="s1", start_month=1):
    rows = []
    for i, q in enumerate(quantities):
        rows.append({"SubscriptionId": sub, "UsageDate": dt.datetime(2026, start_month + i, 10), "ConsumedQuantity": q})
    return rows


def test_forecast_follows_a_linear_trend(spark):
    rows = _monthly_lines(spark, [585.0, 1170.0, 1755.0, 2340.0]) + _monthly_lines(spark, [100.0], sub="s2", start_month=3)
    got = {r.SubscriptionId: r for r in monthly_usage_forecast(usage_rows(spark, rows)).collect()}
    assert got["s1"].ForecastMonth == dt.date(2026, 5, 1)
    assert abs(got["s1"].ForecastQuantity - 2925.0) < 1e-6 and got["s1"].ForecastInstanceCount == 5
    assert got["s2"].ForecastQuantity == 100.0 and got["s2"].Months == 1


def test_anomaly_flags_only_the_spike(spark):
    rows = [
        {"SubscriptionId": "s1", "UsageDate": dt.datetime(2026, 1, d), "ConsumedQuantity": 10.0 + (d % 3)}
        for d in range(1, 29)
    ]
    rows.append({"SubscriptionId": "s1", "UsageDate": dt.datetime(2026, 1, 29), "ConsumedQuantity": 900.0})
    flagged = usage_anomaly_detection(usage_rows(spark, rows)).where("IsAnomaly").collect()
    assert [r.UsageDay for r in flagged] == [dt.date(2026, 1, 29)]


def test_segments_separate_distinct_profiles(spark):
    rows = []
    for c in range(6):
        family, region = ("Dv3", "east") if c < 3 else ("Ev5", "west")
        for d in range(1, 4):
            rows.append({"CustomerCompanyName": f"C{c}", "SubscriptionId": f"s{c}", "ServiceType": family,
                         "Region": region, "UsageDate": dt.datetime(2026, 1, d), "ConsumedQuantity": 50.0})
    got = {r.CustomerCompanyName: r.Cluster for r in customer_usage_clustering(usage_rows(spark, rows), k=2).collect()}
    assert len({got["C0"], got["C1"], got["C2"]}) == 1
    assert len({got["C3"], got["C4"], got["C5"]}) == 1
    assert got["C0"] != got["C3"]


def test_watermark_sets_aside_lines_for_closed_days(spark, scratch):
    import os

    from meterbook.schemas import USAGE_LINES
    from meterbook.streaming import late as stream_late

    t1, t2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 15)
    first = [{"UsageDate": dt.datetime(2026, 1, d), "ArrivedAt": t1, "ConsumedQuantity": 1.0} for d in range(1, 32)]
    second = [
        {"UsageDate": dt.datetime(2026, 1, 2), "ArrivedAt": t2, "ConsumedQuantity": 5.0, "SourceFile": "late.xlsx"},
        {"UsageDate": dt.datetime(2026, 1, 30), "ArrivedAt": t2, "ConsumedQuantity": 7.0, "SourceFile": "late.xlsx"},
    ]
    for name, rows in (("a", first), ("b", second)):
        usage_rows(spark, rows).coalesce(1).write.parquet(os.path.join(scratch, "src", name))
    stream = spark.readStream.schema(USAGE_LINES).option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch, "src"))
    q = stream_late.run_late_usage_watermark(stream, f"{scratch}/state", f"{scratch}/ckpt", 3, {"availableNow": True})
    q.awaitTermination()
    days = {r.UsageDay: r for r in stream_late.read_daily_totals(spark, f"{scratch}/state", 3).collect()}
    assert days[dt.date(2026, 1, 2)].LateLines == 1 and days[dt.date(2026, 1, 2)].ConsumedQuantity == 1.0
    assert days[dt.date(2026, 1, 30)].LateLines == 0 and days[dt.date(2026, 1, 30)].ConsumedQuantity == 8.0
    assert days[dt.date(2026, 1, 2)].Closed and not days[dt.date(2026, 1, 30)].Closed


def test_exported_workbook_summary_counts_report_rows(spark, data_root):
    from meterbook import jobs

    root = f"{data_root}/sf0.01"
    summary = {r.Market: (r.DataRows, r.DataColumns) for r in jobs.workbook_load_summary(spark, root).collect()}
    per_market = {r.Market: r["count"] for r in reports.report_rows(
        tables.usage_lines(spark, root), tables.reseller_lines(spark, root)).groupBy("Market").count().collect()}
    assert {m: rows for m, (rows, _) in summary.items()} == per_market
    assert all(cols == 8 for _, cols in summary.values())
