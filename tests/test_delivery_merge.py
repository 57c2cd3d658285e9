"""Merging deliveries one by one equals the batch result; re-merging changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from meterbook.operators.usage import latest_usage_lines
from meterbook.plans.deliveries import report_upsert_by_delivery
from meterbook.plans.delivery_merge import current_table, merge_deliveries, merge_delivery
from tests.builders import reseller_rows, usage_rows


def _usage(spark):
    t1, t2, t3 = dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 20), dt.datetime(2026, 3, 5)
    jan, feb = dt.datetime(2026, 1, 10), dt.datetime(2026, 2, 10)
    f1, f2, f3 = "US_RAW_FILE/2026-01/a.xlsx", "US_RAW_FILE/2026-01/a_correction.xlsx", "US_RAW_FILE/2026-02/b.xlsx"
    return usage_rows(spark, [
        {"LineId": 1, "SourceFile": f1, "ArrivedAt": t1, "UsageDate": jan, "ConsumedQuantity": 600.0},
        {"LineId": 2, "SourceFile": f1, "ArrivedAt": t1, "UsageDate": jan, "ConsumedQuantity": 10.0, "ResourceName": "D4"},
        {"LineId": 2, "SourceFile": f1, "ArrivedAt": t1, "UsageDate": jan, "ConsumedQuantity": 10.0, "ResourceName": "D4"},
        {"LineId": 3, "SourceFile": f1, "ArrivedAt": t1, "UsageDate": jan, "ConsumedQuantity": 5.0, "Region": "west"},
        # the correction restates line 1 and moves line 3 to another region
        {"LineId": 1, "SourceFile": f2, "ArrivedAt": t2, "UsageDate": jan, "ConsumedQuantity": 1200.0},
        {"LineId": 3, "SourceFile": f2, "ArrivedAt": t2, "UsageDate": jan, "ConsumedQuantity": 5.0, "Region": "north"},
        {"LineId": 4, "SourceFile": f3, "ArrivedAt": t3, "UsageDate": feb, "ConsumedQuantity": 585.0},
        # a line without a date has no month, yet belongs to the current lines
        {"LineId": 6, "SourceFile": f3, "ArrivedAt": t3, "UsageDate": None, "ConsumedQuantity": 9.0},
        {"LineId": 5, "SourceFile": f3, "ArrivedAt": t3, "UsageDate": jan, "ConsumedQuantity": 0.25, "ResourceName": "D4"},
    ])


def _resellers(spark):
    return reseller_rows(spark, [
        {"SubscriptionId": "S1", "ResellerCompanyName": "North", "ExportFile": "US_RAW_FILE/2026-01/x.zip"},
        {"SubscriptionId": "S1", "ResellerCompanyName": "South", "ExportFile": "US_RAW_FILE/2026-02/x.zip"},
    ])


def test_incremental_merge_equals_batch_and_is_idempotent(spark, scratch):
    usage, resellers = _usage(spark), _resellers(spark)
    got = merge_deliveries(spark, usage, resellers, scratch)
    want = report_upsert_by_delivery(usage, resellers)
    cols = want.columns
    assert got.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(*cols)).count() == 0
    regions = {r.Region for r in got.collect()}
    assert "west" not in regions and "north" in regions
    before = sorted(tuple(r) for r in got.select(*cols).collect())
    merge_delivery(spark, scratch, usage.where(F.col("SourceFile").endswith("a_correction.xlsx")), resellers, 99)
    after = sorted(tuple(r) for r in current_table(spark, scratch, "report").select(*cols).collect())
    assert before == after
    lines = current_table(spark, scratch, "lines").select(*usage.columns)
    assert sorted(map(str, lines.collect())) == sorted(map(str, latest_usage_lines(usage).collect()))
    # resuming skips what was merged
    again = merge_deliveries(spark, usage, resellers, scratch)
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == before
