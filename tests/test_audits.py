"""Audit jobs on hand-built rows whose results follow from the rule each row stands for."""

import datetime as dt

from meterbook.operators.usage import latest_usage_lines
from meterbook.plans import monthly, quality, reports, reseller_audits
from tests.builders import reseller_rows, usage_rows


def test_month_diff_compares_with_the_calendar_month_before(spark):
    jan, feb, apr = (dt.datetime(2026, m, 10) for m in (1, 2, 4))
    used = [
        (jan, "D2", 585.0), (jan, "D4", 585.0), (jan, "D8", 1170.0),
        (feb, "D4", 585.0), (feb, "D8", 585.0), (feb, "D16", 585.0),
        (apr, "D2", 585.0),  # March is empty, so nothing is gone in April
    ]
    usage = usage_rows(spark, [{"UsageDate": d, "ResourceName": n, "ConsumedQuantity": q} for d, n, q in used])
    report = monthly.monthly_instance_report(latest_usage_lines(usage), reseller_rows(spark, []))
    got = {(r.UsageMonth.month, r.ResourceName, r.Change, r.PreviousCount, r.CurrentCount) for r in monthly.report_month_diff(report).collect()}
    assert got == {
        (1, "D2", "new", None, 1), (1, "D4", "new", None, 1), (1, "D8", "new", None, 2),
        (2, "D2", "gone", 1, None), (2, "D8", "changed", 2, 1), (2, "D16", "new", None, 1),
        (4, "D2", "new", None, 1),
    }


def test_unmatched_subscriptions_name_the_first_reason(spark):
    usage = usage_rows(spark, [
        {"SubscriptionId": "ABC", "ConsumedQuantity": 10.0},
        {"SubscriptionId": "ABC", "ConsumedQuantity": 20.0, "ResourceName": "D4"},
        {"SubscriptionId": " d "},
        {"SubscriptionId": "valueless"},
        {"SubscriptionId": "nowhere"},
        {"SubscriptionId": "matched"},
    ])
    resellers = reseller_rows(spark, [
        {"SubscriptionId": "Abc"}, {"SubscriptionId": "D"}, {"SubscriptionId": "Matched"},
        {"SubscriptionId": "Valueless", "Amount": None},
        {"SubscriptionId": "nowhere", "MemberIndex": 1},
    ])
    got = reseller_audits.unmatched_subscriptions(reports.report_rows(usage, resellers), resellers)
    assert {(r.SubscriptionId, r.Reason, r.ReportRows, r.ConsumedQuantity) for r in got.collect()} == {
        ("ABC", "case", 2, 30), (" d ", "space", 1, 1), ("valueless", "no_values", 1, 1), ("nowhere", "absent", 1, 1),
    }


def test_stale_members_count_what_the_first_member_of_their_archive_lacks(spark):
    stale = [{"MemberIndex": 1, "MemberName": "old.csv", "SubscriptionId": s} for s in ("A", "a", "b", "N/A", None)]
    resellers = reseller_rows(spark, [*stale, {"SubscriptionId": "B"}, {"SubscriptionId": "a", "ExportFile": "US_RAW_FILE/2026-02/x.zip"}])
    (r,) = reseller_audits.stale_archive_members(resellers).collect()
    assert (r.MemberIndex, r.MemberName, r.Rows, r.Subscriptions, r.NotInFirst) == (1, "old.csv", 5, 2, 1)


def test_quality_report_counts_each_defect_of_a_workbook(spark):
    usage = usage_rows(spark, [
        {"LineId": 1}, {"LineId": 1},
        {"Region": "N/A"},
        {"ConsumedQuantity": float("nan")}, {"ConsumedQuantity": None}, {"ConsumedQuantity": -1.0},
        {"ServiceName": " virtual machines "},
        {"SubscriptionId": "Abc"},
    ])
    (r,) = quality.usage_quality_report(usage).collect()
    assert r.asDict() == {
        "SourceFile": "US_RAW_FILE/2026-01/US_PartnerCenter_p000.xlsx", "Rows": 8, "MissingKey": 1, "MissingQuantity": 2,
        "NegativeQuantity": 1, "ServiceVariant": 1, "UpperCaseId": 1, "RepeatedRows": 1,
    }


def test_completeness_has_a_row_for_every_market_and_month(spark):
    usage = usage_rows(spark, [
        {"Market": m, "SourceFile": f"{m}_RAW_FILE/{f}"}
        for m, f in (("US", "2026-01/a.xlsx"), ("US", "2026-01/a_correction.xlsx"), ("US", "2026-02/b.xlsx"), ("UK", "2026-01/a_correction.xlsx"))
    ])
    resellers = reseller_rows(spark, [
        {"Market": m, "ExportFile": f"{m}_RAW_FILE/{f}"} for m, f in (("US", "2026-02/x.zip"), ("US", "2026-02/x.zip"), ("UK", "2026-01/x.zip"))
    ])
    settings = spark.createDataFrame([("US",), ("UK",), ("NL",)], "Market string")
    assert {tuple(r) for r in quality.delivery_completeness(usage, resellers, settings).collect()} == {
        ("US", "2026-01", 1, 1, 0, False), ("US", "2026-02", 1, 0, 1, True),
        ("UK", "2026-01", 0, 1, 1, False), ("UK", "2026-02", 0, 0, 0, False),
        ("NL", "2026-01", 0, 0, 0, False), ("NL", "2026-02", 0, 0, 0, False),
    }
