"""Validation reasons on constructed usage lines (values made up for the tests)."""

from meterbook.plans.quality import split_valid_lines, usage_validation_quarantine
from tests.builders import usage_rows


def _settings(spark):
    return spark.createDataFrame(
        [("US", 1, "USD", "us", "US_RAW_FILE", "US_COMP_FILE", "u.xlsx", "r.zip", "c.xlsx")],
        "Market string, Priority int, Currency string, ConfigSection string, InputFolder string, "
        "OutputFolder string, UsageFile string, ResellerFile string, ReportFile string",
    )


def test_every_reason_is_reported_sorted(spark):
    rows = [
        {},  # a clean line
        {"Currency": "usd"},
        {"CustomerCompanyName": "NA", "SubscriptionId": None},
        {"UsageDate": None, "Region": "#N/A"},
        {"ConsumedQuantity": float("nan"), "ServiceName": ""},
        {"ResourceName": "R" * 256},
        {"Currency": "usd", "ServiceType": "N/A", "ConsumedQuantity": None, "UsageDate": None},
    ]
    usage = usage_rows(spark, rows)
    got = {r.LineId: r.Reasons for r in usage_validation_quarantine(usage, _settings(spark)).collect()}
    assert got == {
        2: ["currency"],
        3: ["missing_customer", "missing_subscription"],
        4: ["missing_date", "missing_key"],
        5: ["missing_quantity", "missing_service"],
        6: ["too_long"],
        7: ["currency", "missing_date", "missing_key", "missing_quantity"],
    }
    clean, quarantined = split_valid_lines(usage, _settings(spark))
    assert [r.LineId for r in clean.collect()] == [1]
    assert quarantined.count() == 6 and "Reasons" in quarantined.columns and "ServiceName" in quarantined.columns


def test_tokens_are_exact_and_case_sensitive(spark):
    usage = usage_rows(spark, [{"Region": "na"}, {"Region": " NA"}, {"Region": "NA"}])
    got = {r.LineId: r.Reasons for r in usage_validation_quarantine(usage, _settings(spark)).collect()}
    assert got == {3: ["missing_key"]}
