"""Publishing, workbook export and the load-table rows."""

import glob
import os

import pytest
from meterbook.plans import reports
from meterbook.sinks.workbooks import export_workbooks
from tests.builders import reseller_rows, usage_rows


def _report(spark, markets=("US", "UK")):
    rows = []
    for m in markets:
        for i in range(7):
            rows.append({"Market": m, "SubscriptionId": f"s{i % 3}", "ResourceName": f"D{i}",
                         "ConsumedQuantity": float(100 * (i % 4)), "CustomerCompanyName": "X" * (250 + i)})
    return reports.report_rows(usage_rows(spark, rows), reseller_rows(spark, [{"SubscriptionId": "S1"}]))


def test_export_refuses_existing_workbooks(spark, scratch):
    report = _report(spark, ("US",))
    export_workbooks(report, scratch).collect()
    with pytest.raises(FileExistsError):
        export_workbooks(report, scratch)


def _workbooks(root):
    return sorted(os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root) for name in names if name.endswith(".xlsx"))
