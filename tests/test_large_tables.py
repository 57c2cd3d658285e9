"""Large usage tables: few lines are shuffled, and monthly reports are computed once."""

import datetime as dt

from meterbook.operators import usage as us
from meterbook.plans import monthly
from tests.builders import reseller_rows, usage_rows


def _lines(spark):
    ids = [*range(200), 7, 7, 9, None, None]
    return usage_rows(spark, [{"LineId": i, "ArrivedAt": dt.datetime(2026, 2, 1, 0, k // 60, k % 60)} for k, i in enumerate(ids)])


def test_only_lines_with_repeated_ids_are_compared(spark):
    repeated, single = us.by_repetition(_lines(spark))
    assert sorted((r.LineId or -1) for r in repeated.collect()) == [-1, -1, 7, 7, 7, 9, 9]
    assert single.count() == 198


def test_current_lines_and_copies_with_repeated_and_null_ids(spark):
    lines = _lines(spark)
    latest = {r.LineId: r.ArrivedAt for r in us.latest_usage_lines(lines).collect()}
    assert len(latest) == 201 and latest[7] == dt.datetime(2026, 2, 1, 0, 3, 21) and latest[None] == dt.datetime(2026, 2, 1, 0, 3, 24)
    copies = us.usage_line_dedup(lines.unionByName(lines.where("LineId = 9 OR LineId IS NULL")))
    assert sorted(r.Copies for r in copies.collect()) == [1] * 201 + [2] * 4


def test_month_comparisons_compute_the_monthly_report_once(spark):
    report = monthly.monthly_instance_report(_lines(spark), reseller_rows(spark, []))
    for compare, folder in ((monthly.report_month_diff, "monthly-report"), (monthly.steady_instance_counts, "monthly-counts")):
        files = compare(report).inputFiles()
        assert files and all(f"/{folder}/" in file for file in files)
