"""Path-based scans over folders written by the tests (file contents made up for the tests)."""

import io
import os
import re
import zipfile

import pytest

from meterbook import tables
from meterbook.operators.frames import project_columns, union_extracts
from meterbook.plans import reports
from meterbook.sinks.workbooks import merged_runs
from meterbook.sources import files as scans
from meterbook.tables import MissingColumnError


def test_plain_exports_keep_quotes_newlines_bom_and_tokens(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('﻿SubscriptionId,ResellerCompanyName,Amount,Seats\r\n'
                'A-1,"Bri, ""Tech"" Partners",12.5,3\r\n'
                'N/A,"Two\nLines",NA,\r\n'
                'b-2 ,Zeta ,7,n/a\r\n')
    rows = scans.scan_exports(spark, path).collect()
    got = sorted(((r.SubscriptionId, r.ResellerCompanyName, r.Amount, r.Seats) for r in rows), key=str)
    assert got == sorted([
        ("A-1", 'Bri, "Tech" Partners', 12.5, 3.0),
        (None, "Two\nLines", None, None),
        ("b-2 ", "Zeta ", 7.0, None),
    ], key=str)


def test_archived_exports_give_their_first_member(spark, scratch):
    folder = os.path.join(scratch, "UK_RAW_FILE", "2026-12")
    os.makedirs(folder)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("z_current.csv", "SubscriptionId,ResellerCompanyName,Amount\nA,North,1\n")
        z.writestr("a_previous.csv", "SubscriptionId,ResellerCompanyName,Amount\nB,Old,1\n")
    with open(os.path.join(folder, "UK_CMPFile_p000_001.zip"), "wb") as f:
        f.write(buf.getvalue())
    rows = scans.scan_exports(spark, f"{scratch}/*_RAW_FILE/*/*.zip").collect()
    assert [(r.Market, r.MemberName, r.SubscriptionId, r.Seats) for r in rows] == [("UK", "z_current.csv", "A", None)]


def test_union_and_projection(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([(2, "y", "extra")], "v int, k string, e string")
    u = union_extracts(a, b, a)
    assert sorted((r.k, r.v, r.e) for r in u.collect()) == [("x", 1, None), ("x", 1, None), ("y", 2, "extra")]
    with pytest.raises(MissingColumnError):
        project_columns(a, ["k", "absent"])


def test_merged_runs_end_where_a_label_to_the_left_changes():
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("b", "y")]
    assert sorted(merged_runs(rows, 2)) == [(0, 0, 2), (0, 3, 4), (1, 0, 1), (1, 3, 4)]
    assert merged_runs([], 2) == [] == merged_runs(rows[:1], 2)
