"""Command-line entry points on the small tables."""

import argparse
import json
import os

import pytest
from pyspark.sql import functions as F

from meterbook import tables
from meterbook.cli import main
from meterbook.tables import MissingColumnError, bind_by_name
from meterbook.schemas import USAGE_LINES


def test_missing_required_column_fails(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/usage_lines.parquet").drop("Region")
    with pytest.raises(MissingColumnError):
        bind_by_name(df, USAGE_LINES, "usage_lines")


def test_history_built_and_extended_by_month(spark, data_root, scratch):
    from meterbook.plans.reseller_audits import monthly_reseller_choice, reseller_assignment_history

    root = f"{data_root}/sf0.001"
    resellers = tables.reseller_lines(spark, root)
    months = sorted(r[0] for r in monthly_reseller_choice(resellers).select("ExportMonth").distinct().collect())
    last = months[-1]
    partial = reseller_assignment_history(resellers.where(~F.col("ExportFile").contains(f"/{last}/")))
    partial.write.parquet(os.path.join(scratch, "h0"))
    main(["history-extend", "--history", os.path.join(scratch, "h0"), "--tables", root, "--month", last,
          "--output", os.path.join(scratch, "h1")])
    got = spark.read.parquet(os.path.join(scratch, "h1"))
    want = reseller_assignment_history(resellers)
    cols = want.columns
    assert got.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(*cols)).count() == 0
