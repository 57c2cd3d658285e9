"""Scalar rules against plain Python, and laws of the row-level operators."""

import random

from pyspark.sql import functions as F

from meterbook import tables
from meterbook.functions import MISSING_TOKENS, instance_count, round_quantity
from meterbook.operators import usage as us
from meterbook.operators.resellers import attach_reseller, first_reseller


def test_rounding_is_half_to_even_like_python(spark):
    rng = random.Random(7)
    values = [rng.randint(-40000, 40000) / 4 for _ in range(3000)] + [0.5, 1.5, 2.5, -0.5, -2.5, 292.5, 877.5]
    df = spark.createDataFrame([(v,) for v in values], "q double")
    rows = df.select("q", round_quantity("q").alias("n")).withColumn("c", instance_count("n", 585)).collect()
    for r in rows:
        assert r.n == round(r.q)
        assert r.c == round(r.n / 585)


def test_normalize_missing_is_idempotent_and_keeps_rows(spark, data_root):
    usage = tables.usage_lines(spark, f"{data_root}/odd")
    once = us.normalize_missing(usage)
    twice = us.normalize_missing(once)
    assert once.count() == usage.count()
    assert once.exceptAll(twice).count() == 0
    text = [c for c in us.USAGE_TEXT_COLUMNS]
    left = once.select(*[F.sum(F.col(c).isin(*MISSING_TOKENS).cast("int")).alias(c) for c in text]).first()
    assert all(v in (0, None) for v in left)
    assert once.where(F.isnan("ConsumedQuantity")).count() == 0


def test_filter_is_idempotent_and_exact(spark, data_root):
    usage = tables.usage_lines(spark, f"{data_root}/odd")
    once = us.filter_service(usage)
    assert us.filter_service(once).exceptAll(once).count() == 0
    assert {r[0] for r in once.select("ServiceName").distinct().collect()} == {"Virtual Machines"}


def test_attach_keeps_rows_and_totals(spark, data_root):
    root = f"{data_root}/odd"
    totals = us.sum_usage(tables.usage_lines(spark, root))
    attached = attach_reseller(totals, first_reseller(tables.reseller_lines(spark, root), with_count=False))
    a = totals.agg(F.count(F.lit(1)), F.sum("ConsumedQuantity"), F.sum("PostTaxTotal")).first()
    b = attached.agg(F.count(F.lit(1)), F.sum("ConsumedQuantity"), F.sum("PostTaxTotal")).first()
    assert tuple(a) == tuple(b)


def test_latest_lines_ignore_a_second_copy_of_the_input(spark, data_root):
    usage = tables.usage_lines(spark, f"{data_root}/odd")
    once = us.latest_usage_lines(usage)
    doubled = us.latest_usage_lines(usage.unionByName(usage))
    assert once.count() == usage.select("LineId").distinct().count()
    assert once.exceptAll(doubled).count() == 0 and doubled.exceptAll(once).count() == 0


def test_dedup_copies_sum_to_input_rows(spark, data_root):
    usage = tables.usage_lines(spark, f"{data_root}/odd")
    assert us.usage_line_dedup(usage).agg(F.sum("Copies")).first()[0] == usage.count()
