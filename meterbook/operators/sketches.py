"""Approximate aggregates that stay cheap at scale.

Distinct counts use mergeable HyperLogLog sketches (storable per delivery)
and percentiles use Spark's mergeable quantile summaries; both aggregate partially on each task, so a hot
key costs one sketch per task, not one row per line. Heavy hitters are exact
counts (a partial/final hash aggregation) cut to the top k with a per-task
limit before the shuffle, which meets any stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import clean_double, is_present, utc_month
from meterbook.functions.sqltext import present
from meterbook.operators.usage import DEFAULT_SERVICE, filter_service

# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


# HyperLogLog precision of stored sketches: 2^14 registers, about 0.8% error.
SKETCH_LG_K = 14


def subscription_sketches(usage: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable distinct-subscription sketch and a line count per market, usage month and delivery.

    Sketches of later deliveries merge with stored ones, so monthly
    estimates never need the lines again.
    """
    rows = usage.where(F.col("UsageDate").isNotNull() & is_present("SubscriptionId"))
    return rows.groupBy("Market", utc_month("UsageDate").alias("UsageMonth"), "SourceFile").agg(
        F.hll_sketch_agg("SubscriptionId", lg_k).alias("Sketch"),
        F.count(F.lit(1)).alias("Lines"),
    )


def estimate_distinct_subscriptions(sketches: DataFrame) -> DataFrame:
    """Merge sketches per market and month and estimate the distinct subscriptions."""
    merged = sketches.groupBy("Market", "UsageMonth").agg(
        F.hll_union_agg("Sketch").alias("_s"), F.sum("Lines").alias("Lines")
    )
    return merged.select(
        "Market",
        "UsageMonth",
        F.hll_sketch_estimate("_s").cast("double").alias("Subscriptions"),
        F.col("Lines").cast("long").alias("Lines"),
    )


def approx_distinct_subscriptions(usage: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct subscriptions and exact lines per market and usage month."""
    return estimate_distinct_subscriptions(subscription_sketches(usage, lg_k))


def approx_quantity_percentiles(
    usage: DataFrame, service: str = DEFAULT_SERVICE, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Median, 95th and 99th percentile of per-line quantity per market and machine family."""
    q = clean_double(F.col("ConsumedQuantity"))
    rows = filter_service(usage, service).where(is_present("ServiceType") & q.isNotNull())
    per = rows.groupBy("Market", "ServiceType").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.percentile_approx(q, [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return per.select(
        "Market",
        "ServiceType",
        "Lines",
        F.col("_p")[0].alias("P50"),
        F.col("_p")[1].alias("P95"),
        F.col("_p")[2].alias("P99"),
    )


def top_subscriptions(usage: DataFrame, k: int = 20) -> DataFrame:
    """Each market's k subscriptions with the most usage lines (hot keys)."""
    rows = usage.where(is_present("SubscriptionId"))
    counts = rows.groupBy("Market", "SubscriptionId").agg(F.count(F.lit(1)).alias("Lines"))
    w = Window.partitionBy("Market").orderBy(F.col("Lines").desc(), F.col("SubscriptionId").asc())
    ranked = counts.withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= k)
    return ranked.select("Market", F.col("Rank").cast("int"), "SubscriptionId", "Lines")



APPROX_TOP_SUBSCRIPTIONS_SQL = f"""
WITH c AS (SELECT Market, SubscriptionId, COUNT(*) AS Lines FROM usage_lines
           WHERE {present('SubscriptionId')} GROUP BY Market, SubscriptionId)
SELECT Market, CAST(Rank AS INT) AS Rank, SubscriptionId, Lines FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Market ORDER BY Lines DESC, SubscriptionId) AS Rank FROM c)
WHERE Rank <= 20
"""
