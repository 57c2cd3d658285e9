"""Forecasts and anomaly flags on virtual-machine usage.

Both are aggregate-only plans (regression and moments are built-in SQL
aggregates), so they scale like any grouped sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import instance_count, is_present, round_quantity, utc_date, utc_month
from meterbook.functions.scalar import DEFAULT_UNITS_PER_INSTANCE
from meterbook.operators.usage import DEFAULT_SERVICE, filter_service, quantity_sum


def _vm_rows(current_lines: DataFrame, service: str) -> DataFrame:
    return filter_service(current_lines, service).where(
        F.col("UsageDate").isNotNull() & is_present("SubscriptionId")
    )


def monthly_usage_forecast(
    current_lines: DataFrame,
    service: str = DEFAULT_SERVICE,
    units_per_instance: int = DEFAULT_UNITS_PER_INSTANCE,
) -> DataFrame:
    """Next month's quantity and instance count per subscription from a linear trend.

    The trend is a least-squares line through the subscription's monthly
    totals (month number as x). With one month of history the forecast is
    that month's total. The forecast month follows the last month with usage.
    """
    monthly = _vm_rows(current_lines, service).groupBy(
        "Market", "SubscriptionId", utc_month("UsageDate").alias("UsageMonth")
    ).agg(quantity_sum().alias("Quantity"))
    x = (F.year("UsageMonth") * 12 + F.month("UsageMonth")).cast("double")
    fit = monthly.withColumn("_x", x).groupBy("Market", "SubscriptionId").agg(
        F.count(F.lit(1)).alias("Months"),
        F.max("UsageMonth").alias("_last"),
        F.max("_x").alias("_last_x"),
        F.regr_slope("Quantity", "_x").alias("Slope"),
        F.regr_intercept("Quantity", "_x").alias("_b"),
        F.max_by("Quantity", "_x").alias("_last_q"),
    )
    forecast = F.when(
        F.col("Slope").isNotNull(), F.col("_b") + F.col("Slope") * (F.col("_last_x") + F.lit(1.0))
    ).otherwise(F.col("_last_q"))
    out = fit.select(
        "Market",
        "SubscriptionId",
        F.add_months("_last", 1).alias("ForecastMonth"),
        "Months",
        F.coalesce(F.col("Slope"), F.lit(0.0)).alias("MonthlyTrend"),
        forecast.alias("ForecastQuantity"),
    )
    rounded = round_quantity(F.greatest(F.col("ForecastQuantity"), F.lit(0.0)))
    return out.withColumn("ForecastInstanceCount", instance_count(rounded, units_per_instance))


def usage_anomaly_detection(
    current_lines: DataFrame,
    service: str = DEFAULT_SERVICE,
    z_threshold: float = 3.0,
    min_days: int = 5,
    peer_ratio: float = 10.0,
) -> DataFrame:
    """Subscription-days whose usage is far from the subscription's own days or from its peers.

    Own history: z-score of the day's quantity against the mean and standard
    deviation of the subscription's other days (needs ``min_days`` of them; a
    history that hardly varies counts as varying by 5 % of its mean). Peers: the
    median daily quantity of all subscriptions of the market that day
    (a mergeable quantile summary). A day is flagged when the z-score
    reaches ``z_threshold`` or the quantity exceeds ``peer_ratio`` times the
    peer median.
    """
    daily = _vm_rows(current_lines, service).groupBy(
        "Market", "SubscriptionId", utc_date("UsageDate").alias("UsageDay")
    ).agg(quantity_sum().alias("Quantity"))
    own = daily.groupBy("Market", "SubscriptionId").agg(
        F.count(F.lit(1)).alias("Days"),
        F.avg("Quantity").alias("OwnMean"),
        F.stddev_samp("Quantity").alias("OwnStd"),
    )
    peers = daily.groupBy("Market", "UsageDay").agg(F.percentile_approx("Quantity", 0.5, 1000).alias("PeerMedian"))
    scored = daily.join(own, on=["Market", "SubscriptionId"]).join(peers, on=["Market", "UsageDay"])
    # Mean and deviation of the other days, from those of all days.
    days, apart = F.col("Days"), F.col("Quantity") - F.col("OwnMean")
    others_mean = F.when(days > 1, F.col("OwnMean") - apart / (days - 1))
    squares = F.greatest(F.col("OwnStd") ** 2 * (days - 1) - apart**2 * days / (days - 1), F.lit(0.0))
    others_std = F.when(days > 2, F.sqrt(squares / (days - 2)))
    scored = scored.select("*", others_mean.alias("_mean"), others_std.alias("_std"))
    scored = scored.withColumn("OwnMean", F.col("_mean")).withColumn("OwnStd", F.col("_std"))
    spread = F.greatest(F.col("OwnStd"), 0.05 * F.abs("OwnMean"))
    z = F.when((days > min_days) & (spread > 0), (F.col("Quantity") - F.col("OwnMean")) / spread)
    ratio = F.when(F.col("PeerMedian") > 0, F.col("Quantity") / F.col("PeerMedian"))
    scored = scored.withColumn("ZScore", z).withColumn("PeerRatio", ratio)
    flag = F.coalesce(F.abs(F.col("ZScore")) >= z_threshold, F.lit(False)) | F.coalesce(
        F.col("PeerRatio") >= peer_ratio, F.lit(False)
    )
    return scored.withColumn("IsAnomaly", flag).select(
        "Market", "SubscriptionId", "UsageDay", "Quantity", "OwnMean", "OwnStd", "ZScore", "PeerMedian", "PeerRatio", "IsAnomaly"
    )
