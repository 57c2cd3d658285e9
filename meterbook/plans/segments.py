"""Customer segments by consumption profile (k-means on usage shares).

Each customer of a market is described by the share of its virtual-machine
quantity per machine family and per region, and by its share per usage
month; k-means (Spark ML, distributed) groups similar profiles. The feature
columns are the distinct families, regions and months, which stay few as
data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import clean_double, is_present, utc_month_text
from meterbook.operators.usage import DEFAULT_SERVICE, filter_service
from meterbook.session import checkpoint_root


def _shares(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    per = rows.groupBy("Market", "CustomerCompanyName", column).agg(F.sum("_q").alias("_v"))
    # Feature names from a hash of the value: distinct even where values differ only by case.
    wide = per.withColumn(column, F.concat(F.lit(prefix), F.substring(F.sha2(F.col(column), 256), 1, 16))).groupBy(
        "Market", "CustomerCompanyName"
    ).pivot(column).agg(F.first("_v"))
    return wide


def customer_usage_clustering(
    current_lines: DataFrame, k: int = 6, seed: int = 7, service: str = DEFAULT_SERVICE
) -> DataFrame:
    """Cluster number per market and customer, with total quantity and dominant family and region."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rows = (
        filter_service(current_lines, service)
        .where(is_present("CustomerCompanyName") & is_present("ServiceType") & is_present("Region"))
        .where(F.col("UsageDate").isNotNull())
        .withColumn("_q", F.greatest(F.coalesce(clean_double(F.col("ConsumedQuantity")), F.lit(0.0)), F.lit(0.0)))
        .withColumn("_month", utc_month_text("UsageDate"))
    )
    # Everything below works on these sums, which are made once.
    checkpoint_root(current_lines.sparkSession)
    customer = ["Market", "CustomerCompanyName"]
    rows = rows.groupBy(*customer, "ServiceType", "Region", "_month").agg(F.sum("_q").alias("_q")).checkpoint(eager=True)

    def dominant(column: str, name: str) -> DataFrame:
        sums = rows.groupBy(*customer, column).agg(F.sum("_q").alias("_q"))
        return sums.groupBy(*customer).agg(F.max_by(column, F.struct("_q", column)).alias(name))

    features = (
        rows.groupBy(*customer)
        .agg(F.sum("_q").alias("TotalQuantity"))
        .join(dominant("ServiceType", "DominantFamily"), customer)
        .join(dominant("Region", "DominantRegion"), customer)
    )
    for column, prefix in (("ServiceType", "f_"), ("Region", "r_"), ("_month", "m_")):
        features = features.join(_shares(rows, column, prefix), on=["Market", "CustomerCompanyName"], how="left")
    share_cols = [c for c in features.columns if c[:2] in ("f_", "r_", "m_")]
    norm = [
        F.when(F.col("TotalQuantity") > 0, F.coalesce(F.col(c), F.lit(0.0)) / F.col("TotalQuantity"))
        .otherwise(F.lit(0.0))
        .alias(f"_x{i}")
        for i, c in enumerate(share_cols)
    ]
    data = features.select("Market", "CustomerCompanyName", "TotalQuantity", "DominantFamily", "DominantRegion", *norm)
    # One row per customer: frozen once so fitting and scoring do not rebuild the features.
    data = data.checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(share_cols))], outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Cluster").fit(assembled)
    clustered = model.transform(assembled)
    return clustered.select(
        "Market",
        "CustomerCompanyName",
        F.col("Cluster").cast("int"),
        "TotalQuantity",
        "DominantFamily",
        "DominantRegion",
    )
