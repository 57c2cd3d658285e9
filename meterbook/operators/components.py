"""Connected components of the reseller/subscription graph, by label propagation.

Resellers are linked when they share a subscription. Each subscription is
first reduced to links from its smallest reseller name to its others; as a
market has few resellers, the distinct links stay few however many
subscriptions there are. Labels then spread over those links only: every
round gives a reseller the smallest label among its neighbours, until none
changes. Lineage is cut by a checkpoint every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.session import checkpoint_root


def label_components(links: DataFrame, scope: str = "Market") -> DataFrame:
    """Label each reseller with the smallest reseller name of its component.

    ``links`` has ``scope``, ``First`` and ``ResellerCompanyName``, the names of
    two linked resellers; a reseller without others is linked to itself.
    """
    turned = links.select(scope, F.col("ResellerCompanyName").alias("First"), F.col("First").alias("ResellerCompanyName"))
    links = links.union(turned).distinct().checkpoint(eager=True)
    labels = links.groupBy(scope, "ResellerCompanyName").agg(F.min("First").alias("Component"))
    labels = labels.withColumn("Component", F.least("Component", "ResellerCompanyName")).checkpoint(eager=True)
    while True:
        known = labels.select(scope, F.col("ResellerCompanyName").alias("First"), "Component")
        spread = links.join(known, [scope, "First"]).groupBy(scope, "ResellerCompanyName").agg(F.min("Component").alias("_new"))
        spread = labels.join(spread, [scope, "ResellerCompanyName"]).select(
            scope,
            "ResellerCompanyName",
            F.least("Component", "_new").alias("Component"),
            (F.col("_new") < F.col("Component")).alias("_changed"),
        )
        spread = spread.checkpoint(eager=True)
        labels = spread.drop("_changed")
        if spread.where("_changed").isEmpty():
            return labels


def reseller_subscription_components(pairs: DataFrame, scope: str = "Market") -> DataFrame:
    """Per reseller: its component's smallest name and the component's node counts."""
    checkpoint_root(pairs.sparkSession)
    subscriptions = pairs.groupBy(scope, "SubscriptionKey").agg(F.collect_set("ResellerCompanyName").alias("_names"))
    # Subscriptions with the same resellers are alike: only their number matters from here.
    alike = subscriptions.groupBy(scope, F.array_sort("_names").alias("_names")).agg(F.count(F.lit(1)).alias("_n"))
    alike = alike.withColumn("First", F.col("_names")[0]).checkpoint(eager=True)
    labels = label_components(alike.select(scope, "First", F.explode("_names").alias("ResellerCompanyName")), scope)
    sizes = labels.groupBy(scope, "Component").agg(F.count(F.lit(1)).alias("ComponentResellers"))
    first = labels.select(scope, F.col("ResellerCompanyName").alias("First"), "Component")
    counts = alike.join(first, [scope, "First"]).groupBy(scope, "Component").agg(F.sum("_n").alias("ComponentSubscriptions"))
    out = labels.join(sizes, [scope, "Component"]).join(counts, [scope, "Component"])
    return out.select(scope, "ResellerCompanyName", "Component", "ComponentResellers", "ComponentSubscriptions")
