"""Approximate aggregates stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from meterbook import jobs, tables
from meterbook.functions import clean_double, is_present, utc_month
from meterbook.operators.components import reseller_subscription_components
from meterbook.operators.resellers import reseller_pairs


def test_distinct_subscriptions_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    est = {(r.Market, r.UsageMonth): (r.Subscriptions, r.Lines) for r in jobs.approx_distinct_subscriptions(spark, root).collect()}
    usage = tables.usage_lines(spark, root).where(F.col("UsageDate").isNotNull() & is_present("SubscriptionId"))
    exact = usage.groupBy("Market", utc_month("UsageDate").alias("m")).agg(
        F.count_distinct("SubscriptionId").alias("d"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        subs, lines = est[(r.Market, r.m)]
        assert lines == r.n
        assert abs(subs - r.d) <= 0.05 * r.d


def test_percentiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = jobs.approx_quantity_percentiles(spark, root).collect()
    usage = tables.usage_lines(spark, root)
    q = clean_double(F.col("ConsumedQuantity"))
    rows = usage.where((F.col("ServiceName") == "Virtual Machines") & is_present("ServiceType") & q.isNotNull())
    values = {}
    for r in rows.select("Market", "ServiceType", q.alias("q")).collect():
        values.setdefault((r.Market, r.ServiceType), []).append(r.q)
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[(r.Market, r.ServiceType)])
        n = len(v)
        assert r.Lines == n
        for p, est in ((0.5, r.P50), (0.95, r.P95), (0.99, r.P99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_subscriptions_are_the_heaviest(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = jobs.approx_top_subscriptions(spark, root).collect()
    usage = tables.usage_lines(spark, root).where(is_present("SubscriptionId"))
    counts = usage.groupBy("Market", "SubscriptionId").count().collect()
    by_market = {}
    for r in counts:
        by_market.setdefault(r.Market, []).append((r["count"], r.SubscriptionId))
    for m, items in by_market.items():
        items.sort(key=lambda t: (-t[0], t[1]))
        kth = items[min(20, len(items)) - 1][0]
        returned = {r.SubscriptionId: r.Lines for r in got if r.Market == m}
        assert len(returned) == min(20, len(items))
        exact = dict((s, c) for c, s in items)
        for s, lines in returned.items():
            assert exact[s] >= 0.99 * kth and abs(lines - exact[s]) <= 0.01 * exact[s]
        for c, s in items:
            if c > 1.01 * kth:
                assert s in returned


def test_components_match_union_find(spark, data_root):
    root = f"{data_root}/sf0.01"
    pairs = reseller_pairs(tables.reseller_lines(spark, root))
    got = {(r.Market, r.ResellerCompanyName): (r.Component, r.ComponentResellers, r.ComponentSubscriptions)
           for r in reseller_subscription_components(pairs).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pairs.collect():
        a, b = find(("r", r.Market, r.ResellerCompanyName)), find(("s", r.Market, r.SubscriptionKey))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    for members in groups.values():
        resellers = sorted(n[2] for n in members if n[0] == "r")
        subs = [n for n in members if n[0] == "s"]
        for name in resellers:
            market = members[0][1]
            assert got[(market, name)] == (resellers[0], len(resellers), len(subs))


def test_history_folded_month_by_month_equals_batch(spark, data_root):
    from meterbook.plans.reseller_audits import (
        extend_assignment_history,
        monthly_reseller_choice,
        reseller_assignment_history,
    )

    resellers = tables.reseller_lines(spark, f"{data_root}/sf0.001")
    choices = monthly_reseller_choice(resellers).persist()
    months = sorted(r[0] for r in choices.select("ExportMonth").distinct().collect())
    history = spark.createDataFrame(
        [], "Market string, SubscriptionKey string, ResellerCompanyName string, FromMonth string, ToMonth string, Months int"
    )
    for m in months:
        history = extend_assignment_history(history, choices.where(F.col("ExportMonth") == m)).checkpoint()
    want = reseller_assignment_history(resellers)
    cols = want.columns
    assert history.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(history.select(*cols)).count() == 0


def test_sketches_merge_across_deliveries(spark, data_root):
    from meterbook.operators.sketches import estimate_distinct_subscriptions, subscription_sketches

    usage = tables.usage_lines(spark, f"{data_root}/sf0.01")
    files = sorted(r[0] for r in usage.select("SourceFile").distinct().collect())
    first = subscription_sketches(usage.where(F.col("SourceFile").isin(*files[::2])))
    second = subscription_sketches(usage.where(F.col("SourceFile").isin(*files[1::2])))
    merged = {(r.Market, r.UsageMonth): r.Subscriptions for r in estimate_distinct_subscriptions(first.unionByName(second)).collect()}
    whole = {(r.Market, r.UsageMonth): r.Subscriptions for r in jobs.approx_distinct_subscriptions(spark, f"{data_root}/sf0.01").collect()}
    assert merged == whole
