"""Physical plans of the report stay JVM-side, pushed down and partially aggregated."""

from meterbook import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    spark = df.sparkSession
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_report_plans_have_no_python_window_or_product(spark, data_root):
    root = f"{data_root}/sf0.01"
    for job in (jobs.instance_report, jobs.instance_report_all_markets):
        plan = _formatted(job(spark, root))
        for banned in ("EvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window "):
            assert banned not in plan, banned
        assert "EqualTo(ServiceName,Virtual Machines)" in plan
        assert "EqualTo(MemberIndex,0)" in plan
        assert "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _formatted(jobs.instance_report_all_markets(spark, f"{data_root}/sf0.01"))
    usage_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "ServiceName" in line][0]
    for unused in ("LineId", "SourceFile", "ArrivedAt", "UsageDate", "Unit", "PostTaxTotal", "ResellerCost", "Currency"):
        assert unused not in usage_schema, unused


def test_hot_subscription_is_combined_before_the_shuffle(spark, data_root):
    plan = _formatted(jobs.subscription_reconciliation(spark, f"{data_root}/sf0.01"))
    tree = plan.split("\n\n")[0]
    # Printed top-down: final aggregate, the shuffle by subscription, the map-side partial aggregate.
    final = tree.index("HashAggregate")
    shuffle = tree.index("Exchange", final)
    partial = tree.rindex("HashAggregate")
    assert final < shuffle < partial
    assert "partial_sum" in plan


def test_wide_rows_are_shuffled_once(spark, data_root):
    root = f"{data_root}/sf0.01"
    # Copies of a line and its versions are found from the same shuffle by line.
    upserts = _plan(jobs.report_upsert_by_delivery(spark, root))
    assert upserts.count("hashpartitioning(LineId") == 1
    # Rows brought together by range are already in report order.
    legacy = _plan(jobs.instance_report_legacy(spark, root))
    assert legacy.count("rangepartitioning(") == 1
    assert "hashpartitioning(_range" not in legacy.split("BroadcastExchange")[0]
