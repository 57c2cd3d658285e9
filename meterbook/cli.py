"""Command-line entry points: ``python -m meterbook <command> ...``.

Commands
  report      build the instance report of the chosen markets and publish it
              per market, create-only (``--resume`` skips markets already
              published, ``--overwrite`` replaces them); ``--workbooks`` also
              exports spreadsheet workbooks
  legacy      publish the report as originally emitted (blank repeated resource names)
  outline     write usage totals as workbooks with repeated labels in merged cells
  reconcile   publish billed totals and reseller costs per subscription, per market;
              with ``--landing``, write them as workbooks per raw delivery
  deliveries  publish each market's report on its newest complete raw delivery, with
              the unreadable files and the newer deliveries passed over
  land        decode a landing folder's workbooks and archives into tables
              partitioned by Market, with the rejected files and reasons
  load        load the report into a relational table through JDBC, all or nothing;
              ``--reports`` loads finished report workbooks instead of building one
  first-available  publish the report of the first market, by priority, whose
              newest landed delivery holds both inputs (fails if none does)
  monthly     write the monthly report partitioned by Market and UsageMonth
  merge       merge usage deliveries one by one into a monthly report table
              (resumes after the last merged delivery)
  validate    split usage lines into a clean table and a quarantine table with reasons
  history     write each subscription's reseller ownership runs across monthly exports
  history-extend  fold one newer export month into an existing ownership history
  watch       copy newly arrived landing files to storage every minute
  watch-deliveries  report on a delivery as soon as both its inputs have landed
  watch-report  keep the instance report current from workbooks landing in a folder
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterbook import tables
from meterbook.operators.loading import finished_report_rows, loadable_rows, report_load_rows
from meterbook.plans import billing, outline, reports
from meterbook.plans.delivery_reports import publish_newest_deliveries
from meterbook.schemas import REPORT_COLUMNS
from meterbook.session import RECOMMENDED_CONF, working_folders
from meterbook.sinks.database import Database, load_report_table
from meterbook.sinks.tables import publish_markets
from meterbook.sinks.workbooks import export_outline_workbooks, export_reconciliations, export_workbooks
from meterbook.sources import landing
from meterbook.sources.positional import decode_sheet_positional
from meterbook.streaming import landing as stream_landing
from meterbook.streaming.deliveries import run_delivery_reports
from meterbook.streaming.sources import stream_file_arrivals


def session() -> SparkSession:
    spark = SparkSession.builder.appName("meterbook").getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def _markets(value: str | None):
    return [m.strip() for m in value.split(",") if m.strip()] if value else None


def _inputs(spark, args):
    markets = _markets(args.markets)
    if getattr(args, "landing", None):
        from meterbook.sources.files import scan_markets

        usage, resellers = scan_markets(spark, args.landing, markets)
        return usage, resellers.withColumn("MemberIndex", F.lit(0))
    usage = tables.usage_lines(spark, args.tables)
    resellers = tables.reseller_lines(spark, args.tables)
    if markets:
        usage = usage.where(F.col("Market").isin(*markets))
        resellers = resellers.where(F.col("Market").isin(*markets))
    return usage, resellers


def cmd_report(spark, args) -> dict:
    usage, resellers = _inputs(spark, args)
    rows = reports.report_rows(usage, resellers, units_per_instance=args.units).persist()
    written = publish_markets(
        rows, args.output, order=reports.report_order(()), overwrite=args.overwrite, skip_existing=args.resume
    )
    result = {"published": written}
    if args.workbooks:
        manifest = export_workbooks(rows.where(F.col("Market").isin(*written)), args.workbooks)
        result["workbooks"] = [r.asDict() for r in manifest.collect()]
    rows.unpersist()
    return result


def cmd_legacy(spark, args) -> dict:
    usage, resellers = _inputs(spark, args)
    legacy = outline.instance_report_legacy_rows(reports.report_rows(usage, resellers))
    written = publish_markets(legacy, args.output, overwrite=args.overwrite, skip_existing=args.resume)
    return {"published": written}


def cmd_outline(spark, args) -> dict:
    usage, resellers = _inputs(spark, args)
    ranges = export_outline_workbooks(reports.report_rows(usage, resellers), args.output)
    return {"merged_ranges": ranges.count()}


def cmd_deliveries(spark, args) -> dict:
    files = landing.read_landing(spark, args.landing)
    report = publish_newest_deliveries(files, args.output.rstrip("/"), overwrite=args.overwrite)
    return {"published": dict(report.select("Market", "Delivery").distinct().collect())}


def cmd_reconcile(spark, args) -> dict:
    if args.landing:
        files = landing.read_landing(spark, args.landing)
        markets = _markets(args.markets)
        if markets:
            files = files.where(landing.market_from_path("path").isin(*markets))
        written = export_reconciliations(billing.landed_reconciliation(files), args.output)
        return {"workbooks": [r.path for r in written.collect()]}
    usage, _ = _inputs(spark, args)
    recon = billing.subscription_reconciliation(usage)
    return {"published": publish_markets(recon, args.output, overwrite=args.overwrite, skip_existing=args.resume)}


def cmd_land(spark, args) -> dict:
    files = landing.read_landing(spark, args.landing)
    decoded = landing.decode_workbooks(landing._usage_workbooks(files, versions=False)).withColumn(
        "Market", landing.market_from_path("path")
    )
    decoded.where(F.col("_reject").isNull()).drop("_reject").write.partitionBy("Market").mode(
        "errorifexists"
    ).parquet(f"{args.output}/usage_workbook_rows")
    decoded.where(F.col("_reject").isNotNull()).select("path", F.col("_reject").alias("Reason")).write.mode(
        "errorifexists"
    ).parquet(f"{args.output}/rejected_workbooks")
    archives = landing.decode_reseller_archives(files, versions=False)
    archives.where(F.col("_reject").isNull()).drop("_reject").write.partitionBy("Market").mode(
        "errorifexists"
    ).parquet(f"{args.output}/reseller_archive_rows")
    archives.where(F.col("_reject").isNotNull()).select("path", F.col("_reject").alias("Reason")).write.mode(
        "errorifexists"
    ).parquet(f"{args.output}/rejected_archives")
    return {"landed": args.output}


def rows_to_load(spark, args):
    """(numbered text rows for the table, what is set aside)."""
    if args.reports:
        files = landing.read_landing(spark, args.reports)
        books = files.where(F.col("path").endswith(".xlsx") & ~landing.file_name("path").startswith("~$"))
        rows, rejected = finished_report_rows(decode_sheet_positional(books, list(REPORT_COLUMNS)))
        return rows.drop("path"), rejected
    report = reports.report_rows(*_inputs(spark, args))
    _, rejected = loadable_rows(report)
    return report_load_rows(report), rejected


def cmd_load(spark, args) -> dict:
    rows, rejected = rows_to_load(spark, args)
    if args.rejects:
        rejected.write.mode("errorifexists").parquet(args.rejects)
    props = json.loads(args.properties) if args.properties else {}
    count = load_report_table(rows, Database(spark, args.url, props), args.table, replace=args.replace)
    return {"loaded_rows": count, "loaded_columns": len(rows.columns), "set_aside_rows": rejected.count()}


def cmd_first_available(spark, args) -> dict:
    from meterbook.plans.first_market import first_available_market_report

    report, choice = first_available_market_report(
        landing.read_landing(spark, args.landing), tables.market_settings(spark, args.tables)
    )
    written = publish_markets(report, args.output, order=reports.report_order(()), overwrite=args.overwrite)
    return {"chosen": choice.chosen, "incomplete": choice.incomplete, "published": written}


def cmd_monthly(spark, args) -> dict:
    from meterbook.operators.usage import latest_usage_lines
    from meterbook.plans.monthly import monthly_instance_report

    usage, resellers = _inputs(spark, args)
    rows = monthly_instance_report(latest_usage_lines(usage), resellers)
    rows.write.partitionBy("Market", "UsageMonth").mode("errorifexists").parquet(args.output)
    return {"written": args.output}


def cmd_merge(spark, args) -> dict:
    from meterbook.plans.delivery_merge import merge_deliveries

    usage, resellers = _inputs(spark, args)
    merge_deliveries(spark, usage, resellers, args.output)
    return {"state": args.output}


def cmd_validate(spark, args) -> dict:
    from meterbook.plans.quality import split_valid_lines

    usage, _ = _inputs(spark, args)
    clean, quarantined = split_valid_lines(usage, tables.market_settings(spark, args.tables))
    clean.write.partitionBy("Market").mode("errorifexists").parquet(f"{args.output}/clean")
    quarantined.write.partitionBy("Market").mode("errorifexists").parquet(f"{args.output}/quarantine")
    return {"written": args.output}


def cmd_history(spark, args) -> dict:
    from meterbook.plans.reseller_audits import reseller_assignment_history

    history = reseller_assignment_history(tables.reseller_lines(spark, args.tables))
    history.write.partitionBy("Market").mode("errorifexists").parquet(args.output)
    return {"written": args.output}


def cmd_history_extend(spark, args) -> dict:
    from meterbook.plans.reseller_audits import extend_assignment_history, monthly_reseller_choice

    choices = monthly_reseller_choice(tables.reseller_lines(spark, args.tables))
    month = choices.where(F.col("ExportMonth") == args.month)
    history = spark.read.parquet(args.history)
    newest = history.agg(F.max("ToMonth")).first()[0]
    if newest is not None and newest >= args.month:
        raise ValueError(f"history already covers {newest}; only a later month can be added")
    extended = extend_assignment_history(history, month)
    extended.write.partitionBy("Market").mode("errorifexists").parquet(args.output)
    return {"written": args.output}


def cmd_watch(spark, args) -> dict:
    stream = stream_file_arrivals(spark, args.landing)
    query = stream_landing.run_file_landing(
        stream, args.storage, args.state, f"{args.state}/checkpoint", {"processingTime": args.every}
    )
    query.awaitTermination()
    return {}


def cmd_watch_deliveries(spark, args) -> dict:
    stream = stream_file_arrivals(spark, args.landing)
    query = run_delivery_reports(stream, args.state, f"{args.state}/checkpoint", {"processingTime": args.every})
    query.awaitTermination()
    return {}


def cmd_watch_report(spark, args) -> dict:
    from meterbook.streaming.reports import run_landing_report

    resellers = tables.reseller_lines(spark, args.tables)
    stream = stream_file_arrivals(spark, args.landing)
    query = run_landing_report(
        stream, resellers, f"{args.state}/report", f"{args.state}/checkpoint", {"processingTime": args.every}
    )
    query.awaitTermination()
    return {}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="meterbook", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "legacy", "outline", "reconcile", "load", "monthly", "merge", "validate"):
        p = sub.add_parser(name)
        inputs = p.add_mutually_exclusive_group(required=True)
        inputs.add_argument("--tables", help="folder of the landed tables")
        if name in ("report", "legacy", "outline", "reconcile", "load"):
            inputs.add_argument("--landing", help="folder of raw <M>_RAW_FILE deliveries instead of tables")
        p.add_argument("--markets", help="comma-separated markets (default: all)")
        if name == "load":
            inputs.add_argument("--reports", help="folder of finished report workbooks to load as they are")
            p.add_argument("--url", required=True)
            p.add_argument("--table", required=True)
            p.add_argument("--properties", help="JSON object of connection properties")
            p.add_argument("--replace", action="store_true")
            p.add_argument("--rejects", help="write rows too long for the table here, with the offending column")
        else:
            p.add_argument("--output", required=True, help="output root; one folder per market")
        if name in ("report", "legacy", "reconcile"):
            p.add_argument("--overwrite", action="store_true")
            p.add_argument("--resume", action="store_true", help="skip markets already published")
        if name == "report":
            p.add_argument("--units", type=int, default=585, help="usage units per instance")
            p.add_argument("--workbooks", help="also export workbooks below this folder")
    p = sub.add_parser("first-available")
    p.add_argument("--landing", required=True)
    p.add_argument("--tables", required=True, help="folder holding market_settings")
    p.add_argument("--output", required=True)
    p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("deliveries")
    p.add_argument("--landing", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("watch-deliveries")
    p.add_argument("--landing", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--every", default="1 minute")
    p = sub.add_parser("land")
    p.add_argument("--landing", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("watch")
    p.add_argument("--landing", required=True)
    p.add_argument("--storage", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--every", default="1 minute")
    p = sub.add_parser("history")
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("history-extend")
    p.add_argument("--history", required=True, help="an existing history table")
    p.add_argument("--tables", required=True, help="folder holding reseller_lines")
    p.add_argument("--month", required=True, help="the export month to add, YYYY-MM")
    p.add_argument("--output", required=True, help="where the extended history is written")
    p = sub.add_parser("watch-report")
    p.add_argument("--landing", required=True)
    p.add_argument("--tables", required=True, help="folder holding reseller_lines")
    p.add_argument("--state", required=True)
    p.add_argument("--every", default="1 minute")
    args = parser.parse_args(argv)
    spark = session()
    handler = {
        "report": cmd_report,
        "legacy": cmd_legacy,
        "outline": cmd_outline,
        "reconcile": cmd_reconcile,
        "deliveries": cmd_deliveries,
        "watch-deliveries": cmd_watch_deliveries,
        "land": cmd_land,
        "load": cmd_load,
        "first-available": cmd_first_available,
        "monthly": cmd_monthly,
        "merge": cmd_merge,
        "validate": cmd_validate,
        "history": cmd_history,
        "history-extend": cmd_history_extend,
        "watch": cmd_watch,
        "watch-report": cmd_watch_report,
    }[args.command]
    with working_folders(spark):
        print(json.dumps(handler(spark, args), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
