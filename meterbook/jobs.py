"""Jobs over a folder of landed tables.

Each job takes a SparkSession and the folder that holds the landed Parquet
tables (``usage_lines``, ``reseller_lines``, ``file_arrivals``,
``market_settings``), reads what it needs with declared schemas and returns
the result as a lazy DataFrame. Jobs that publish files write them below the
session's shared checkpoint folder unless given an output location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook import tables
from meterbook.functions import file_name
from meterbook.operators import components, loading, sketches
from meterbook.operators import resellers as rs
from meterbook.operators import usage as us
from meterbook.operators.frames import union_extracts
from meterbook.plans import (
    billing,
    deliveries,
    delivery_reports,
    first_market,
    forecasting,
    monthly,
    outline,
    profiles,
    quality,
    report_rollups,
    reports,
    reseller_audits,
    segments,
)
from meterbook.schemas import REPORT_COLUMNS
from meterbook.session import checkpoint_root, fresh_folder
from meterbook.sinks.tables import publish_markets
from meterbook.sinks.workbooks import export_outline_workbooks, export_reconciliations, export_workbooks
from meterbook.sources import landing, positional
from meterbook.streaming import deliveries as stream_deliveries
from meterbook.streaming import landing as stream_landing
from meterbook.streaming import late as stream_late
from meterbook.streaming import reports as stream_reports
from meterbook.streaming.changelog import ChangeLog
from meterbook.streaming.sources import stream_table

def _usage(spark: SparkSession, root: str) -> DataFrame:
    return tables.usage_lines(spark, root)


def _resellers(spark: SparkSession, root: str) -> DataFrame:
    return tables.reseller_lines(spark, root)


# --- instance reports -------------------------------------------------------


def instance_report(spark: SparkSession, root: str) -> DataFrame:
    """US virtual-machine instance report, in report order."""
    return reports.instance_report(_usage(spark, root), _resellers(spark, root), market="US")


def instance_report_all_markets(spark: SparkSession, root: str) -> DataFrame:
    """Instance report of every market, ordered within each market."""
    return reports.instance_report_all_markets(_usage(spark, root), _resellers(spark, root))


# --- usage line operators ---------------------------------------------------


def filter_service(spark: SparkSession, root: str) -> DataFrame:
    """Usage lines of the 'Virtual Machines' service, matched exactly."""
    return us.filter_service(_usage(spark, root))


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """Usage lines with reader tokens and NaN turned into nulls."""
    return us.normalize_missing(_usage(spark, root))


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Usage lines that have all five grouping keys."""
    return us.drop_null_keys(_usage(spark, root))


def sum_usage(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded virtual-machine totals per market and grouping keys."""
    return us.sum_usage(_usage(spark, root))


# --- reseller operators -----------------------------------------------------


def reseller_pivot_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the numeric export columns per market, subscription key and reseller."""
    return rs.reseller_pivot_mean(_resellers(spark, root))


def reseller_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Subscription/reseller pairs that survive the mean pivot."""
    return rs.reseller_pairs(_resellers(spark, root))


def first_reseller(spark: SparkSession, root: str) -> DataFrame:
    """One reseller per market and subscription key."""
    return rs.first_reseller(_resellers(spark, root))


def attach_reseller(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded usage totals with their subscription's reseller."""
    totals = us.sum_usage(_usage(spark, root))
    return rs.attach_reseller(totals, rs.first_reseller(_resellers(spark, root), with_count=False))


# --- line versions ----------------------------------------------------------


def usage_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usage lines with their number of copies."""
    return us.usage_line_dedup(_usage(spark, root))


def latest_usage_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every usage line."""
    return us.latest_usage_lines(_usage(spark, root))


def restated_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines restated by a later delivery, with first and current values."""
    return us.restated_line_changes(_usage(spark, root))


def late_usage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered in a later month's file than their month of use."""
    return us.late_usage_lines(_usage(spark, root))


def instance_report_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The all-markets report over current line versions."""
    return monthly.instance_report_current_lines(_usage(spark, root), _resellers(spark, root))


def monthly_instance_report(spark: SparkSession, root: str) -> DataFrame:
    """The instance report per market and usage month."""
    current = us.latest_usage_lines(_usage(spark, root))
    return monthly.monthly_instance_report(current, _resellers(spark, root))


def reseller_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reseller attribution of the monthly report."""
    return monthly.reseller_coverage_by_month(monthly_instance_report(spark, root))


def report_month_diff(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report changes against the calendar month before."""
    return monthly.report_month_diff(monthly_instance_report(spark, root))


# --- billing ----------------------------------------------------------------


def subscription_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Billed total and reseller cost per market and subscription."""
    return billing.subscription_reconciliation(_usage(spark, root))


def cost_exceeds_billed(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions whose reseller cost exceeds the billed amount."""
    return billing.cost_exceeds_billed(_usage(spark, root))


def reseller_billing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Billed amount, cost and margin per market and reseller."""
    return billing.reseller_billing_totals(_usage(spark, root), _resellers(spark, root))


# --- report roll-ups --------------------------------------------------------


def _report(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_rows(_usage(spark, root), _resellers(spark, root))


def reseller_instance_totals(spark: SparkSession, root: str) -> DataFrame:
    """Report usage and instances per market and reseller."""
    return report_rollups.reseller_instance_totals(_report(spark, root))


def customer_instance_totals(spark: SparkSession, root: str) -> DataFrame:
    """Report usage and instances per market and customer."""
    return report_rollups.customer_instance_totals(_report(spark, root))


def top_customers_by_usage(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest customers of each market."""
    return report_rollups.top_customers_by_usage(_report(spark, root), k=10)


def instance_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Report rows per market and instance count."""
    return report_rollups.instance_count_distribution(_report(spark, root))


# --- usage profiles ---------------------------------------------------------


def service_mix_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity and billing per raw service name."""
    return profiles.service_mix_by_market(_usage(spark, root))


def region_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Virtual-machine usage per market and region."""
    return profiles.region_usage_totals(_usage(spark, root))


def daily_vm_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily virtual-machine usage on current line versions."""
    return profiles.daily_vm_usage(us.latest_usage_lines(_usage(spark, root)))


def month_over_month_usage(spark: SparkSession, root: str) -> DataFrame:
    """Monthly subscription usage against the previous month."""
    return profiles.month_over_month_usage(us.latest_usage_lines(_usage(spark, root)))


def reconciliation_by_market_month(spark: SparkSession, root: str) -> DataFrame:
    """Billing per market and usage month on current line versions."""
    return profiles.reconciliation_by_market_month(us.latest_usage_lines(_usage(spark, root)))


def customers_spanning_markets(spark: SparkSession, root: str) -> DataFrame:
    """Customer names with usage in several markets."""
    return profiles.customers_spanning_markets(_usage(spark, root))


def subscription_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last use, active days and services per subscription."""
    return profiles.subscription_activity_span(_usage(spark, root))


def unit_consistency_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Units each service's quantities come in."""
    return profiles.unit_consistency_by_service(_usage(spark, root))


def resource_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of service, type and resource combinations."""
    return profiles.resource_catalog(_usage(spark, root))


def customer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions with several customer name spellings."""
    return profiles.customer_name_variants(_usage(spark, root))


def reseller_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Reseller names differing only by case or surrounding space."""
    return profiles.reseller_name_variants(_resellers(spark, root))


def source_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns per delivered usage workbook."""
    return profiles.source_file_summary(_usage(spark, root))


# --- quality ----------------------------------------------------------------


def usage_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect profile of each delivered usage workbook."""
    return quality.usage_quality_report(_usage(spark, root))


def usage_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Failing usage lines with their reasons."""
    return quality.usage_validation_quarantine(_usage(spark, root), tables.market_settings(spark, root))


def delivery_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each market and month received both inputs."""
    return quality.delivery_completeness(
        _usage(spark, root), _resellers(spark, root), tables.market_settings(spark, root)
    )


# --- reseller audits --------------------------------------------------------


def stale_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Extra archive members and what they would have added."""
    return reseller_audits.stale_archive_members(_resellers(spark, root))


def orphan_reseller_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exported subscriptions without usage in their market."""
    return reseller_audits.orphan_reseller_rows(_usage(spark, root), _resellers(spark, root))


def unmatched_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Why report rows found no reseller."""
    return reseller_audits.unmatched_subscriptions(_report(spark, root), _resellers(spark, root))


def reseller_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions assigned to several resellers in one monthly export."""
    return reseller_audits.reseller_conflicts(_resellers(spark, root))


def reseller_assignment_history(spark: SparkSession, root: str) -> DataFrame:
    """Reseller ownership runs per subscription across monthly exports."""
    return reseller_audits.reseller_assignment_history(_resellers(spark, root))


def reseller_lookup_raw(spark: SparkSession, root: str) -> DataFrame:
    """Report rows joined to export rows by raw subscription id."""
    return reseller_audits.reseller_lookup_raw(_report(spark, root), _resellers(spark, root))


# --- ordered report forms and the load table --------------------------------


def outline_report_labels(spark: SparkSession, root: str) -> DataFrame:
    """The report with repeated leading labels blanked, in report order."""
    return outline.outline_report_labels(_report(spark, root))


def forward_fill_labels(spark: SparkSession, root: str) -> DataFrame:
    """The outlined report with blank labels filled from earlier rows."""
    return outline.forward_fill_labels(_report(spark, root))


def instance_report_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The report as originally emitted, with repeated resource names blank."""
    return outline.instance_report_legacy(_report(spark, root))


def conform_load_schema(spark: SparkSession, root: str) -> DataFrame:
    """Report rows as non-null texts with a too-long flag."""
    return loading.conform_load_schema(_report(spark, root))


def load_schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """Report cells longer than the table's text columns."""
    return loading.load_schema_violations(_report(spark, root))


# --- landing folder ---------------------------------------------------------


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.file_arrivals(spark, root)


def market_input_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed path tagged with market, delivery and kind."""
    return landing.market_input_scan(_files(spark, root))


def replaced_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Paths delivered more than once."""
    return landing.replaced_file_versions(_files(spark, root))


def archive_member_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status and members of every landed archive."""
    return landing.archive_member_audit(_files(spark, root))


def reseller_archive_unpack(spark: SparkSession, root: str) -> DataFrame:
    """CSV rows of each landed archive's first member."""
    return landing.reseller_archive_unpack(_files(spark, root))


def usage_workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every landed usage workbook."""
    return landing.usage_workbook_scan(_files(spark, root))


def first_available_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of the first complete market by priority, from the landed files."""
    report, _ = first_market.first_available_market_report(_files(spark, root), tables.market_settings(spark, root))
    return report


# --- published outputs ------------------------------------------------------


def publish_market_reports(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish each market's report create-only; return what was published, read back."""
    out = output_root or fresh_folder(spark, "published-reports")
    report = reports.report_rows(_usage(spark, root), _resellers(spark, root))
    publish_markets(report, out, order=reports.report_order(()))
    published = spark.read.parquet(out)
    return published.groupBy("Market").agg(
        F.count(F.lit(1)).alias("ReportRows"),
        F.sum("InstanceCount").alias("InstanceTotal"),
        F.sum("ConsumedQuantity").alias("QuantityTotal"),
    )


def report_workbook_export(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Export each market's report as workbooks; return the manifest."""
    out = output_root or fresh_folder(spark, "report-workbooks")
    report = reports.report_rows(_usage(spark, root), _resellers(spark, root))
    manifest = export_workbooks(report, out)
    return manifest.select("Market", "FileIndex", "FirstRow", "RowCount")


def outline_report_workbooks(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Export each market's usage totals as outline workbooks; return their merged cell ranges."""
    out = output_root or fresh_folder(spark, "outline-workbooks")
    return export_outline_workbooks(_report(spark, root), out)


def report_sheet_positional_scan(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Export the report workbooks, then read them back by cell position as text."""
    out = output_root or fresh_folder(spark, "report-workbooks")
    report = reports.report_rows(_usage(spark, root), _resellers(spark, root))
    export_workbooks(report, out)
    files = landing.read_landing(spark, out).where(F.col("path").endswith(".xlsx"))
    scanned = positional.scan_sheet_positional(files, list(REPORT_COLUMNS), sheet="Sheet1")
    market = F.regexp_extract("path", r"/([^/]+)_COMP_FILE/", 1)
    index = F.regexp_extract("path", r"_(\d+)\.xlsx$", 1).cast("int")
    return scanned.select(
        market.alias("Market"), index.alias("FileIndex"), "SheetRow", *REPORT_COLUMNS
    )


def report_database_load(spark: SparkSession, root: str) -> DataFrame:
    """The numbered text rows the report table receives (rows over 255 characters set aside)."""
    return loading.report_load_rows(_report(spark, root))


# --- streaming --------------------------------------------------------------

_AVAILABLE_NOW = {"availableNow": True}
_BATCH_BYTES = 1 << 30  # of table files in a micro-batch; each batch has a fixed cost


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the usage lines into running subscription totals; return the final table."""
    base = fresh_folder(spark, "usage-totals")
    stream = stream_table(spark, root, "usage_lines", max_bytes_per_trigger=_BATCH_BYTES)
    _run_to_end(stream_reports.run_usage_totals(stream, f"{base}/table", f"{base}/checkpoint", _AVAILABLE_NOW))
    return ChangeLog(f"{base}/table", stream_reports.TOTALS_KEYS).current(spark)


def streaming_instance_report(spark: SparkSession, root: str) -> DataFrame:
    """Stream the usage lines into the continuously updated instance report."""
    base = fresh_folder(spark, "instance-report")
    stream = stream_table(spark, root, "usage_lines", max_bytes_per_trigger=_BATCH_BYTES)
    query = stream_reports.run_instance_report(
        stream, _resellers(spark, root), f"{base}/table", f"{base}/checkpoint", _AVAILABLE_NOW
    )
    _run_to_end(query)
    return ChangeLog(f"{base}/table", stream_reports.REPORT_TABLE_KEYS).current(spark)


def streaming_reseller_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reseller exports into the one-reseller-per-subscription lookup."""
    base = fresh_folder(spark, "reseller-lookup")
    stream = stream_table(spark, root, "reseller_lines", max_bytes_per_trigger=_BATCH_BYTES)
    _run_to_end(stream_reports.run_reseller_lookup(stream, f"{base}/table", f"{base}/checkpoint", _AVAILABLE_NOW))
    return ChangeLog(f"{base}/table", stream_reports.LOOKUP_KEYS).current(spark)


def landing_daily_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stream file arrivals into per-day, per-folder file and byte counts."""
    base = fresh_folder(spark, "landing-audit")
    stream = stream_table(spark, root, "file_arrivals", max_bytes_per_trigger=_BATCH_BYTES)
    _run_to_end(stream_landing.run_landing_daily_audit(stream, f"{base}/state", f"{base}/checkpoint", _AVAILABLE_NOW))
    return stream_landing.read_landing_daily_audit(spark, f"{base}/state")


def file_landing_stream(spark: SparkSession, root: str, storage_root: str | None = None) -> DataFrame:
    """Stream file arrivals into storage once each; return the manifest."""
    base = fresh_folder(spark, "file-landing")
    storage = storage_root or f"{base}/storage"
    stream = stream_table(spark, root, "file_arrivals", max_bytes_per_trigger=_BATCH_BYTES)
    query = stream_landing.run_file_landing(stream, storage, f"{base}/state", f"{base}/checkpoint", _AVAILABLE_NOW)
    _run_to_end(query)
    return stream_landing.read_manifest(spark, f"{base}/state")


def streaming_late_usage_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Stream usage lines into daily totals closed behind a three-day watermark."""
    base = fresh_folder(spark, "late-usage")
    stream = stream_table(spark, root, "usage_lines", max_bytes_per_trigger=_BATCH_BYTES)
    _run_to_end(stream_late.run_late_usage_watermark(stream, f"{base}/state", f"{base}/checkpoint", 3, _AVAILABLE_NOW))
    return stream_late.read_daily_totals(spark, f"{base}/state", 3)


# --- sketches, graphs, models -----------------------------------------------


def approx_distinct_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subscriptions per market and usage month."""
    return sketches.approx_distinct_subscriptions(_usage(spark, root))


def approx_quantity_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantity percentiles per market and machine family."""
    return sketches.approx_quantity_percentiles(_usage(spark, root))


def approx_top_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Each market's 20 subscriptions with the most usage lines."""
    return sketches.top_subscriptions(_usage(spark, root), k=20)


def reseller_subscription_components(spark: SparkSession, root: str) -> DataFrame:
    """Reseller clusters linked through shared subscriptions."""
    return components.reseller_subscription_components(rs.reseller_pairs(_resellers(spark, root)))


def report_upsert_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report after all deliveries, with each row's last change time."""
    return deliveries.report_upsert_by_delivery(_usage(spark, root), _resellers(spark, root))


def monthly_usage_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's usage forecast per subscription."""
    return forecasting.monthly_usage_forecast(us.latest_usage_lines(_usage(spark, root)))


def usage_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Subscription-days with unusual virtual-machine usage."""
    return forecasting.usage_anomaly_detection(us.latest_usage_lines(_usage(spark, root)))


def customer_usage_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments by consumption profile."""
    return segments.customer_usage_clustering(us.latest_usage_lines(_usage(spark, root)))


# --- further audits ---------------------------------------------------------


def rejected_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed workbooks and archives that gave no rows, with the reason."""
    files = _files(spark, root)
    books = landing.rejected_workbooks(files).withColumn("Kind", F.lit("workbook"))
    archives = landing.rejected_archives(files).withColumn("Kind", F.lit("archive"))
    return books.unionByName(archives).select("path", "Kind", "Reason")


def reseller_lookup_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the chosen reseller between a subscription's monthly exports."""
    return reseller_audits.reseller_lookup_changes(_resellers(spark, root))


def steady_instance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Instances kept running month after month, as a basis for reserving them."""
    return monthly.steady_instance_counts(monthly_instance_report(spark, root))


def _all_files(spark: SparkSession, root: str) -> DataFrame:
    return union_extracts(_files(spark, root), tables.read_table(spark, root, "later_arrivals"))


def newest_delivery_reports(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish and return every market's report on its newest complete delivery of raw files."""
    out = output_root or fresh_folder(spark, "newest-deliveries")
    return delivery_reports.publish_newest_deliveries(_all_files(spark, root), out)


def streaming_delivery_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed files into a report per complete delivery; return the deliveries with their totals."""
    base = fresh_folder(spark, "delivery-reports")
    first, later = (stream_table(spark, root, name, max_bytes_per_trigger=_BATCH_BYTES) for name in ("file_arrivals", "later_arrivals"))
    stream = first.unionByName(later)
    _run_to_end(stream_deliveries.run_delivery_reports(stream, f"{base}/state", f"{base}/checkpoint", _AVAILABLE_NOW))
    return stream_deliveries.read_deliveries(spark, f"{base}/state").select(
        "Market",
        "Delivery",
        "CompletedAt",
        "UsageFiles",
        "ExportFiles",
        "ReportRows",
        "ConsumedQuantity",
        "InstanceCount",
    )


def landed_workbook_reconciliation(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Reconcile every landed delivery from its raw workbooks; also write the totals as workbooks."""
    files = _all_files(spark, root)
    checkpoint_root(spark)
    totals = billing.landed_reconciliation(files).checkpoint(eager=True)
    export_reconciliations(totals, output_root or fresh_folder(spark, "reconciliations"))
    return totals


def finished_report_load(spark: SparkSession, root: str) -> DataFrame:
    """The numbered text rows that a database table receives from finished report workbooks."""
    files = landing.latest_versions(tables.read_table(spark, root, "finished_reports"))
    reports_only = files.where(~file_name("path").startswith("~$"))
    rows, _ = loading.finished_report_rows(positional.decode_sheet_positional(reports_only, list(REPORT_COLUMNS)))
    return rows


def unread_landing_values(spark: SparkSession, root: str) -> DataFrame:
    """Cells of landed files that should hold a number but do not."""
    return landing.unread_values(_files(spark, root))


def workbook_load_summary(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Export the report workbooks, read them back by position and count data rows and columns per file."""
    out = output_root or fresh_folder(spark, "report-workbooks")
    report = reports.report_rows(_usage(spark, root), _resellers(spark, root))
    export_workbooks(report, out)
    files = landing.read_landing(spark, out).where(F.col("path").endswith(".xlsx"))
    scanned = positional.scan_sheet_positional(files, list(REPORT_COLUMNS), sheet="Sheet1", skip_rows=0)
    summary = positional.load_summary(scanned)
    return summary.select(
        F.regexp_extract("path", r"/([^/]+)_COMP_FILE/", 1).alias("Market"),
        F.regexp_extract("path", r"_(\d+)\.xlsx$", 1).cast("int").alias("FileIndex"),
        "DataRows",
        "DataColumns",
    )
