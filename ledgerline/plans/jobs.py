"""Jobs over a folder of tables, one function per report or check, each ``(spark, tables_dir)``.

The folder holds the landed rows (``sale_rows``), the raw landing lines (``landing_lines``),
the staging history (``staged_history``) and the reporting table (``reporting_daily``) as
Parquet.  Jobs that write (rejects, staging, reports, reporting) work on a store created in a
fresh folder under the session's shared work root.  It reads the given history in place and writes
only new rows, so the given tables are neither modified nor copied.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import batch_checks as checks
from ledgerline.operators import deliveries, fences, history, partners, reports, rules, trends
from ledgerline.operators.cleaning import CleanRun, batch_from_sale_rows
from ledgerline.operators.forecast import forecast_channel_units as _forecast
from ledgerline.plans import upkeep
from ledgerline.plans.etl import (
    backfill_reports,
    generate_reports,
    load_delivery,
    replay_batches,
    report_or_empty,
    run_batch,
    run_landing,
)
from ledgerline.schemas import REPORTING_COLUMNS, STAGING_COLUMNS, TOP_K
from ledgerline.session import new_run_folder, shared_work_root, stored
from ledgerline.sources import landing
from ledgerline.sources.catalog import QUANTITIES, REPORTING, STAGING, SalesCatalog, new_catalog
from ledgerline.sources.store import SalesStore, conform_staging_types

log = logging.getLogger("ledgerline")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _run(spark: SparkSession, tables_dir: str, **kw) -> CleanRun:
    """The cleaning of the landed batch; jobs that read it once pass persist=False."""
    return CleanRun(batch_from_sale_rows(table(spark, tables_dir, "sale_rows")), **kw)


def _store(spark: SparkSession, name: str, tables_dir: str | None = None, staged: bool = False, reporting: bool = False) -> SalesStore:
    store = SalesStore(spark, new_run_folder(spark, name))
    return store.seed(
        table(spark, tables_dir, "staged_history") if staged else None,
        table(spark, tables_dir, "reporting_daily") if reporting else None,
    )


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staged_history")


# ----- cleaning one landed batch -----


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sale rows of the landed batch: parsed, deduplicated, valid, fenced, with revenue and day."""
    return _run(spark, tables_dir).clean


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's rejected rows as written to the run's rejects CSV (nothing written when none)."""
    run = _run(spark, tables_dir)
    store = SalesStore(spark, new_run_folder(spark, "quarantine"))
    path = store.write_rejects(run.rejects)
    log.info("rejects written to %s", path)
    return run.rejects


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).run_counts()


def run_counts_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).counts_by("channel")


def parse_sale_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.parse_sale_fields(table(spark, tables_dir, "sale_rows"))


def dedup_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.dedup_sales_rows(_run(spark, tables_dir, persist=False))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_groups(_run(spark, tables_dir, persist=False))


def cross_file_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.cross_file_repeats(_run(spark, tables_dir, persist=False))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.reject_reasons(_run(spark, tables_dir, with_reasons=True, persist=False))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.reject_reason_counts(_run(spark, tables_dir, with_reasons=True, persist=False))


def invalid_share_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.invalid_share_by_file(_run(spark, tables_dir, persist=False))


def timestamp_format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.timestamp_format_counts(table(spark, tables_dir, "sale_rows"))


def quantity_fence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.quantity_fence_stats(_run(spark, tables_dir))


def approx_quantity_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.quantity_fence_stats(_run(spark, tables_dir), approximate=True)


def approx_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, approximate_fence=True).clean


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).outliers


def channel_quantity_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.channel_quantity_fences(_run(spark, tables_dir))


def key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.key_variants(_run(spark, tables_dir).clean)


def late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.late_sales(_run(spark, tables_dir).clean)


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_daily_sales(_run(spark, tables_dir).clean)


def conform_stored_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows in stored staging types, flagging values the staging table would refuse."""
    conformed = conform_staging_types(_run(spark, tables_dir).clean, F.current_timestamp())
    return conformed.select(*[c for c in STAGING_COLUMNS if c != "created_at"], "refused")


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sales whose numbers can be read after all; the other rejects are written as such."""
    run = _run(spark, tables_dir)
    recovered, rest = deliveries.recover_rejects(table(spark, tables_dir, "sale_rows"), run.stats)
    run.unpersist()
    SalesStore(spark, new_run_folder(spark, "recover")).write_rejects(rest)
    return recovered


def apply_sale_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sales that break a rule of the rules table; rules that can't be used are written as a report."""
    run = _run(spark, tables_dir, persist=False)
    rule_table = table(spark, tables_dir, "sale_rules")
    broken, unusable = rules.apply_rules(run.deduplicated, rule_table)
    if unusable:
        log.warning("unusable sale rules: %s", [r["rule_id"] for r in unusable])
        store = SalesStore(spark, new_run_folder(spark, "sale_rules"))
        store.write_report(spark.createDataFrame(unusable, rule_table.schema), "unusable_rules", [F.col("rule_id")])
    return broken


def rolling_quantity_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity fence of each landing day over 30 days, from the summaries stored per day."""
    landed = table(spark, tables_dir, "sale_rows")
    valid = fences.with_landing_day(_run(spark, tables_dir).valid, landed)
    catalog = new_catalog(spark, new_run_folder(spark, "fences"))
    catalog.replace(QUANTITIES, fences.landing_summaries(valid))
    return fences.with_dropped(fences.rolling_fences(catalog.read(QUANTITIES)), valid)


# ----- deliveries -----


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.resent_files(table(spark, tables_dir, "next_delivery"), table(spark, tables_dir, "sale_rows"))


def load_next_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting after the next delivery was loaded on top of the batch before it."""
    store = _store(spark, "next_delivery", tables_dir, staged=True, reporting=True)
    earlier = table(spark, tables_dir, "sale_rows")
    run = CleanRun(batch_from_sale_rows(earlier))
    store.append_staging(run.clean)
    run.unpersist()
    load_delivery(store, table(spark, tables_dir, "next_delivery"), earlier)
    return store.reporting().select("report_date", "channel", "total_sales", "total_revenue")


def maintain_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per day, channel and product after two deliveries were added to those of the history."""
    catalog = new_catalog(spark, new_run_folder(spark, "totals"))
    upkeep.start_totals(catalog, _staged(spark, tables_dir))
    for delivery in ("sale_rows", "next_delivery"):
        run = CleanRun(batch_from_sale_rows(table(spark, tables_dir, delivery)))
        upkeep.load_sales(catalog, run.clean, delivery)
        run.unpersist()
    return upkeep.stored_totals(catalog)


def _seeded_catalog(spark: SparkSession, tables_dir: str, name: str) -> SalesCatalog:
    """A catalog of its own that starts with the staging history and the reporting table."""
    catalog = new_catalog(spark, new_run_folder(spark, name))
    catalog.replace(STAGING, _staged(spark, tables_dir))
    catalog.replace(REPORTING, table(spark, tables_dir, "reporting_daily"))
    return catalog


def reload_sale_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting after the landed batch, a corrected export of whole days, has replaced those days."""
    catalog = _seeded_catalog(spark, tables_dir, "reload")
    store = SalesStore(spark, new_run_folder(spark, "reload_files"))
    run = _run(spark, tables_dir)
    store.write_rejects(run.rejects)
    days, refused = upkeep.reload_days(catalog, run.clean)
    run.unpersist()
    log.info("reloaded %d days", len(days))
    if not refused.isEmpty():
        store.write_report(refused, "refused_days", [F.col("date")])
    return catalog.read(REPORTING).select("report_date", "channel", "total_sales", "total_revenue")


# ----- landing files -----


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landing_lines")


def _log_skipped(skipped: DataFrame) -> None:
    """Log how many landing files were skipped for each reason (one small aggregate)."""
    for r in skipped.groupBy("reason").count().collect():
        log.warning("skipped %d landing files (%s)", r["count"], r["reason"])


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every loadable landing file, columns aligned by header name, tagged with the file."""
    ingest = landing.ingest_lines(_lines(spark, tables_dir))
    landing.any_file_loads(ingest.layouts)
    _log_skipped(ingest.files.where(~F.col("loaded")))
    return ingest.rows


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.ingest_lines(_lines(spark, tables_dir)).files


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.header_variants(_lines(spark, tables_dir))


def strip_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.strip_comment_lines(_lines(spark, tables_dir)).select("file_name", "line_no", "text")


def files_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.files_missing_columns(_lines(spark, tables_dir))


def clean_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = landing.ingest_lines(_lines(spark, tables_dir), keep_position=True)
    landing.any_file_loads(ingest.layouts)
    return CleanRun(ingest.rows.withColumnRenamed("_source_file", "source_file"), rows=ingest.row_count()).clean


def clean_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales of whole CSV files; two rows are repeats only if all columns of their file agree."""
    lines, unread = landing.csv_file_lines(table(spark, tables_dir, "landing_files"))
    ingest = landing.ingest_lines(lines, keep_position=True, compare_all=True)
    landing.any_file_loads(ingest.layouts)
    _log_skipped(unread.unionByName(ingest.files.where(~F.col("loaded")).select("file_name", "reason")))
    run = CleanRun(ingest.rows.withColumnRenamed("_source_file", "source_file"), rows=ingest.row_count())
    SalesStore(spark, new_run_folder(spark, "raw_files")).write_rejects(run.rejects)
    return run.clean


def _matched_partner_columns(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The partners' lines, the layout of each file, and the proposed columns."""
    shared_work_root(spark)  # so that there is a folder for checkpoints
    lines = table(spark, tables_dir, "partner_lines")
    layouts = partners.partner_layouts(lines)
    _log_skipped(layouts.where(F.col("reason").isNotNull()))
    return lines, layouts, stored(partners.match_columns(lines, layouts, _staged(spark, tables_dir)), "partner_columns")


def match_partner_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column of each partner file seems to hold the sale fields that its header doesn't name."""
    return _matched_partner_columns(spark, tables_dir)[2].drop("position")


def load_partner_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales of the partners' files, with columns as proposed and dates in the order that each file uses.

    Renamed columns, skipped and ambiguous files and rejected sales are written beside.
    """
    lines, layouts, proposals = _matched_partner_columns(spark, tables_dir)
    headers = stored(partners.renamed_headers(layouts, proposals), "partner_headers")
    ingest = landing.ingest_lines(lines, keep_position=True, compare_all=True, renamed=headers)
    rows = ingest.rows.withColumnRenamed("_source_file", "source_file")
    orders = stored(partners.date_orders(rows, lines), "partner_dates")
    store = SalesStore(spark, new_run_folder(spark, "partner_files"))
    renamed = proposals.where(F.col("column_name").isNotNull()).drop("position")
    store.write_report(renamed, "renamed_columns", [F.col("file_name"), F.col("name")])
    ambiguous = orders.where(F.col("day_first").isNull()).select("file_name", F.lit("ambiguous_dates").alias("reason"))
    left_out = layouts.where(F.col("reason").isNotNull()).select("file_name", "reason").unionByName(ambiguous)
    store.write_report(left_out, "files_left_out", [F.col("file_name")])
    _log_skipped(ambiguous)
    run = CleanRun(partners.with_read_dates(rows, orders), rows=ingest.row_count())
    store.write_rejects(run.rejects)
    return run.clean


def etl_from_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "etl_from_landing", tables_dir, staged=True, reporting=True)
    result = run_landing(store, _lines(spark, tables_dir))
    if result is not None and result.skipped_files is not None:
        _log_skipped(result.skipped_files)
    return report_or_empty(spark, result)


def empty_landing_run(spark: SparkSession, lines: DataFrame, store: SalesStore) -> DataFrame:
    """A full run over landing lines; when no file loads, the empty raw batch and nothing written."""
    result = run_landing(store, lines)
    if result is None:
        return landing.empty_batch(spark)
    return report_or_empty(spark, result)


# ----- full runs -----


def etl_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed batch, stage it, report its latest day and upsert the reporting table."""
    store = _store(spark, "etl", tables_dir, staged=True, reporting=True)
    batch = batch_from_sale_rows(table(spark, tables_dir, "sale_rows"))
    return report_or_empty(spark, run_batch(store, batch))


def etl_rerun_same_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full run twice on the same batch: staging holds it twice, reporting keys stay unique."""
    store = _store(spark, "etl_rerun", tables_dir, staged=True, reporting=True)
    batch = batch_from_sale_rows(table(spark, tables_dir, "sale_rows"))
    run_batch(store, batch)
    return report_or_empty(spark, run_batch(store, batch))


def replay_batches_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "replay", tables_dir, staged=True, reporting=True)
    batch = batch_from_sale_rows(table(spark, tables_dir, "sale_rows"))
    return replay_batches(store, batch).select("report_date", "channel", "total_sales", "total_revenue")


def append_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after appending the batch's clean rows to the history, nothing checked."""
    store = _store(spark, "append", tables_dir, staged=True)
    clean = store.materialize(_run(spark, tables_dir).clean, "clean")
    if not clean.isEmpty():
        store.append_staging(clean)
    return store.staging()


def replace_batch_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after a rerun-safe load that replaces the staged rows of the batch's files."""
    store = _store(spark, "replace", tables_dir, staged=True)
    sale_rows = table(spark, tables_dir, "sale_rows")
    clean = store.materialize(CleanRun(batch_from_sale_rows(sale_rows)).clean, "clean")
    store.replace_batch(clean, sale_rows.select(F.col("file_name").alias("source_file")))
    return store.staging()


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run table creation over existing tables, then count their rows: nothing changes."""
    store = _store(spark, "ensure", tables_dir, staged=True, reporting=True)
    store.ensure_tables()
    staging_rows = store.staging().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("staging").alias("table"), "rows")
    reporting_rows = store.reporting().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("reporting").alias("table"), "rows")
    return staging_rows.unionByName(reporting_rows)


# ----- reports over the staging history -----


def _day(staged: DataFrame, day: dt.date | str | None) -> dt.date | None:
    return reports.resolve_day(staged, day)


def daily_reports(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Per-channel units and revenue for one staged day, written out and upserted into reporting."""
    staged = _staged(spark, tables_dir)
    store = SalesStore(spark, new_run_folder(spark, "daily_reports"))
    result = generate_reports(store, day, staged=staged)
    return result.daily if result is not None else report_or_empty(spark, None)


def top5_products_report(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    staged = _staged(spark, tables_dir)
    d = _day(staged, day)
    top = reports.top_products(reports.product_sales(staged, d))
    if d is not None:
        store = SalesStore(spark, new_run_folder(spark, "top5"))
        store.write_report(top, f"top5_products_{d.isoformat()}", reports.rank_order())
    return top


def top_products_between(
    spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None, k: int = TOP_K
) -> DataFrame:
    """The best-selling products from first to last, by default the 30 days up to the latest staged day."""
    staged = _staged(spark, tables_dir)
    last = last or _day(staged, None) or dt.date.min
    first = first or max(last, dt.date.min + dt.timedelta(29)) - dt.timedelta(29)
    catalog = new_catalog(spark, new_run_folder(spark, "top_between"))
    upkeep.start_totals(catalog, staged)
    return upkeep.top_products_between(catalog, first, last, k)


def nowcast_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_work_root(spark)  # so that there is a folder for checkpoints
    return trends.nowcast_daily_totals(_staged(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    return trends.revenue_change_drivers(_staged(spark, tables_dir), day)


def product_sales_for_day(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return reports.product_sales(staged, _day(staged, day))


def upsert_daily_reporting(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """The reporting table after merging one day's channel totals into it."""
    staged = _staged(spark, tables_dir)
    d = _day(staged, day)
    store = _store(spark, "upsert", tables_dir, reporting=True)
    if d is not None:
        store.upsert_reporting(reports.daily_channel_sales(staged, d))
    return store.reporting().select(*REPORTING_COLUMNS)


def rebuild_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting after upserting every day's channel totals recomputed from staging."""
    store = _store(spark, "rebuild", tables_dir, reporting=True)
    store.upsert_reporting(reports.backfill_daily(_staged(spark, tables_dir)))
    return store.reporting().select("report_date", "channel", "total_sales", "total_revenue")


def reporting_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reporting_drift(_staged(spark, tables_dir), table(spark, tables_dir, "reporting_daily"))


def backfill_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged day's channel report, written per day and upserted, in one job."""
    store = _store(spark, "backfill")
    return backfill_reports(store, staged=_staged(spark, tables_dir))


def backfill_top5_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.backfill_top_products(_staged(spark, tables_dir))


def top5_products_by_channel(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return reports.top_products_by_channel(staged, _day(staged, day))


def hourly_channel_sales(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return reports.hourly_channel_sales(staged, _day(staged, day))


def channel_revenue_share(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return reports.channel_revenue_share(staged, _day(staged, day))


def report_totals_reconcile(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return reports.report_totals_reconcile(staged, _day(staged, day))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_totals(_staged(spark, tables_dir))


def product_day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_day_sales(_staged(spark, tables_dir))


def source_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_file_totals(_staged(spark, tables_dir))


def daily_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_distinct_products(_staged(spark, tables_dir))


def approx_daily_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_distinct_products(_staged(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return reports.most_sold_products(_staged(spark, tables_dir), k)


def latest_staged_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_staged_day(_staged(spark, tables_dir))


def staged_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.staged_late_rows(_staged(spark, tables_dir))


def staging_rerun_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.staging_rerun_repeats(_staged(spark, tables_dir))


def staging_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.staging_repair(_staged(spark, tables_dir))


def report_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.report_completeness(_staged(spark, tables_dir))


def unify_staged_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging with one spelling for each channel and product, and the daily reports anew from it."""
    staged = _staged(spark, tables_dir)
    store = _store(spark, "unify")
    spellings = {c: store.materialize(history.key_spellings(staged, c), f"{c}_spellings") for c in ("channel", "product_id")}
    for column, found in spellings.items():
        staged = history.respell(staged, column, found)
    backfill_reports(store, staged=staged)
    return staged


def forecast_channel_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast(_staged(spark, tables_dir))


def channel_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.channel_day_gaps(_staged(spark, tables_dir))


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.product_price_changes(_staged(spark, tables_dir))


def file_landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.file_landing_delay(table(spark, tables_dir, "sale_rows"))
