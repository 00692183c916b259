"""The composed jobs: one full run over a landed batch, report generation, reruns and replays.

A full run, in order: clean the batch (rejects written as the run's CSV output), create the
tables if absent, append the clean rows to staging, then report on the latest day of the
batch's own clean rows: the daily per-channel file, the top-five product file and the upsert
of that day's channel totals.  If no row is clean nothing is staged or reported.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import (
    INVALID_COL,
    CleanRun,
    batch_from_sale_rows,
    derive_revenue_and_date,
    exact_quartiles,
    quantity_counts,
    row_counts,
    with_fence,
)
from ledgerline.operators.deliveries import resent_files, without_resent_sales
from ledgerline.operators.reports import (
    backfill_daily,
    backfill_top_products,
    daily_channel_sales,
    latest_date,
    product_sales,
    rank_order,
    resolve_day,
    top_products,
)
from ledgerline.schemas import CLEAN_COLUMNS, MIN_FENCE_ROWS, PARSED_COLUMNS
from ledgerline.sources.landing import Ingest, any_file_loads, ingest_lines
from ledgerline.sources.store import SalesStore, conform_staging_types

log = logging.getLogger("ledgerline")

REPORT_COLUMNS = ["date", "channel", "total_sales", "total_revenue"]
BATCH_COL = "landing_day"


@dataclass
class ReportResult:
    day: dt.date
    daily: DataFrame
    daily_path: str
    top_path: str


@dataclass
class RunResult:
    """What one full run did; the report is None when nothing was staged."""

    rejects_path: str | None
    staged_rows: int
    day: dt.date | None
    report: ReportResult | None
    counts: DataFrame
    skipped_files: DataFrame | None = None  # file_name, reason: files the landing scan skipped


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "date date, channel string, total_sales bigint, total_revenue decimal(18,2)")


def generate_reports(
    store: SalesStore,
    day: dt.date | str | None = None,
    run_ts: dt.datetime | None = None,
    staged: DataFrame | None = None,
) -> ReportResult | None:
    """Daily channel report and top-five products for one day of staging, written and upserted.

    staged defaults to the store's staging table.  With no day, the greatest staged date is
    used.  Returns None when staging is empty; nothing is written then.  A day without rows gets
    reports that hold a header alone.
    """
    staged = store.staging() if staged is None else staged
    day = None if staged.isEmpty() else resolve_day(staged, day)
    if day is None:
        return None
    store.ensure_tables()
    daily = store.materialize(daily_channel_sales(staged, day), "daily")  # written and upserted
    top = top_products(product_sales(staged, day))
    stamp = day.isoformat()
    daily_path = f"{store.write_daily_reports(daily, day)}/day={stamp}"
    top_path = store.write_report(top, f"top5_products_{stamp}", rank_order())
    upserted = store.upsert_reporting(daily, run_ts)
    report = upserted.select(
        F.col("report_date").alias("date"), "channel", "total_sales", "total_revenue"
    )
    return ReportResult(day=day, daily=report, daily_path=daily_path, top_path=top_path)


def run_batch(
    store: SalesStore,
    batch: DataFrame,
    run_ts: dt.datetime | None = None,
    approximate_fence: bool = False,
    skipped_files: DataFrame | None = None,
    rows: int | None = None,
) -> RunResult:
    """One full run over a landed batch (columns source_file plus the sale fields as text).

    rows is how many the batch has, if that is known (see CleanRun).
    """
    run = CleanRun(batch, approximate_fence=approximate_fence, rows=rows)
    try:
        rejects_path = store.write_rejects(run.rejects, run_ts)
        clean = store.materialize(run.clean, "clean")
        counts = store.materialize(run.run_counts(), "counts")
        log.info("run counts: %s", counts.first().asDict())
        day = latest_date(clean)
        if day is None:
            return RunResult(rejects_path, 0, None, None, counts, skipped_files)
        store.ensure_tables()
        staged = store.append_staging(clean, run_ts)
        report = generate_reports(store, day, run_ts)
        return RunResult(rejects_path, staged, day, report, counts, skipped_files)
    finally:
        run.unpersist()


def run_landing(
    store: SalesStore, lines: DataFrame, run_ts: dt.datetime | None = None, compare_all: bool = False
) -> RunResult | None:
    """A full run starting from landing lines: ingest (skipping bad files), then run_batch.

    Returns None when no file loads: the run stops before writing anything.  Fails when a required
    column is absent from every file that loads.  With compare_all, rows of a file are repeats only if
    they agree in every column that the file carries, such as an order number.
    """
    ingest: Ingest = ingest_lines(lines, keep_position=True, compare_all=compare_all)
    skipped = ingest.files.where(~F.col("loaded")).select("file_name", "reason")
    if not any_file_loads(ingest.layouts):
        return None
    batch = ingest.rows.withColumnRenamed("_source_file", "source_file")
    return run_batch(store, batch, run_ts, skipped_files=skipped, rows=ingest.row_count())


def report_or_empty(spark: SparkSession, result: RunResult | None) -> DataFrame:
    if result is None or result.report is None:
        return empty_report(spark)
    return result.report.daily


def backfill_reports(store: SalesStore, run_ts: dt.datetime | None = None, staged: DataFrame | None = None) -> DataFrame:
    """Every staged day's channel report in one job: written as day reports are, all days upserted."""
    staged = store.staging() if staged is None else staged
    daily = store.materialize(backfill_daily(staged), "backfill_daily")
    store.write_daily_reports(daily)
    store.upsert_reporting(daily, run_ts)
    return daily.select(*REPORT_COLUMNS)


def load_delivery(
    store: SalesStore, delivery: DataFrame, earlier: DataFrame, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Stage a delivery on top of earlier ones, without the sales that were only sent again.

    delivery and earlier hold landed rows. Every day that the staged rows touch is reported anew from all
    of staging, so late sales reach the report of their own day. Returns the files that were sent again.
    """
    resent = store.materialize(resent_files(delivery, earlier), "resent_files")
    repeats = resent.where("resent").select("file_name", "earlier_file", "sales", "shared")
    store.write_report(repeats, "resent_files", [F.col("file_name")])
    run = CleanRun(batch_from_sale_rows(without_resent_sales(delivery, earlier, resent)), rows=delivery.count())
    try:
        store.write_rejects(run.rejects, run_ts)
        clean = store.materialize(run.clean, "clean")
    finally:
        run.unpersist()
    touched = [r["date"] for r in clean.select("date").distinct().collect()]  # bounded by the calendar
    if touched:
        store.append_staging(clean, run_ts)
        daily = store.materialize(backfill_daily(store.staging().where(F.col("date").isin(touched))), "touched_days")
        store.write_daily_reports(daily)
        store.upsert_reporting(daily, run_ts)
    return repeats


def batch_day_key(source_col: str = "source_file") -> F.Column:
    """The batch a landed file belongs to: the yyyymmdd in its name; files without one sort last."""
    day = F.regexp_extract(F.col(source_col), r"_(\d{8})_", 1)
    return F.when(day != "", day).otherwise(F.lit("99999999_replay"))


def replay_batches(store: SalesStore, batch: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """What a full run per landing day, oldest first, leaves behind, worked out for all days at once.

    Each landing day's batch has its own fence, counts and rejects output.  A run reports the latest day of
    its own clean rows from staging as it is then, so later batches don't count.  If several runs report the
    same day, the last one replaces the others' reports and figures, so only that one is made.  Returns the
    reporting table.  What comes to the driver are days and one row of counts per landing day.
    """
    cleaning = CleanRun(batch, persist=False)
    flagged = store.materialize(cleaning.flagged.withColumn(BATCH_COL, batch_day_key()), "replayed_rows")
    valid = flagged.where(~F.col(INVALID_COL))
    fences = with_fence(exact_quartiles(quantity_counts(valid, BATCH_COL), BATCH_COL))
    fence = F.when(F.col("n") >= MIN_FENCE_ROWS, F.col("upper")).alias("fence")
    fences = store.materialize(fences.select(BATCH_COL, fence), "replayed_fences")
    fenced = flagged.join(F.broadcast(fences), BATCH_COL, "left")  # a row per landing day
    above = F.coalesce(F.col("quantity") > F.col("fence"), F.lit(False))

    store.write_batch_rejects(flagged.where(INVALID_COL).select(*PARSED_COLUMNS, BATCH_COL), BATCH_COL, run_ts)
    counts = row_counts(fenced, above, BATCH_COL, "fence", with_files=True)
    for row in store.materialize(counts, "counts").orderBy(BATCH_COL).collect():
        log.info("run counts: %s", row.asDict())
    kept = derive_revenue_and_date(fenced.where(~F.col(INVALID_COL) & ~above))
    clean = store.materialize(kept.select(*CLEAN_COLUMNS, BATCH_COL), "clean")
    latest = clean.groupBy(BATCH_COL).agg(F.max("date").alias("date"))
    reported = store.materialize(latest.groupBy("date").agg(F.max(BATCH_COL).alias("_last")), "reported_days")
    days = sorted(r["date"] for r in reported.collect())
    if not days:
        return store.reporting()

    store.ensure_tables()
    columns = ["date", "channel", "product_id", "quantity", "total_revenue"]
    earlier = store.staging().select(*columns, F.lit("").alias(BATCH_COL))
    added = conform_staging_types(clean, F.current_timestamp()).select(*columns, batch_day_key().alias(BATCH_COL))
    seen = earlier.unionByName(added).where(F.col("date").isin(days)).join(F.broadcast(reported), "date")
    seen = seen.where(F.col(BATCH_COL) <= F.col("_last"))
    daily = store.materialize(backfill_daily(seen), "daily")
    top = store.materialize(backfill_top_products(seen), "top_products")
    store.append_staging(clean.drop(BATCH_COL), run_ts)
    store.write_daily_reports(daily)
    for day in days:
        best = top.where(F.col("date") == F.lit(day)).select("product_id", "total_sales", "total_revenue")
        store.write_report(best, f"top5_products_{day.isoformat()}", rank_order())
    store.upsert_reporting(daily, run_ts)
    return store.reporting()
