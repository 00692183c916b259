"""Each job compared with its DuckDB statement over the same tables, as multisets of rows."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs
from ledgerline.plans import duckdb_sql as sql
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = {
    "clean_sales": (jobs.clean_sales, sql.CLEAN_SALES_SQL),
    "quarantine_rejects": (jobs.quarantine_rejects, sql.QUARANTINE_REJECTS_SQL),
    "outlier_rows": (jobs.outlier_rows, sql.OUTLIER_ROWS_SQL),
    "quantity_fence_stats": (jobs.quantity_fence_stats, sql.QUANTITY_FENCE_STATS_SQL),
    "run_counts": (jobs.run_counts, sql.RUN_COUNTS_SQL),
    "run_counts_by_channel": (jobs.run_counts_by_channel, sql.RUN_COUNTS_BY_CHANNEL_SQL),
    "parse_sale_fields": (jobs.parse_sale_fields, sql.PARSE_SALE_FIELDS_SQL),
    "dedup_sales_rows": (jobs.dedup_sales_rows, sql.DEDUP_SALES_ROWS_SQL),
    "duplicate_groups": (jobs.duplicate_groups, sql.DUPLICATE_GROUPS_SQL),
    "cross_file_repeats": (jobs.cross_file_repeats, sql.CROSS_FILE_REPEATS_SQL),
    "reject_reasons": (jobs.reject_reasons, sql.REJECT_REASONS_SQL),
    "reject_reason_counts": (jobs.reject_reason_counts, sql.REJECT_REASON_COUNTS_SQL),
    "invalid_share_by_file": (jobs.invalid_share_by_file, sql.INVALID_SHARE_BY_FILE_SQL),
    "timestamp_format_counts": (jobs.timestamp_format_counts, sql.TIMESTAMP_FORMAT_COUNTS_SQL),
    "channel_quantity_fences": (jobs.channel_quantity_fences, sql.CHANNEL_QUANTITY_FENCES_SQL),
    "key_variants": (jobs.key_variants, sql.KEY_VARIANTS_SQL),
    "late_sales": (jobs.late_sales, sql.LATE_SALES_SQL),
    "store_daily_sales": (jobs.store_daily_sales, sql.STORE_DAILY_SALES_SQL),
    "conform_stored_types": (jobs.conform_stored_types, sql.CONFORM_STORED_TYPES_SQL),
    "etl_end_to_end": (jobs.etl_end_to_end, sql.ETL_END_TO_END_SQL),
    "etl_rerun_same_batch": (jobs.etl_rerun_same_batch, sql.ETL_RERUN_SAME_BATCH_SQL),
    "daily_reports": (jobs.daily_reports, sql.DAILY_CHANNEL_SALES_SQL),
    "product_sales_for_day": (jobs.product_sales_for_day, sql.PRODUCT_SALES_FOR_DAY_SQL),
    "top5_products_report": (jobs.top5_products_report, sql.TOP5_PRODUCTS_SQL),
    "backfill_daily_reports": (jobs.backfill_daily_reports, sql.BACKFILL_DAILY_SQL),
    "backfill_top5_products": (jobs.backfill_top5_products, sql.BACKFILL_TOP5_PRODUCTS_SQL),
    "top5_products_by_channel": (jobs.top5_products_by_channel, sql.TOP5_PRODUCTS_BY_CHANNEL_SQL),
    "hourly_channel_sales": (jobs.hourly_channel_sales, sql.HOURLY_CHANNEL_SALES_SQL),
    "daily_totals": (jobs.daily_totals, sql.DAILY_TOTALS_SQL),
    "product_day_sales": (jobs.product_day_sales, sql.PRODUCT_DAY_SALES_SQL),
    "source_file_totals": (jobs.source_file_totals, sql.SOURCE_FILE_TOTALS_SQL),
    "daily_distinct_products": (jobs.daily_distinct_products, sql.DAILY_DISTINCT_PRODUCTS_SQL),
    "channel_revenue_share": (jobs.channel_revenue_share, sql.CHANNEL_REVENUE_SHARE_SQL),
    "report_totals_reconcile": (jobs.report_totals_reconcile, sql.REPORT_TOTALS_RECONCILE_SQL),
    "latest_staged_day": (jobs.latest_staged_day, sql.LATEST_STAGED_DAY_SQL),
    "staged_late_rows": (jobs.staged_late_rows, sql.STAGED_LATE_ROWS_SQL),
    "staging_rerun_repeats": (jobs.staging_rerun_repeats, sql.STAGING_RERUN_REPEATS_SQL),
    "staging_repair": (jobs.staging_repair, sql.STAGING_REPAIR_SQL),
    "rebuild_reporting": (jobs.rebuild_reporting, sql.REBUILD_REPORTING_SQL),
    "reporting_drift": (jobs.reporting_drift, sql.REPORTING_DRIFT_SQL),
    "ensure_tables": (jobs.ensure_tables, sql.ENSURE_TABLES_SQL),
    "strip_comment_lines": (jobs.strip_comment_lines, sql.STRIP_COMMENT_LINES_SQL),
    "header_variants": (jobs.header_variants, sql.HEADER_VARIANTS_SQL),
    "append_staging": (jobs.append_staging, sql.APPEND_STAGING_SQL),
    "replace_batch_rerun": (jobs.replace_batch_rerun, sql.REPLACE_BATCH_RERUN_SQL),
    "upsert_daily_reporting": (jobs.upsert_daily_reporting, sql.UPSERT_DAILY_REPORTING_SQL),
    "channel_day_gaps": (jobs.channel_day_gaps, sql.CHANNEL_DAY_GAPS_SQL),
    "file_landing_delay": (jobs.file_landing_delay, sql.FILE_LANDING_DELAY_SQL),
    "resent_files": (jobs.resent_files, sql.RESENT_FILES_SQL),
    "recover_rejects": (jobs.recover_rejects, sql.RECOVER_REJECTS_SQL),
    "report_completeness": (jobs.report_completeness, sql.REPORT_COMPLETENESS_SQL),
    "unify_staged_keys": (jobs.unify_staged_keys, sql.UNIFY_STAGED_KEYS_SQL),
    "maintain_sales_totals": (jobs.maintain_sales_totals, sql.MAINTAIN_SALES_TOTALS_SQL),
    "reload_sale_days": (jobs.reload_sale_days, sql.RELOAD_SALE_DAYS_SQL),
    "top_products_between": (jobs.top_products_between, sql.TOP_PRODUCTS_BETWEEN_SQL),
    "nowcast_daily_totals": (jobs.nowcast_daily_totals, sql.NOWCAST_DAILY_TOTALS_SQL),
    "revenue_change_drivers": (jobs.revenue_change_drivers, sql.REVENUE_CHANGE_DRIVERS_SQL),
    "apply_sale_rules": (jobs.apply_sale_rules, sql.APPLY_SALE_RULES_SQL),
    "product_price_changes": (jobs.product_price_changes, sql.PRODUCT_PRICE_CHANGES_SQL),
}

# Columns a job stamps with the time it runs, which no fixed statement can reproduce.
RUN_TIME_COLUMNS = {"created_at", "updated_at"}


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, con, name):
    job, statement = CASES[name]
    df = job(spark, tables_dir)
    cols = [c for c in df.columns if c not in RUN_TIME_COLUMNS]
    expected_rel = con.sql(statement)
    expected_cols = [c for c in expected_rel.columns if c not in RUN_TIME_COLUMNS]
    assert cols == expected_cols, f"{name}: columns {cols} vs {expected_cols}"
    got = spark_rows(df.select(*cols), 4)
    want = duck_rows(con, f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({statement})", 4)
    assert got == want, f"{name}: {diff(got, want)}"
