"""Properties of the cleaning run and of the plans Spark picks for it."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.operators.cleaning import CleanRun, batch_from_sale_rows
from ledgerline.plans import jobs
from ledgerline.session import new_run_folder
from ledgerline.sources.store import SalesStore
from tests.compare import spark_rows


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_counts_partition_the_input(spark, tables_dir):
    c = jobs.run_counts(spark, tables_dir).first()
    assert c["input_rows"] == c["duplicate_rows"] + c["invalid_rows"] + c["outlier_rows"] + c["clean_rows"]
    sale_rows = jobs.table(spark, tables_dir, "sale_rows").count()
    assert c["input_rows"] == sale_rows


def test_clean_rows_do_not_depend_on_partitioning(spark, tables_dir):
    sale_rows = jobs.table(spark, tables_dir, "sale_rows")
    one = CleanRun(batch_from_sale_rows(sale_rows.repartition(1))).clean
    many = CleanRun(batch_from_sale_rows(sale_rows.repartition(7, "quantity"))).clean
    assert spark_rows(one) == spark_rows(many)


def test_channel_and_product_totals_agree(spark, tables_dir):
    row = jobs.report_totals_reconcile(spark, tables_dir).first()
    assert row["channel_sales"] == row["product_sales"] > 0
    assert row["channel_revenue"] == row["product_revenue"]
    assert row["ok"]


def test_day_report_prunes_partitions_and_takes_ordered(spark, tables_dir):
    history = jobs.table(spark, tables_dir, "staged_history")
    store = SalesStore(spark, new_run_folder(spark, "plans")).seed(history)
    day = dt.date(2025, 9, 30)
    history.drop("id").where(F.col("date") == day).write.mode("append").partitionBy("date").parquet(store.staging_path)
    plan = _plan(reports.top_products(reports.product_sales(store.staging(), day)))
    # The store's own days are pruned as folders; the history is read in place with the day pushed down.
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2025-09-30)]" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<product_id:string,quantity:int,total_revenue:decimal(14,2)>" in plan


def test_cleaning_runs_without_python(spark, tables_dir):
    plan = _plan(jobs.clean_sales(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_replay_keeps_reporting_keys_and_old_days(spark, tables_dir):
    final = jobs.replay_batches_in_order(spark, tables_dir)
    keys = ["report_date", "channel"]
    assert final.groupBy(*keys).count().where("count > 1").isEmpty()
    old = jobs.table(spark, tables_dir, "reporting_daily").select(*keys)
    assert old.join(final, keys, "left_anti").isEmpty()
    changed = final.join(
        jobs.table(spark, tables_dir, "reporting_daily").select(*keys, "total_sales", "total_revenue"),
        [*keys, "total_sales", "total_revenue"],
        "left_anti",
    )
    assert not changed.isEmpty()
