"""Whole CSV files, deliveries that repeat earlier files, and rejects read again, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators.cleaning import CleanRun, FenceStats
from ledgerline.operators.deliveries import recover_rejects, resent_files
from ledgerline.plans import jobs
from ledgerline.plans.etl import load_delivery
from ledgerline.sources.store import SalesStore

LANDED = "file_name string, line_no long, timestamp string, product_id string, channel string, quantity string, price_per_unit string, store_id string, note string"
HEADER = "timestamp,product_id,channel,quantity,price_per_unit,order_no,note"


def landed(spark, *rows):
    """Rows of (file, product, quantity, price, day) as landed."""
    full = [(f, i, f"2025-09-{d:02} 10:00:00", p, "web", q, price, None, None) for i, (f, p, q, price, d) in enumerate(rows)]
    return spark.createDataFrame(full, LANDED)


def test_resent_files(spark):
    earlier = landed(spark, ("b", "P1", "2", "1", 1), ("b", "P2", "1", "1", 1), ("a", "P1", "2", "1", 1), ("a", "P2", "1", "1", 1), ("a", None, None, "x", 1))
    new = landed(
        spark,
        *[("again", "P2", "1.0", "1", 1), ("again", "P1", "2.0", "1", 1), ("again", "P1", "2", "1", 1), ("again", "P9", "1", "1", 1)],
        *[("half", "P1", "2", "1", 1), ("half", "P8", "1", "1", 1), ("fresh", "P7", "1", "1", 1), ("null", None, "", "y", 1)],
    )
    assert {tuple(r) for r in resent_files(new, earlier).collect()} == {
        ("again", 3, "a", 2, True),
        ("half", 2, "a", 1, False),
        ("fresh", 1, None, 0, False),
        ("null", 1, "a", 1, True),
    }


def test_delivery_refreshes_every_day_it_touches(spark):
    earlier = landed(spark, ("old", "P1", "2", "1", 1), ("old", "P2", "3", "1", 2), ("old", "P3", "1", "1", 2))
    # The resent file brings one further sale; the new file has a sale that an earlier one also holds.
    new = landed(spark, *[("copy", p, q, "1", d) for p, q, d in (("P1", "2", 1), ("P2", "3", 2), ("P4", "2", 1))], ("new", "P3", "1", "1", 2), ("new", "P5", "1", "1", 3))
    store = SalesStore(spark, tempfile.mkdtemp()).seed()
    day = dt.date(2025, 9, 2)
    store.append_staging(CleanRun(earlier.withColumnRenamed("file_name", "source_file").drop("line_no")).clean)
    repeats = load_delivery(store, new, earlier)
    assert [tuple(r) for r in repeats.collect()] == [("copy", "old", 3, 2)]
    found = {r.report_date: r.total_sales for r in store.reporting().collect()}
    assert found == {dt.date(2025, 9, 1): 4, day: 5, dt.date(2025, 9, 3): 1}


def test_another_copy_in_the_delivery_changes_nothing(spark, tables_dir, tmp_path):
    before = {tuple(r) for r in jobs.load_next_delivery(spark, tables_dir).collect()}
    for name in ("sale_rows", "staged_history", "reporting_daily"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables_dir}/{name}.parquet")
    earlier = jobs.table(spark, tables_dir, "sale_rows")
    one = earlier.where(F.col("file_name") == earlier.agg(F.min("file_name")).first()[0])
    delivery = jobs.table(spark, tables_dir, "next_delivery").unionByName(one.withColumn("file_name", F.lit("copy.csv")))
    delivery.write.parquet(f"{tmp_path}/next_delivery.parquet")
    assert {tuple(r) for r in jobs.load_next_delivery(spark, str(tmp_path)).collect()} == before


def test_recovered_rejects(spark):
    rows = landed(
        spark,
        *[("f", "P1", "1", "$5.00", 1), ("f", "P2", " 2 ", "1,200.00", 1), ("f", "P3", "1", "12,00", 1), ("f", "P4", "50", "$1", 1)],
        *[("f", "P5", "1", "$5", 1), ("f", "P5", "1", "5", 1), ("f", "P6", "-1", "$5", 1), ("f", "P7", "1", "free", 1)],
    )
    recovered, rest = recover_rejects(rows, FenceStats(10, 1.0, 3.0))
    assert {(r.product_id, r.total_revenue) for r in recovered.collect()} == {("P1", 5.0), ("P2", 2400.0)}
    assert {r.product_id for r in rest.collect()} == {"P3", "P4", "P6", "P7"}
