"""Replays of several landing days, on sales made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans.etl import replay_batches, run_batch
from ledgerline.session import new_run_folder
from ledgerline.sources.store import SalesStore

BATCH = "source_file string, timestamp string, product_id string, channel string, quantity string, price_per_unit string, store_id string, note string"


def sales(name, *rows):
    return [(name, f"2025-09-{day:02} 10:00:00", product, "web", quantity, "1", None, None) for day, product, quantity in rows]


def test_replay_leaves_what_one_run_per_landing_day_leaves(spark, monkeypatch):
    days = [
        sales("web_20250901_1.csv", (1, "P1", "1"), (1, "P2", "2"), (1, "P3", "2"), (1, "P4", "90"), (1, "P5", "x")),
        sales("web_20250902_1.csv", (2, "P1", "90"), (2, "P2", "91"), (1, "P6", "92"), (2, "P2", "91")),
        sales("web_20250903_1.csv", (2, "P7", "5"), (1, "P8", "6")),
        sales("web_20250904_1.csv", (4, None, "5")),
        sales("replay_1.csv", (1, "P9", "7")),
    ]
    one_by_one, at_once = (SalesStore(spark, new_run_folder(spark, "replay-test")).seed() for _ in range(2))
    for rows in days:
        run_batch(one_by_one, spark.createDataFrame(rows, BATCH))
    loads = []
    monkeypatch.setattr(SalesStore, "append_staging", lambda *a, load=SalesStore.append_staging: loads.append(load(*a)))
    found = replay_batches(at_once, spark.createDataFrame([r for rows in days for r in rows], BATCH))
    assert loads == [9]  # one load, however many landing days there are

    def content(df):
        return sorted(tuple(r) for r in df.collect())

    totals = ["report_date", "channel", "total_sales", "total_revenue"]
    assert content(found.select(*totals)) == content(one_by_one.reporting().select(*totals))
    assert {r.report_date: r.total_sales for r in found.collect()} == {dt.date(2025, 9, 1): 110, dt.date(2025, 9, 2): 186}
    assert content(at_once.staging().drop("created_at")) == content(one_by_one.staging().drop("created_at"))
    for report in ("daily_sales/day=2025-09-01", "daily_sales/day=2025-09-02", "top5_products_2025-09-01", "top5_products_2025-09-02"):
        lines = [[r.value for r in spark.read.text(f"{s.reports_dir}/{report}").collect()] for s in (one_by_one, at_once)]
        assert lines[0] == lines[1]
    rejects = spark.read.option("header", True).csv(f"{at_once.rejects_dir}/*")
    assert content(rejects.select("source_file")) == [("web_20250901_1.csv",), ("web_20250904_1.csv",)]
