"""Merges into the reporting table are all or nothing."""

from __future__ import annotations

import datetime as dt

from ledgerline.session import new_run_folder
from ledgerline.sources import store as store_module
from ledgerline.sources.store import SalesStore, make_dirs


def test_unfinished_merge_changes_nothing(spark):
    store = SalesStore(spark, new_run_folder(spark, "merges")).seed()
    day = dt.date(2025, 5, 2)

    def totals(*rows):
        return spark.createDataFrame([(day, *r) for r in rows], "date date, channel string, total_sales int, total_revenue int")

    def table():
        return {r.channel: r.total_sales for r in store.reporting().collect()}

    store.upsert_reporting(totals(("till", 1, 2), ("kiosk", 3, 4)))
    store.upsert_reporting(totals(("till", 5, 6)))
    assert table() == {"till": 5, "kiosk": 3}
    # A merge that stopped: its rows are there, but Spark never marked it finished.
    stopped = f"{store.reporting_path}/merge=9"
    make_dirs(spark, stopped)
    totals(("till", 7, 8)).write.parquet(f"{stopped}/_temporary/0")
    assert table() == {"till": 5, "kiosk": 3}
    store.upsert_reporting(totals(("till", 7, 8)))
    store.upsert_reporting(totals(("till", 7, 8)))
    assert table() == {"till": 7, "kiosk": 3}


def test_reads_start_at_the_last_whole_table(spark, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_EVERY", 3)
    store = SalesStore(spark, new_run_folder(spark, "merges")).seed()
    day, want = dt.date(2025, 5, 2), {}
    for k in range(6):
        want |= {f"c{k % 4}": k, "all": k}
        rows = [(day, c, want[c], 1) for c in (f"c{k % 4}", "all")]
        store.upsert_reporting(spark.createDataFrame(rows, "date date, channel string, total_sales int, total_revenue int"))
        assert {r.channel: r.total_sales for r in store.reporting().collect()} == want
    assert len(store.reporting().inputFiles()) <= 3
