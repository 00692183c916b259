"""Daily reports of days without sales and of an empty staging table."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans.etl import generate_reports
from ledgerline.session import new_run_folder
from ledgerline.sources.store import SalesStore, path_exists

STAGED = "date date, channel string, product_id string, quantity int, total_revenue decimal(14,2)"
DAY = dt.date(2025, 9, 1)


def lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_a_day_without_sales_replaces_its_old_report(spark):
    store = SalesStore(spark, new_run_folder(spark, "reports-test"))
    other = (DAY + dt.timedelta(days=1), "web", "P1", 2, 3)
    staged = spark.createDataFrame([(DAY, "web", "P1", 2, 3), (DAY, "app ", "P2", 1, 1), other], "date date, channel string, product_id string, quantity int, total_revenue int")
    first = generate_reports(store, DAY, staged=staged)
    assert lines(spark, first.daily_path) == ["date,channel,total_sales,total_revenue", "2025-09-01,app ,1,1.00", "2025-09-01,web,2,3.00"]
    assert len(lines(spark, first.top_path)) == 3
    again = generate_reports(store, DAY, staged=staged.where("date > '2025-09-01'"))
    assert again.daily_path == first.daily_path and again.daily.isEmpty()
    assert lines(spark, again.daily_path) == ["date,channel,total_sales,total_revenue"]
    assert lines(spark, again.top_path) == ["product_id,total_sales,total_revenue"]


def test_empty_staging_writes_nothing(spark):
    store = SalesStore(spark, new_run_folder(spark, "reports-test"))
    for day in (None, DAY):
        assert generate_reports(store, day, staged=spark.createDataFrame([], STAGED)) is None
    assert not path_exists(spark, store.root)
