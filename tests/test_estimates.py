"""Estimating jobs checked against exact answers computed by brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators.cleaning import CleanRun, batch_from_sale_rows
from ledgerline.operators.forecast import forecast_channel_units
from ledgerline.plans import jobs


@pytest.fixture(scope="module")
def staged_pd(spark, tables_dir):
    return jobs.table(spark, tables_dir, "staged_history").select("date", "channel", "product_id", "quantity").toPandas()


def test_approx_top_products_bounds(spark, tables_dir, staged_pd):
    k = 20
    got = {r["product_id"]: r["total_sales"] for r in jobs.approx_top_products(spark, tables_dir, k).collect()}
    exact = staged_pd.groupby("product_id")["quantity"].sum().sort_values(ascending=False)
    total = float(exact.sum())
    assert 0 < len(got) <= k
    for product, estimate in got.items():
        assert abs(estimate - exact[product]) <= 0.001 * total, product
    kth = float(exact.iloc[k - 1]) if len(exact) >= k else 0.0
    for product, units in exact.items():
        if units > kth + 0.002 * total:
            assert product in got, product


def test_approx_daily_distinct_products_bounds(spark, tables_dir, staged_pd):
    got = {(r["date"], r["channel"]): r["products"] for r in jobs.approx_daily_distinct_products(spark, tables_dir).collect()}
    exact = staged_pd.groupby(["date", "channel"])["product_id"].nunique()
    assert set(got) == set(exact.index)
    for key, count in exact.items():
        if count < 100:
            assert got[key] == count, key
        else:
            assert abs(got[key] - count) <= 0.05 * count, key


def test_approx_quartiles_rank_bounds(spark, tables_dir):
    exact = jobs.quantity_fence_stats(spark, tables_dir).first()
    approx = jobs.approx_quantity_quartiles(spark, tables_dir).first()
    assert approx["n"] == exact["n"]
    run = CleanRun(batch_from_sale_rows(jobs.table(spark, tables_dir, "sale_rows")))
    valid = sorted(r["quantity"] for r in run.valid.select("quantity").collect())
    n = approx["n"]
    ranks = {q: [i for i, v in enumerate(valid) if v == approx[q]] for q in ("q1", "q3")}
    for q, p in (("q1", 0.25), ("q3", 0.75)):
        assert ranks[q], q
        assert min(abs(i - p * n) for i in ranks[q]) <= 0.01 * n + 1, q
    assert approx["upper"] == pytest.approx(approx["q3"] + 1.5 * (approx["q3"] - approx["q1"]))


def test_forecast_follows_a_linear_trend(spark):
    day0 = dt.date(2025, 9, 1)
    rows = []
    for i in range(10):
        day = day0 + dt.timedelta(days=i)
        rows.append((day, "web_app", 10 + 2 * i))
        rows.append((day, "physical_store", 50))
    rows.append((day0 + dt.timedelta(days=9), "mobile_app", 7))  # a channel seen on one day only
    staged = spark.createDataFrame(rows, "date date, channel string, quantity int")
    got = {r["channel"]: r for r in forecast_channel_units(staged).collect()}
    assert got["web_app"]["forecast_date"] == day0 + dt.timedelta(days=10)
    assert got["web_app"]["forecast_units"] == pytest.approx(30.0)
    assert got["physical_store"]["forecast_units"] == pytest.approx(50.0)
    assert got["mobile_app"]["forecast_units"] == pytest.approx(7.0)
    assert got["mobile_app"]["days_used"] == 1
