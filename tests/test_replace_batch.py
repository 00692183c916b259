"""Rerun-safe loads: replacing the staged rows of a batch's files, including days the batch leaves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.schemas import CLEAN_COLUMNS, PARSED_SCHEMA, STAGING_SCHEMA
from ledgerline.session import new_run_folder
from ledgerline.sources.store import SalesStore

RUN = dt.datetime(2025, 10, 1, 6, 0, tzinfo=dt.timezone.utc)


def _staged_row(ts: dt.datetime, product: str, qty: int, source: str) -> tuple:
    price = Decimal("2.00")
    return (ts, product, "web", qty, price, price * qty, ts.date(), source, RUN)


def _clean(spark, rows: list[tuple]):
    """Clean rows (source_file, timestamp, product_id, channel, quantity, price) with revenue and date."""
    df = spark.createDataFrame([r + (None, None) for r in rows], PARSED_SCHEMA)
    return df.withColumn("total_revenue", F.col("quantity") * F.col("price_per_unit")).withColumn(
        "date", F.to_date("timestamp")
    ).select(*CLEAN_COLUMNS)


def _content(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.drop("created_at").collect())


@pytest.mark.parametrize("own", [True, False], ids=["own-rows", "history"])
def test_replaced_file_leaves_no_rows_on_days_it_no_longer_has(spark, own):
    day1, day2, day3 = dt.datetime(2025, 9, 10, 9), dt.datetime(2025, 9, 11, 9), dt.datetime(2025, 9, 12, 9)
    history = spark.createDataFrame(
        [
            _staged_row(day1, "P-1", 1, "a.csv"),       # a.csv is the only file on day 1
            _staged_row(day2, "P-2", 2, "a.csv"),
            _staged_row(day2, "P-3", 3, "b.csv"),
            _staged_row(day3, "P-4", 4, None),          # a row with no file is never replaced
        ],
        STAGING_SCHEMA,
    )
    store = SalesStore(spark, new_run_folder(spark, "replace_batch")).seed(None if own else history)
    if own:
        history.write.mode("append").partitionBy("date").parquet(store.staging_path)
    # The corrected a.csv now dates its sales on days 2 and 3 only.
    clean = _clean(spark, [("a.csv", day2, "P-2", "web", 5.0, 2.0), ("a.csv", day3, "P-5", "web", 1.0, 2.0)])
    files = spark.createDataFrame([("a.csv",)], "source_file string")

    assert store.replace_batch(clean, files, RUN) == 2
    after = store.staging()
    assert after.where(F.col("date") == F.lit(day1.date())).count() == 0
    expected = sorted(
        [
            (day2, "P-3", "web", 3, *_staged_row(day2, "P-3", 3, "b.csv")[4:6], day2.date(), "b.csv"),
            (day3, "P-4", "web", 4, *_staged_row(day3, "P-4", 4, None)[4:6], day3.date(), None),
            (day2, "P-2", "web", 5, *_staged_row(day2, "P-2", 5, "a.csv")[4:6], day2.date(), "a.csv"),
            (day3, "P-5", "web", 1, *_staged_row(day3, "P-5", 1, "a.csv")[4:6], day3.date(), "a.csv"),
        ],
        key=lambda r: (r[0], r[1]),
    )
    assert sorted(_content(after), key=lambda r: (r[0], r[1])) == expected

    # Loading the same batch again gives the same rows.
    store.replace_batch(clean, files, RUN)
    assert sorted(_content(store.staging()), key=lambda r: (r[0], r[1])) == expected
