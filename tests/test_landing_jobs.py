"""Jobs over landed files, on hand-worked rows. All files and sales are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import jobs
from ledgerline.session import new_run_folder

LANDED = dt.datetime(2025, 9, 13)
FILES = {
    "web.csv": [
        "# exported at night",
        "timestamp,product_id,channel,quantity,price_per_unit,note",
        "9/12/2025 9:20,P1,web_app,2,10.00,a",
        "9/12/2025 9:20,P1,web_app,2,10.00,a",
        "2025-09-12 10:00:00,P2,web_app,3,1.50,  # checked",
        ",P3,web_app,1,3.00,",
        "2025-09-12 11:00:00,P4,web_app,500,1.00,",
    ],
    "shop.csv": [
        "channel,quantity,price_per_unit,timestamp,product_id,store_id",
        "shop,2,1.00,2025-09-11 08:00:00,P1,S1",
        "shop,2,1.00,2025-09-11 08:00:00,P2,S1",
        "shop,3,1.00,2025-09-11 08:00:00,P3,S1",
        "shop,3,1.00,2025-09-11 08:00:00,P4,S1",
    ],
    "noprice.csv": ["timestamp,product_id,channel,quantity", "2025-09-12 10:00:00,P2,web_app,3"],
    "wide.csv": ["timestamp,product_id,channel,quantity,price_per_unit", "1,2,3,4,5,6"],
    "comments.csv": ["# nothing", "# at all"],
}
RAW_FILES = {
    "till.csv": (
        b"\xef\xbb\xbftimestamp,product_id,channel,quantity,price_per_unit,note,order_no\r\n"
        b'2025-09-12 10:00:00,P1,shop,1,2.00,"two\r\nlines",7\r\n'
        b'2025-09-12 10:00:00,P1,shop,1,2.00,"two\r\nlines",7\r\n'
        b'2025-09-12 10:00:00,P1,shop,1,2.00,"two\r\nlines",8\r\n'
    ),
    "other_encoding.csv": b"timestamp,product_id,channel,quantity,price_per_unit\n2025-09-12 10:00:00,caf\xe9,shop,1,2.00\n",
    "open_quote.csv": b'timestamp,product_id,channel,quantity,price_per_unit\n2025-09-12 10:00:00,"P1,shop,1,2.00\n',
}


@pytest.fixture(scope="module")
def folder(spark):
    root = new_run_folder(spark, "landing_jobs")
    lines = [(name, i + 1, line, LANDED) for name, own in FILES.items() for i, line in enumerate(own)]
    raw = [(name, LANDED, bytearray(content)) for name, content in RAW_FILES.items()]
    sales = [("a.csv", i, LANDED, "2025-09-12 10:00:00", f"P{i}", "shop", str(i % 10 + 1), "1", None, None) for i in range(1000)]
    sales += [("a.csv", 1000 + q, LANDED, "2025-09-12 10:00:00", "PX", "shop", str(q), "1", None, None) for q in (15, 900)]
    fields = "timestamp string, product_id string, channel string, quantity string, price_per_unit string, store_id string, note string"
    tables = {
        "landing_lines": (lines, "file_name string, line_no long, line string, file_modified timestamp"),
        "landing_files": (raw, "file_name string, file_modified timestamp, content binary"),
        "sale_rows": (sales, f"file_name string, line_no long, file_modified timestamp, {fields}"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    spark.sql(
        """SELECT 1L AS id, TIMESTAMP_NTZ'2025-09-12 07:00:00' AS timestamp, 'P9' AS product_id, 'kiosk' AS channel, 7 AS quantity,
        CAST(2 AS DECIMAL(12,2)) AS price_per_unit, CAST(14 AS DECIMAL(14,2)) AS total_revenue, DATE'2025-09-12' AS date,
        'old.csv' AS source_file, TIMESTAMP'2025-09-12 20:00:00' AS created_at"""
    ).write.parquet(f"{root}/staged_history.parquet")
    spark.sql(
        """SELECT 1L AS id, DATE'2025-09-12' AS report_date, 'kiosk' AS channel, 1L AS total_sales,
        CAST(1 AS DECIMAL(18,2)) AS total_revenue, TIMESTAMP'2025-09-12 21:00:00' AS updated_at"""
    ).write.parquet(f"{root}/reporting_daily.parquet")
    return root


def test_ingested_rows(spark, folder):
    rows = jobs.ingest_landing_files(spark, folder).collect()
    assert sorted((r["_source_file"], r.product_id, r.price_per_unit) for r in rows if r["_source_file"] != "shop.csv") == [
        ("noprice.csv", "P2", None),
        ("web.csv", "P1", "10.00"),
        ("web.csv", "P1", "10.00"),
        ("web.csv", "P2", "1.50"),
        ("web.csv", "P3", "3.00"),
        ("web.csv", "P4", "1.00"),
    ]
    assert [(r.channel, r.quantity, r.store_id, r.note) for r in rows if r["_source_file"] == "shop.csv"].count(("shop", "2", "S1", None)) == 2


def test_file_counts_and_missing_columns(spark, folder):
    assert {tuple(r) for r in jobs.file_row_counts(spark, folder).select("file_name", "loaded", "rows", "reason").collect()} == {
        ("web.csv", True, 5, None),
        ("shop.csv", True, 4, None),
        ("noprice.csv", True, 1, None),
        ("wide.csv", False, 0, "bad_row"),
        ("comments.csv", False, 0, "empty"),
    }
    assert [tuple(r) for r in jobs.files_missing_columns(spark, folder).collect()] == [("noprice.csv", ["price_per_unit"], 1)]


def test_clean_landing_files(spark, folder):
    """Quantities 2, 2, 2, 3, 3, 3 and 500 have quartiles 2 and 3, so the fence is 4.5."""
    found = jobs.clean_landing_files(spark, folder).collect()
    assert sorted((r.source_file, r.product_id, r.quantity, r.total_revenue, r.date.day) for r in found) == [
        ("shop.csv", "P1", 2, 2, 11),
        ("shop.csv", "P2", 2, 2, 11),
        ("shop.csv", "P3", 3, 3, 11),
        ("shop.csv", "P4", 3, 3, 11),
        ("web.csv", "P1", 2, 20, 12),
        ("web.csv", "P2", 3, 4.5, 12),
    ]


def test_full_run_from_landing_files(spark, folder):
    found = {r.channel: (r.date.day, r.total_sales, float(r.total_revenue)) for r in jobs.etl_from_landing_files(spark, folder).collect()}
    assert found == {"web_app": (12, 5, 24.5), "kiosk": (12, 7, 14.0)}


def test_clean_raw_files(spark, folder):
    """The second line repeats the first; the third differs in its order number only."""
    found = jobs.clean_raw_files(spark, folder).collect()
    assert [(r.source_file, r.product_id, r.note) for r in found] == [("till.csv", "P1", "two\nlines")] * 2


def test_approximate_fence(spark, folder):
    """Quantities 1 to 10 are even shares, so every quartile within 1 % of rank is 3 or 8 and the fence 15.5."""
    found = jobs.approx_clean_sales(spark, folder)
    assert found.count() == 1001
    assert found.agg({"quantity": "max"}).first()[0] == 15
