"""Repeated staging loads: the aggregate-based detection against a brute-force pass in Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerline.operators import history
from tests.test_properties import _plan

SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("product_id", StringType()),
        StructField("channel", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price_per_unit", DecimalType(12, 2)),
        StructField("total_revenue", DecimalType(14, 2)),
        StructField("date", DateType()),
        StructField("source_file", StringType()),
        StructField("created_at", TimestampType()),
    ]
)


def _rows() -> list[tuple]:
    """Staged rows: one sale loaded many times, sales with a null file, ties on load time."""
    utc = dt.timezone.utc
    sale_time = dt.datetime(2025, 9, 12, 9, 20)
    day = sale_time.date()
    rows = []
    # One sale loaded 300 times, by runs one minute apart, ids out of load order.
    for i in range(300):
        rows.append(
            (1000 - i, sale_time, "P-1", "web", 2, Decimal("1.50"), Decimal("3.00"), day, "web_20250912_a.csv",
             dt.datetime(2025, 9, 13, tzinfo=utc) + dt.timedelta(minutes=i))
        )
    # A sale with no source file, loaded twice at the same time: the smaller id is kept.
    for i in (7, 5):
        rows.append(
            (i, sale_time, "P-2", "store", 1, Decimal("0.00"), Decimal("0.00"), day, None,
             dt.datetime(2025, 9, 14, tzinfo=utc))
        )
    # The same content but a different file is a different sale; a padded channel too.
    rows.append((20, sale_time, "P-2", "store", 1, Decimal("0.00"), Decimal("0.00"), day, "x.csv",
                 dt.datetime(2025, 9, 14, tzinfo=utc)))
    rows.append((21, sale_time, "P-2", " store", 1, Decimal("0.00"), Decimal("0.00"), day, None,
                 dt.datetime(2025, 9, 14, tzinfo=utc)))
    # A load with no created_at sorts first (nulls are smallest), so it is the one kept.
    rows.append((30, sale_time, "P-3", "app", 4, Decimal("2.00"), Decimal("8.00"), day, "a.csv", None))
    rows.append((31, sale_time, "P-3", "app", 4, Decimal("2.00"), Decimal("8.00"), day, "a.csv",
                 dt.datetime(2025, 9, 10, tzinfo=utc)))
    return rows


def _brute_force(rows: list[tuple]) -> dict[int, int]:
    """id -> id of the kept row of its content group."""
    groups: dict[tuple, list[tuple]] = {}
    for r in rows:
        groups.setdefault(r[1:9], []).append(r)
    kept = {}
    for members in groups.values():
        first = min(members, key=lambda r: (r[9] is not None, r[9] or dt.datetime.min, r[0]))
        for r in members:
            kept[r[0]] = first[0]
    return kept


def test_repair_keeps_no_sorted_rows(spark):
    plan = _plan(history.staging_repair(spark.createDataFrame(_rows(), SCHEMA)))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_repeats_and_repair_match_brute_force(spark):
    rows = _rows()
    staged = spark.createDataFrame(rows, SCHEMA).repartition(4)
    kept = _brute_force(rows)

    repeats = {(r["id"], r["first_id"]) for r in history.staging_rerun_repeats(staged).collect()}
    assert repeats == {(i, f) for i, f in kept.items() if i != f}
    assert len(repeats) == 299 + 1 + 1

    repaired = history.staging_repair(staged)
    assert repaired.columns == staged.columns
    got = sorted(tuple(r) for r in repaired.collect())
    # Collected timestamps come back naive, in the session's UTC.
    want = sorted(r[:9] + (r[9] and r[9].replace(tzinfo=None),) for r in rows if kept[r[0]] == r[0])
    assert got == want
