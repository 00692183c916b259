"""Price-change check on hand-built staged rows, against a brute-force pass in Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from ledgerline.operators import history

SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("price_per_unit", DecimalType(12, 2)),
        StructField("date", DateType()),
    ]
)


def _rows() -> list[tuple]:
    """A heavily sold product at one steady price, price moves, a mixed day, null prices, a gap."""
    d = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in range(6)]
    p = Decimal
    rows = [("P-hot", p("2.00"), day) for day in d for _ in range(200)]
    rows += [
        ("P-a", p("1.00"), d[0]),
        ("P-a", p("1.00"), d[0]),
        ("P-a", p("1.25"), d[2]),  # price rises after a day with no sale
        ("P-a", p("1.25"), d[3]),
        ("P-a", p("0.99"), d[3]),  # two prices on one day
        ("P-a", p("1.25"), d[4]),  # back to one price, range differs from the mixed day
        ("P-b", None, d[0]),
        ("P-b", p("3.00"), d[1]),  # previous day has no price at all
        ("P-b", p("3.00"), d[2]),
        ("P-b", None, d[2]),
        ("P-c", p("5.00"), d[5]),  # a single staged day
    ]
    return rows


def _brute_force(rows: list[tuple]) -> set[tuple]:
    days: dict[str, dict[dt.date, list]] = {}
    for product, price, day in rows:
        days.setdefault(product, {}).setdefault(day, []).append(price)
    out = set()
    for product, by_day in days.items():
        prev = None
        for day in sorted(by_day):
            prices = {x for x in by_day[day] if x is not None}
            lo, hi = (min(prices), max(prices)) if prices else (None, None)
            changed = False
            if prev is not None:
                _, plo, phi = prev
                if None not in (lo, plo) and lo != plo:
                    changed = True
                if None not in (hi, phi) and hi != phi:
                    changed = True
            if len(prices) > 1 or changed:
                out.add((product, day, lo, hi, len(prices), *(prev or (None, None, None))))
            prev = (day, lo, hi)
    return out


def test_price_changes_match_brute_force(spark):
    rows = _rows()
    staged = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {tuple(r) for r in history.product_price_changes(staged).collect()}
    want = _brute_force(rows)
    assert got == want
    assert not any(r[0] in ("P-hot", "P-c") for r in got)
    assert ("P-a", dt.date(2025, 9, 4), Decimal("0.99"), Decimal("1.25"), 2,
            dt.date(2025, 9, 3), Decimal("1.25"), Decimal("1.25")) in got
