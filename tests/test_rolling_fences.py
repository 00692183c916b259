"""Rolling quantity fences against exact ranks over the same windows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.operators.fences import landing_summaries, rolling_fences, with_dropped, with_landing_day
from ledgerline.plans import jobs


def check(rows, by_day):
    assert {r.landing_day for r in rows} == set(by_day)
    for r in rows:
        window = sorted(q for day, own in by_day.items() if 0 <= (r.landing_day - day).days < 30 for q in own)
        n = len(window)
        assert r.n == n

        def at(rank, whole):
            return window[min(max(whole(rank), 1), n) - 1]

        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            assert at((p - 0.01) * n - 1, math.floor) <= q <= at((p + 0.01) * n + 1, math.ceil)
        assert r.iqr == r.q3 - r.q1 and r.upper == r.q3 + 1.5 * r.iqr
        assert r.dropped == (sum(q > r.upper for q in by_day[r.landing_day]) if n >= 3 else 0)


def test_fences_stay_within_the_stated_ranks(spark):
    draw, by_day, rows, files = random.Random(3), defaultdict(list), [], []
    for k, day in enumerate([0, 1, 2, 2, 9, 29, 30, 31, 75]):
        landed = dt.datetime(2025, 5, 1, 23, 59, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        files.append((f"f{k}", landed))
        for _ in range(1 if day < 2 else 6000):
            units = float(int(draw.expovariate(0.02)) + 1)
            by_day[landed.date()].append(units)
            rows.append((f"f{k}", units))
    valid = with_landing_day(
        spark.createDataFrame(rows, "source_file string, quantity double"),
        spark.createDataFrame(files, "file_name string, file_modified timestamp"),
    )
    check(with_dropped(rolling_fences(landing_summaries(valid)), valid).collect(), by_day)


def test_fences_of_the_landed_batch(spark, tables_dir):
    valid = jobs._run(spark, tables_dir).valid
    landed = jobs.table(spark, tables_dir, "sale_rows")
    by_day = defaultdict(list)
    for r in with_landing_day(valid, landed).select("landing_day", F.col("quantity").alias("q")).collect():
        by_day[r.landing_day].append(r.q)
    check(jobs.rolling_quantity_fences(spark, tables_dir).collect(), by_day)
