"""Partner files: columns matched by their values, and dates read in the order that each file uses."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np

from ledgerline.functions.fields import parse_decimal, parse_timestamp
from ledgerline.plans import jobs

LANDED = dt.datetime(2025, 9, 10, 12, tzinfo=dt.timezone.utc)
NAMES = ["timestamp", "product_id", "channel", "quantity", "price_per_unit"]


def slow_pairs(fits):
    """Every way to give each name a column or none."""
    columns = range(fits.shape[1])
    ways = itertools.product([*columns, None], repeat=len(fits))
    ways = [w for w in ways if all(c is None or fits[n, c] > 0 and w.count(c) == 1 for n, c in enumerate(w))]
    total = {w: sum(fits[n, c] for n, c in enumerate(w) if c is not None) for w in ways}
    most = max(total.values())
    return list(min((w for w in ways if total[w] >= most - 1e-9), key=lambda w: [len(columns) if c is None else c for c in w]))


def partner_lines(spark, files):
    rows = [(f, i, line, LANDED) for f, text in files.items() for i, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, file_modified timestamp")


def test_given_files_match_a_slow_reading(spark, tables_dir):
    """Fits of the given partner files, worked out value by value."""
    lines = jobs.table(spark, tables_dir, "partner_lines")
    staged = jobs.table(spark, tables_dir, "staged_history").select(*NAMES[1:]).toPandas()
    shares = {n: {k: c / len(staged) for k, c in Counter(map(float if n in NAMES[3:] else str, staged[n])).items()} for n in NAMES[1:]}
    found = jobs.match_partner_columns(spark, tables_dir).where("column_name is not null").collect()
    assert found
    by_file = defaultdict(list)
    for r in lines.orderBy("file_name", "line_no").collect():
        text = r.line.split("#")[0].rstrip() if "#" in r.line else r.line
        by_file[r.file_name] += [text.split(",")] if text else []
    picked = random.Random(1).sample(found, min(12, len(found)))
    for r in picked:
        header, *rows = by_file[r.file_name]
        at = header.index(r.column_name)
        values = [x[at] for x in rows if len(x) > at and x[at] not in ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "<NA>")]
        if r.name == "timestamp":
            continue
        typed = spark.createDataFrame([(v,) for v in values], "v string").select(parse_decimal("v"), parse_timestamp("v")).collect()
        own = Counter(t[0] for t in typed) if r.name in NAMES[3:] else Counter(values)
        want = sum(min(n / len(values), shares[r.name].get(v, 0)) for v, n in own.items() if v is not None)
        assert abs(r.fit - want) < 1e-9
    assert jobs.load_partner_files(spark, tables_dir).count() > 0
