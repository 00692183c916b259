"""Exact quartiles against numpy's, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.operators.cleaning import exact_quartiles, quantity_counts

CASES = {
    "one": [3.0],
    "two": [1.0, 2.0],
    "ties": [2.0] * 50 + [1.0, 9.0],
    "fractions": [0.1, 0.25, 1.5, 2.75, 1e-9, 1e12, 3.0],
    "close": [100 + i / 1000 for i in range(777)],
    "wide": np.random.default_rng(1).lognormal(3, 4, 2001).tolist(),
}


def test_quartiles_per_key(spark):
    rows = spark.createDataFrame([(k, q) for k, v in CASES.items() for q in v], "channel string, quantity double")
    found = {r.channel: r for r in exact_quartiles(quantity_counts(rows, "channel"), "channel").collect()}
    for k, v in CASES.items():
        assert found[k].n == len(v)
        assert [found[k].q1, found[k].q3] == pytest.approx(np.quantile(v, [0.25, 0.75]).tolist())


def test_quartiles_of_all_rows(spark):
    rows = spark.createDataFrame([(float(q),) for q in (1, 2, 3, 4, 10)], "quantity double")
    assert tuple(exact_quartiles(quantity_counts(rows)).first()) == (5, 2.0, 4.0)
    assert tuple(exact_quartiles(quantity_counts(rows.limit(0))).first()) == (0, None, None)
