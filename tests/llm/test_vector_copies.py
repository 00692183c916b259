"""Near copies among vectors against all pairs, with odd rows, equal vectors and a crowded bucket."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.vector_copies import bucket_plan, encode, estimates, near_copies

VECTORS = "vec_id long, embedding array<double>, node string, links int"


def slow_components(close):
    low = np.arange(len(close))
    while True:
        new = np.where(close, low[None, :], len(close)).min(1)
        if (new == low).all():
            return low
        low = new


def test_near_copies_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(900, 32))
    x[:300] = x[0] + draw.normal(0, 0.12, (300, 32))  # a large group of near copies
    x[300:420] = np.repeat(x[300:340], 3, axis=0) + draw.normal(0, 0.25, (120, 32))
    x[500:520] = x[500]  # equal vectors
    x[520] = 3 * x[500]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    rows = [(i, v.tolist(), "n", 1) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 32), (902, [None] * 32), (903, [float("inf")] * 32), (904, [1.0] * 3), (905, []), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows + [(*r, None, None) for r in odd], VECTORS)
    found = {r.vec_id: r for r in near_copies(vectors, bucket_rows=64).collect()}
    assert len(found) == 907
    links, low = close.sum(1) - 1, slow_components(close)
    assert sum(found[i].n_links for i in range(900)) >= 0.98 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(900))
    assert sum(found[i].component_id == low[i] for i in range(900)) >= 890
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values() if r.vec_id is not None)
    assert all(found[i].kept and not found[i].n_links for i in [*range(900, 906), None])
    assert found[510].n_links >= 20
    # In one bucket every pair meets, so nothing may be missing.
    whole = {r.vec_id: r for r in near_copies(vectors, bucket_rows=5000).collect()}
    assert [whole[i].n_links for i in range(900)] == links.tolist()
    assert [whole[i].component_id for i in range(900)] == low.tolist()
    assert near_copies(vectors.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    draw = np.random.default_rng(9)
    a = draw.normal(size=(400, 64))
    b = 0.8 * a + 0.6 * draw.normal(size=(400, 64))
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    likely, error = estimates(*encode(a), b)
    off = likely - a @ b.T
    assert abs(off.mean()) < 0.002
    assert (np.abs(off) <= error[:, None]).mean() > 0.999


def test_tables_follow_the_recall_asked_for():
    assert bucket_plan(100, 0.9, 0.99, 2048) == (0, 1)
    signs, tables = bucket_plan(10**9, 0.9, 0.99, 2048)
    agree = (1 - np.arccos(0.9) / np.pi) ** signs
    assert 1 - (1 - agree) ** tables >= 0.99
