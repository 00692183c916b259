"""Hard negatives against a search through all pairs, on small vectors with ties and odd rows."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.negatives import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, wanted string, score int"


def slow_negatives(x, labels, anchors, ids, k=5):
    whole = np.floor(np.asarray(x) * 256).astype(int)
    found = set()
    for a in anchors:
        scores = whole @ whole[a]
        order = sorted((i for i in range(len(ids)) if ids[i] != ids[a]), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(ids[a], ids[p], r, ids[i], scores[p], scores[i]) for r, i in enumerate(near[:k], 1)}
    return found


def test_hard_negatives_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 0.2, (3, 20))
    x = centres[draw.integers(0, 3, 600)] + draw.normal(0, 0.12, (600, 20))
    x[50:90] = x[50]  # ties
    labels = draw.integers(0, 4, 600).tolist()
    rows = [(i, v.tolist(), labels[i], "x", 0) for i, v in enumerate(x)]
    odd = [(700, None, 1), (720, [None] * 20, 1), (740, [float("nan")] * 20, 1), (None, [0.1] * 20, 1), (760, [0.1] * 20, None)]
    vectors = spark.createDataFrame(rows + [(*r, None, None) for r in odd], VECTORS)
    found = hard_negatives(vectors, vectors.where("vec_id % 20 = 0"), block_rows=150)
    assert {tuple(r) for r in found.collect()} == slow_negatives(x, labels, range(0, 600, 20), list(range(600)))


def test_hard_negatives_of_odd_tables(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [0.9], 0), (3, [0.8, 0.3], 1), (3, [0.8, 0.3], 1), (4, [], 1)]
    vectors = spark.createDataFrame([(*r, None, None) for r in rows], VECTORS)
    anchors = vectors.where("vec_id = 1")
    # A short vector is filled up with zeros, and rows that share a key count one by one.
    expected = [(1, 2, 1, 3, 256 * 230, 256 * 204), (1, 2, 2, 3, 256 * 230, 256 * 204)]
    assert sorted(map(tuple, hard_negatives(vectors, anchors.union(anchors)).collect())) == expected
    assert hard_negatives(vectors, anchors.limit(0)).count() == 0
    assert hard_negatives(vectors.limit(0), anchors).count() == 0
