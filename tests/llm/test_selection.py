"""Mixing, near duplicates, decontamination and top-k search against brute force on small rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import xxhash

from ledgerline.llm.decontamination import align, contaminated
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.simhash import near_duplicates, similar_fingerprints, smallest_reachable
from ledgerline.llm.topk import top_k

DOCS = "doc_id long, text string, lang string, source string, size int"


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 30), None, draw.choice(["a", "b", "c", None]), 9) for i in range(900)]
    rows += [(5000, None, None, "b", 1), (5001, "", None, "tiny", 1), (5002, "x" * 50_000, None, "tiny", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    # Brute force: reshare what capped sources can't take until none is above its cap.
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, expected = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        for s in over or free:
            expected[s] = 2 * sizes[s] if over else level * weight[s]
        left -= sum(2 * sizes[s] for s in over)
        free = free - over if over else set()
    for s in names:
        assert abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(taken[s] - target[s]) <= 30
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, found))
    assert mix_sources(docs.limit(0)).count() == 0


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ") if w]
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    words = [f"Wört{i}" for i in range(60)]
    texts = [None, "", "   ", "one", "one two three"]
    for _ in range(12):
        base = draw.choices(words, k=150)
        for _ in range(6):
            copy = list(base)
            copy[draw.randrange(150)] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
        texts.append(" ".join(base))
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    lowest[i] = min(lowest[i], lowest[j])
    assert [found[i].component_id for i in range(len(texts))] == lowest


def test_similar_fingerprints_find_every_pair_once(spark):
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = draw.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in draw.sample(range(64), k)) for k in range(7)}
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    pairs = sorted(map(tuple, similar_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()))
    mask = (1 << 64) - 1
    assert pairs == sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4)


def test_long_chain_is_one_component(spark):
    nodes = spark.createDataFrame([(i, 100 + i) for i in range(200)], "fp long, low long")
    links = spark.createDataFrame([(i, i + 1) for i in range(198)], "a long, b long")
    assert {r.fp: r.component_id for r in smallest_reachable(nodes, links).collect()} == {
        i: 299 if i == 199 else 100 for i in range(200)
    }


def test_leaks_found_exact_and_edited(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    item = draw.choices(words, k=40)
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    noise = lambda n: draw.choices(words, k=n)
    texts = {
        1: noise(50) + item + noise(9),
        2: noise(5) + edited + noise(3000),
        3: noise(200),
        4: item[:12] + noise(80),
        5: noise(3) + item[:20] + ["added"] + item[20:],
    }
    rows = [(i, ", ".join(t).upper(), 0) for i, t in texts.items()] + [(6, None, 0), (7, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([(8, " ".join(item)), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(docs, tests).collect()}
    assert set(found) == {(1, 8), (2, 8), (5, 8)}
    assert found[1, 8] == 1.0
    assert contaminated(docs, tests.limit(0)).count() == 0
    assert contaminated(docs.limit(0), tests).count() == 0


def test_every_intact_run_of_words_finds_its_copy(spark):
    item = [f"w{i}" for i in range(41)]
    edited = ["other" if i % 6 == 5 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(edited))], "doc_id long, text string")
    tests = spark.createDataFrame([(8, " ".join(item))], "item_id long, text string")
    found = contaminated(docs, tests).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 8)]
    assert found[0].score == (35 * 2 - 6) / 82


def test_copy_after_a_loose_end_of_the_item(spark):
    item = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(item[-10:] + item))], "doc_id long, text string")
    tests = spark.createDataFrame([(8, " ".join(item))], "item_id long, text string")
    assert [(r.score, r.end_word) for r in contaminated(docs, tests).collect()] == [(1.0, 50)]


def test_alignment_matches_textbook_table():
    draw = np.random.default_rng(5)
    for _ in range(30):
        a, b = draw.integers(0, 4, 9), draw.integers(0, 4, 14)
        table = np.zeros((10, 15))
        for i in range(1, 10):
            for j in range(1, 15):
                diagonal = table[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1)
                table[i, j] = max(0, diagonal, table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert align(a, b)[0] == table.max() / 18


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(0, 0.2, (700, 12))
    x[100:160] = x[100]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (950, [None] * 12, 1), (1000, [float("nan")] * 12, 1), (1050, [float("inf")] * 12, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = defaultdict(list)
    for r in top_k(vectors, vectors.where("vec_id % 50 = 0"), block_rows=200).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(x * 256).astype(int)
    for q in range(0, 700, 50):
        scores = sorted(((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q))[:5]
        assert found.pop(q) == [(i, -s) for s, i in scores]
    assert not found
    few = vectors.where("vec_id < 3")
    assert top_k(few, few).count() == 6
