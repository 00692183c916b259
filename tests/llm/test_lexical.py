"""Ranked lexical search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerline.llm.lexical import Signatures, _hash, ranked_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank string, item int"


def terms(text):
    return TERMS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def slow_ranks(docs, queries, k):
    held = {i: Counter(terms(t)) for i, t in docs}
    n, words = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    found = []
    for q, text in queries:
        scores = []
        for i, c in held.items():
            m = 100 - 25 + (25 * c.total() * n) // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in terms(text)
            )
            scores += [(-score, i)] * (score > 0)
        found += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_ranks_match_scoring_every_document(spark):
    draw = random.Random(5)
    words = ["the", "The", "Ünï", "naïve", "x1", "42", *[f"w{i}" for i in range(300)]]
    chance = [60, 30, *[300 / (i + 3) for i in range(len(words) - 2)]]
    docs = [(i, draw.choice(" .-\n").join(draw.choices(words, chance, k=draw.choice([1, 5, 40, 200])))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(3000, None), (3001, ""), (3002, "... !?"), (3003, "w5 " * 60_000), (3004, "İKK  w5")]
    queries = [(i, " ".join(draw.choices(words, chance, k=draw.choice([1, 3, 30])))) for i in range(60)]
    queries += [(90, None), (91, ""), (92, "nowhere"), (93, "w5 w5 w5"), (94, docs[7][1])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS)
    asked = spark.createDataFrame([*queries, queries[3]], "item_id long, text string")
    found = ranked_documents(table, asked, block_queries=40).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in found] == slow_ranks(docs, queries, 20)
    assert ranked_documents(table.limit(0), asked).count() == 0
    assert ranked_documents(table, asked.limit(0)).count() == 0


def test_signatures_never_miss_a_term():
    draw = random.Random(6)
    counts = [Counter({f"t{draw.randint(0, 500)}".encode(): draw.choice([1, 2, 3, 9]) for _ in range(draw.choice([0, 3, 90]))}) for _ in range(77)]
    names = [f"t{i}".encode() for i in range(600)]
    for power in range(4):
        marked = Signatures(counts).marked(_hash(names), power)
        held = [[c[t] >= 2**power for c in counts] for t in names]
        assert (marked >= held).all()
        assert marked.mean() < 0.02 + sum(map(sum, held)) / marked.size
