"""Benchmark leaks against aligning every document with every item, with openings that many items share."""

from __future__ import annotations

import random

from ledgerline.llm.decontamination import _words, align, contaminated

OPENING = "which of the following best describes the".split()


def edited(draw, item, words):
    """A copy with words changed, lost and added."""
    out = []
    for w in item:
        chance = draw.random()
        out += [draw.choice(words)] if chance < 0.05 else [] if chance < 0.08 else [w, draw.choice(words)] if chance < 0.11 else [w]
    cut = draw.randrange(len(out) + 1)
    return out[:cut] + draw.choices(words, k=draw.choice([0, 0, len(item) // 3])) + out[cut:]


def test_leaks_match_aligning_everything(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(150)] + OPENING
    items = {i: OPENING + draw.choices(words, k=draw.randint(4, 30)) for i in range(60)}
    items |= {100 + i: draw.choices(words, k=n) for i, n in enumerate([2, 3, 4, 4, 5, 12])}
    docs = {i: draw.choices(words, k=draw.choice([0, 3, 60])) for i in range(120)}
    for i in range(120):
        copied = items[draw.choice(sorted(items))]
        docs[i] += (copied if len(copied) < 5 or i % 3 == 0 else edited(draw, copied, words)) + OPENING + draw.choices(words, k=9)
    found = contaminated(
        spark.createDataFrame([(i, " ".join(t)) for i, t in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"),
    ).collect()
    want = {}
    for d, text in docs.items():
        held = {tuple(text[i : i + 5]) for i in range(len(text) - 4)}
        for i, item in items.items():
            score = align(_words(" ".join(item)), _words(" ".join(text)))[0]
            short = len(item) < 5
            seeded = score == 1 if short else any(tuple(item[k : k + 5]) in held for k in range(len(item) - 4))
            if seeded and score >= 0.7:
                want[d, i] = score
    assert len(want) > 100
    assert {(r.doc_id, r.item_id): r.score for r in found} == want
