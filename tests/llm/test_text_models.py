"""Language, quality and toxicity models by held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from ledgerline.llm.language import fit_language, predict_language
from ledgerline.llm.quality import fit_quality, quality_score
from ledgerline.llm.shared import held_out
from ledgerline.llm.toxicity import fit_toxicity, toxicity_score

# Invented syllables; no real language or insult is needed.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "eit"]}


def sentence(draw, lang="aa", n=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


def is_held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def test_language(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, lang := draw.choice(["aa", "bb"])), lang) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = fit_language(docs.where(~held_out("doc_id")))
    found = {r.doc_id: r.p for r in docs.select("doc_id", predict_language(model, F.col("text")).alias("p")).collect()}
    assert all(found[i].lang == lang for i, _, lang in rows if is_held_out(i))
    assert all(0 <= p.score <= 1 for p in found.values())
    assert [found[i].lang for i in (900, 901, 902)] == ["und"] * 3
    empty = fit_language(docs.limit(0))
    assert {r.p.lang for r in docs.select(predict_language(empty, F.col("text")).alias("p")).collect()} == {"und"}


def test_language_made_up_of_copies(spark):
    draw = random.Random(8)
    texts = [sentence(draw) for _ in range(40)]
    docs = spark.createDataFrame([(t, "aa") for t in texts * 200], "text string, lang string")
    assert set(fit_language(docs, max_rows_per_lang=20).languages) == {"aa"}
    assert len(fit_language(docs, max_rows_per_lang=20).languages) == 4


def labelled(spark, mark):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        label = int(draw.random() < 0.4)
        rows.append((i, mark(sentence(draw), draw) if label else sentence(draw), label))
    odd = [(900, None, 0), (901, "", 1), (902, sentence(draw, n=30_000), 0)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, label int")
    return rows, table.select("doc_id", "text", F.lit(1).alias("label")), table.select("doc_id", "label").union(table.select("doc_id", "label"))


def scores(docs, column):
    return {r.doc_id: r.s for r in docs.select("doc_id", column.alias("s")).collect()}


def test_toxicity(spark):
    def insult(text, draw):
        words = text.split()
        words[draw.randrange(len(words))] = draw.choice(["zorg", "blarf"])
        return " ".join(words)

    rows, docs, labels = labelled(spark, insult)
    model = fit_toxicity(docs, labels, "label")
    found = scores(docs, toxicity_score(model, F.col("text")))
    assert all((found[i] >= 0.5) == bool(label) for i, _, label in rows if is_held_out(i))
    assert found[900] == found[901] < 0.5 and found[902] < 0.5
    assert len(model.buckets) < 500
    none = fit_toxicity(docs, labels.limit(0), "label")
    assert max(scores(docs, toxicity_score(none, F.col("text"))).values()) < 0.5


def test_quality(spark):
    rows, docs, labels = labelled(spark, lambda text, draw: text.replace(" ", "&&& "))
    model = fit_quality(docs, labels.withColumn("label", 1 - F.col("label")), "label")
    found = scores(docs, quality_score(model, F.col("text")))
    right = [(found[i] >= 0.3) == (not label) for i, _, label in rows if is_held_out(i)]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= s <= 1 for s in found.values())
    assert fit_quality(docs, labels.where("label = 1"), "label") is None
    assert set(scores(docs, quality_score(None, F.col("text"))).values()) == {0.3}
