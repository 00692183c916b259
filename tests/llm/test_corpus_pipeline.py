"""Stages of the corpus pipeline on rows without a doc_id and on repeated rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_with_null_and_repeated_ids(spark, tmp_path):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    a, b, c, d, item = (" ".join(draw.choices(words, k=60)) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (None, c), (2, c), (3, d), (None, item), (3, f"{item} more")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted((r.text, r.doc_id) for r in single.collect() if item not in r.text) == sorted([(a, 1), (b, None), (c, 2), (d, 3)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([a, b, c, d])
    mixed = corpus_pipeline.mix(spark, clean, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "source", "passes"]
    assert sorted(r.text for r in mixed.collect()) == sorted([a, b, c, d])


def test_whole_run_with_columns_of_the_same_names(spark, tmp_path):
    draw = random.Random(10)
    words = [f"w{i}" for i in range(400)]
    rows, labels = [], []
    for i in range(500):
        text = draw.choices(words, k=50)
        toxic, poor = i % 5 == 1, i % 5 == 2
        text = [*text[:25], "zorg", *text[25:]] if toxic else [w + "&&&" for w in text] if poor else text  # made-up insult
        rows.append((i if i else None, " ".join(text), draw.choice(["a", "b"]), -1, f"r{i}"))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, passes int, _row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, rows[5][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    calm = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert {r._row for r in calm.collect()} == {f"r{i}" for i in range(500) if i % 5 != 1}
    good = {r._row for r in corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).collect()}
    assert not good & {f"r{i}" for i in range(500) if i % 5 == 2}
    assert len(good) > 380
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*docs.columns, "passes_"]
    found = mix.collect()
    assert {r._row for r in found} <= good - {"r5"} and len(found) > 200
    assert all(r.passes == -1 and r.passes_ in (1, 2) for r in found)
