"""Language identification by nearest centroid over TF-IDF vectors of character trigrams.

Each language is described by several centroids, found by clustering its own texts, so that genres
or dialects of one language don't blur into one mean. A text takes the language of the centroid
with the highest cosine; one that is too far from all of them is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import HASH_STEPS

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
PIECE = 1 << 20
SPACE = np.uint32(32)
# ASCII characters as trigrams see them: letters as they are, all others as a space.
ASCII = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]  # one per centroid
    centroids: np.ndarray  # unit vectors
    idf: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    """Counts of the text's hashed character trigrams over letters, whatever their case."""
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text), PIECE):  # bounds the memory that a very long text takes
        c = np.frombuffer(text[start : start + PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        c = np.concatenate([[SPACE], np.where(c < 128, ASCII[c & np.uint32(127)], c), [SPACE]])
        c = c[np.append(True, (c[1:] != SPACE) | (c[:-1] != SPACE))]
        h = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1]) * np.uint32(0x85EBCA6B) + c[2:]
        counts += np.bincount((h * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = counts * idf
    return v / (np.sqrt((v * v).sum(-1, keepdims=True)) + 1e-12)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task, how many texts hold each trigram bucket; the last row counts the texts."""
    found = np.zeros(BUCKETS + 1)
    for b in batches:
        for t in b["text"]:
            found[:-1] += _trigrams(t) > 0
            found[-1] += 1
    yield pd.DataFrame({"bucket": np.arange(BUCKETS + 1), "n": found})


def _clusters(idf: np.ndarray, k: int, steps: int):
    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        """Spherical k-means over one language's sample."""
        x = _unit(np.array([_trigrams(t) for t in rows["text"]]), idf)
        centres = x[np.random.default_rng(7).choice(len(x), min(k, len(x)), replace=False)]
        for _ in range(steps):
            nearest = (x @ centres.T).argmax(1)
            sums = np.array([x[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
            centres = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-12)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres)})

    return cluster


def fit_language(
    docs: DataFrame, lang: str = "lang", max_rows_per_lang: int = 1_500, clusters: int = 4, steps: int = 10
) -> LanguageModel:
    """Learns from the `text` and language column of all given rows that have both.

    Trigram document frequencies cover every row; the clusters come from about max_rows_per_lang
    texts of each language, chosen by a hash of the text, where copies count once. Languages are learned as they are spelt.
    """
    known = docs.select("text", F.col(lang).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")
    )
    frequencies = (
        known.select("text").mapInPandas(_document_frequencies, "bucket long, n double").groupBy("bucket").sum("n")
    )
    n = np.zeros(BUCKETS + 1)
    for r in frequencies.collect():  # a fixed number of buckets
        n[r[0]] = r[1]
    idf = np.log((1 + n[-1]) / (1 + n[:-1])) + 0.1
    share = F.least(F.lit(1.0), max_rows_per_lang / F.col("count")) * HASH_STEPS
    texts = known.select("lang", F.xxhash64("text")).distinct()  # copies don't thin the sample
    per_lang = texts.groupBy("lang").count().select("lang", share.alias("_steps"))
    # One row per language, as the model itself has; so texts outside the sample are never shuffled.
    sample = known.join(F.broadcast(per_lang), "lang").where(F.pmod(F.xxhash64("text"), F.lit(HASH_STEPS)) < F.col("_steps"))
    found = (
        sample.select("lang", "text")
        .distinct()  # all copies of a text fall into the sample together
        .groupBy("lang")
        .applyInPandas(_clusters(idf, clusters, steps), "lang string, centroid array<double>")
        .collect()
    )
    found.sort(key=lambda r: (r.lang, list(r.centroid)))
    return LanguageModel([r.lang for r in found], np.array([r.centroid for r in found]).reshape(-1, BUCKETS), idf)


def predict_language(model: LanguageModel, text: Column, min_cosine: float = 0.1) -> Column:
    """Struct of `lang`, `score` (cosine to the nearest centroid) and `rejected` for the whole text.

    Texts that are null or hold no letter are `und` with score 0, as is every text if the model
    knows no language. `rejected` marks texts with a lower cosine than min_cosine; `lang` still
    names their nearest language.
    """
    centroids = model.centroids.T

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for t in texts:
            if t is None or not model.languages or not any(map(str.isalpha, t)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            cosines = _unit(_trigrams(t), model.idf) @ centroids
            best = int(cosines.argmax())
            langs.append(model.languages[best])
            scores.append(float(min(1.0, max(0.0, cosines[best]))))
        return pd.DataFrame({"lang": langs, "score": scores})

    found = nearest.asNondeterministic()(text)
    return found.withField("rejected", found["score"] < min_cosine)
