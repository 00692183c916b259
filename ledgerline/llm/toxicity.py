"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every feature has its own learning rate, and the L1 penalty keeps the weight of uninformative ones
at exactly zero, so the model is a short list of weights that is cheap to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import fit_in_one_task, labelled_sample, sigmoid, word_hashes

BUCKET_BITS = 21
STEM_BYTES = 5
PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


@dataclass
class ToxicityModel:
    buckets: np.ndarray  # features with a weight, ascending
    weights: np.ndarray
    bias: float


def _buckets(text: bytes) -> np.ndarray:
    """Feature buckets, repeats included: words, stems, neighbours and pairs with one word between."""
    words = text.lower().translate(PUNCTUATION).split()
    if not words:
        return np.empty(0, np.int64)
    h = word_hashes(words)
    stems = word_hashes([w[:STEM_BYTES] for w in set(words)])
    mixed = np.concatenate(
        [
            h * np.uint64(0x9E3779B97F4A7C15),
            stems * np.uint64(0xC2B2AE3D27D4EB4F),
            (h[:-1] * np.uint64(31) + h[1:]) * np.uint64(0x165667B19E3779F9),
            (h[:-2] * np.uint64(37) + h[2:]) * np.uint64(0x27D4EB2F165667C5),
        ]
    )
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _ftrl(epochs: int, alpha: float, beta: float, l1: float, l2: float, sure: float):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [
            (np.unique(_buckets(t)).astype(np.int32), float(y))
            for b in batches
            for t, y in zip(b["_text"], b["_label"], strict=True)
            if t
        ]
        z, n, w = (np.zeros(1 << BUCKET_BITS) for _ in range(3))
        bias, bias_n = -1.0, 1.0
        draw = np.random.default_rng(7)
        for _ in range(epochs):
            for k in draw.permutation(len(rows)):
                x, y = rows[k]
                g = sigmoid(w[x].sum() + bias) - y
                if abs(g) < sure:
                    continue
                old = n[x]
                new = old + g * g
                zx = z[x] + g - (np.sqrt(new) - np.sqrt(old)) / alpha * w[x]
                z[x], n[x] = zx, new
                w[x] = np.where(np.abs(zx) <= l1, 0.0, (np.sign(zx) * l1 - zx) / ((beta + np.sqrt(new)) / alpha + l2))
                bias_n += g * g
                bias -= alpha * g / np.sqrt(bias_n)
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"bucket": np.append(kept, -1), "weight": np.append(w[kept], bias)})

    return fit


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 8_000,
    epochs: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.1,
    sure: float = 0.01,
) -> ToxicityModel:
    """Learns from about max_rows labelled documents outside the held-out fold.

    Documents that are already predicted to within `sure` change no weight. Texts that are null or
    empty teach nothing. Without any labelled text, the model gives every
    document the same low score.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    model = fit_in_one_task(sample, _ftrl(epochs, alpha, beta, l1, l2, sure), "bucket long, weight double")
    found = {r.bucket: r.weight for r in model}
    bias = found.pop(-1, -1.0)
    buckets = np.array(sorted(found), np.int64)
    return ToxicityModel(buckets, np.array([found[b] for b in buckets.tolist()], np.float64), bias)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that the whole text is toxic; null and empty texts get that of no words at all."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << BUCKET_BITS, np.float32)
        dense[model.buckets] = model.weights

        def latent(text: bytes | None) -> float:
            found = _buckets(text or b"")
            return dense[np.unique(found[dense[found] != 0])].sum() + model.bias

        for batch in texts:
            yield pd.Series(sigmoid(np.array([latent(t) for t in batch], np.float64)))

    return score.asNondeterministic()(text.cast("binary"))
