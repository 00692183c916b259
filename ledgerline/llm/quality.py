"""Quality scores by Bradley-Terry pairwise ranking.

A document's latent score is a weighted sum of surface features. The weights make good documents
win against bad ones: logistic loss on the feature differences of (good, bad) pairs. The bar that a
document must clear is a quantile of the scores.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import fit_in_one_task, labelled_sample, sigmoid

SYMBOLS = b"#$%&*+/<=>@\\^_|~"
ONLY_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
NOT_UPPER = bytes(set(range(256)) - set(range(65, 91)))
NOT_LOWER = bytes(set(range(256)) - set(range(97, 123)))
NOT_DIGIT = bytes(set(range(256)) - set(range(48, 58)))
SYMBOL_RUN = re.compile(rb"[#$%&*+/<=>@\\^_|~!?]{2,}")
# Scores are spread so that the bar lies here on the scale from 0 to 1.
BAR = 0.3

log = logging.getLogger("ledgerline")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bar: float  # latent score at the chosen quantile
    spread: float


def _features(text: bytes) -> np.ndarray:
    """Surface features of the whole text: how much of it is repeats, symbols, capitals or digits."""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return np.zeros(18)
    lines = [x for x in text.split(b"\n") if x.strip()]
    symbols = len(text.translate(None, ONLY_SYMBOLS))
    runs = len(SYMBOL_RUN.findall(text))
    upper = len(text.translate(None, NOT_UPPER))
    lower = len(text.translate(None, NOT_LOWER))
    digits = len(text.translate(None, NOT_DIGIT))
    again = sum(map(bytes.__eq__, words, words[1:]))
    lone = words.count(b"|")
    distinct = len(set(words))
    repeated_lines = len(lines) - len(set(lines))
    shouted = text.count(b"!!")
    return np.array(
        [
            np.log(n),
            size / n,
            symbols / size,
            runs / n,
            upper / (upper + lower + 1),
            digits / size,
            again / n,
            lone / n,
            distinct / n,
            np.log(distinct) / np.log(n + 1),
            repeated_lines / len(lines),
            np.log1p(again),
            np.log1p(runs),
            np.log1p(lone),
            np.log1p(shouted),
            np.log1p(symbols),
            np.log1p(repeated_lines),
            1.0 * (n < 5),
        ]
    )


def _bradley_terry(pairs: int, steps: int, l2: float):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(_features(t or b""), y) for b in batches for t, y in zip(b["_text"], b["_label"], strict=True)]
        y = np.array([r[1] for r in rows])
        if not (y == 1).any() or not (y == 0).any():
            return
        x = np.array([r[0] for r in rows])
        mean, scale = x.mean(0), x.std(0) + 1e-6
        x = (x - mean) / scale
        draw = np.random.default_rng(7)
        better, worse = (draw.choice(np.flatnonzero(y == k), pairs) for k in (1, 0))
        d = x[better] - x[worse]
        w = np.zeros(d.shape[1])
        for _ in range(steps):  # Newton's method; the loss is convex
            p = sigmoid(-d @ w)
            gradient = d.T @ p / pairs - l2 * w
            curvature = (d * (p * (1 - p))[:, None]).T @ d / pairs + l2 * np.eye(len(w))
            w += np.linalg.solve(curvature, gradient)
        s = x @ w
        bar = float(np.quantile(s, (y == 0).mean()))
        yield pd.DataFrame({"mean": [mean], "scale": [scale], "weights": [w], "bar": [bar], "spread": [s.std() + 1e-6]})

    return fit


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 12_000,
    pairs: int = 60_000,
    steps: int = 12,
    l2: float = 1e-3,
) -> QualityModel | None:
    """Learns from about max_rows labelled documents outside the held-out fold.

    The bar is the score quantile that equals the share of bad documents among them. None if the
    sample lacks good or bad documents, since then there is no pair to learn from.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    schema = "mean array<double>, scale array<double>, weights array<double>, bar double, spread double"
    found = fit_in_one_task(sample, _bradley_terry(pairs, steps, l2), schema)
    if not found:
        log.warning("no quality model: the labelled documents aren't both good and bad ones")
        return None
    r = found[0]
    return QualityModel(np.array(r["mean"]), np.array(r.scale), np.array(r.weights), r.bar, r.spread)


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Score from 0 to 1 of the whole text, BAR at the model's quantile; without a model always BAR.

    Null and empty texts are scored as texts without words.
    """
    if model is None:
        return F.lit(BAR)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([_features(t or b"") for t in texts]).reshape(len(texts), -1)
        latent = ((x - model.mean) / model.scale) @ model.weights
        return pd.Series(sigmoid(4 * (latent - model.bar) / model.spread + np.log(BAR / (1 - BAR))))

    return score.asNondeterministic()(text.cast("binary"))
