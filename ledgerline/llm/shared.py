"""What several operators share: the held-out fold, bounded labelled samples and word hashes."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

HASH_STEPS = 1 << 30


def held_out(key: str) -> Column:
    """True for the fifth of the keys that no model may learn from; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def thinned(rows: DataFrame, key: str, n: int, max_rows: int) -> DataFrame:
    """About max_rows of the n rows, chosen by a hash of the key; all of them if n is no larger."""
    if n <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(HASH_STEPS)) < int(max_rows / n * HASH_STEPS))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str = "doc_id") -> DataFrame:
    """(text as bytes, label) of about max_rows documents with a 0/1 label outside the held-out fold.

    Only labels of the given documents count. A document with several labels has the highest. The
    chosen labels are bounded by max_rows, so broadcasting them is safe and no text is shuffled.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(key))
        .groupBy(key)
        .agg(F.max(label).alias("_label"))
        .join(docs.select(key), key, "left_semi")
        .checkpoint()
    )
    chosen = thinned(known, key, known.count(), max_rows)
    texts = docs.select(key, F.col("text").cast("binary").alias("_text"))
    return texts.join(F.broadcast(chosen), key).select("_text", "_label")


def fit_in_one_task(
    sample: DataFrame, fit: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> list[Row]:
    """Runs fit over a bounded sample in one executor task and returns the small model it yields."""
    return sample.repartition(1).mapInPandas(fit, schema).collect()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
