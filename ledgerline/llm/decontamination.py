"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A document that holds a copy of a test item, even an edited one, shares some word n-grams with it.
The n-grams of the items are counted over all documents, and each one that occurs seeds a comparison,
the rarest first. Around a seed the item is aligned with the document word by word, which scores
copies with changed, added or lost words. Seeds that an earlier alignment covers cost nothing, and
common phrases little: where too few of the item's words are near, nothing is aligned. For a phrase that
many items share, those words are counted for all of them at once, through an index from words to items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.llm.shared import word_hashes

PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
MATCH, MISMATCH, GAP = 2, -1, -1
# From so many items on, those that share a seed are first sifted by the words near it.
SHARED = 16


@dataclass
class SeedIndex:
    """N-gram hashes of a block of test items, ascending, and where each occurs."""

    grams: np.ndarray
    item: np.ndarray
    start: np.ndarray
    items: list[np.ndarray]  # word hashes
    ids: list
    held: np.ndarray | None = None  # how many documents hold each n-gram

    def __post_init__(self) -> None:
        self.sizes = np.array([len(w) for w in self.items], np.int64)
        flat, item = np.concatenate([*self.items, np.empty(0, np.uint64)]), np.repeat(np.arange(len(self.items)), self.sizes)
        order = np.argsort(flat, kind="stable")
        self.word, self.word_item = flat[order], item[order]

    def near(self, items: np.ndarray, words: np.ndarray, min_score: float) -> np.ndarray:
        """Which of the items have enough of their words among the given ones to reach the score."""
        words = np.unique(words)
        ends = zip(np.searchsorted(self.word, words, "left"), np.searchsorted(self.word, words, "right"), strict=True)
        found = np.concatenate([self.word_item[a:b] for a, b in ends])
        return np.bincount(found, minlength=len(self.items))[items] >= min_score * self.sizes[items]

    def whole_phrases(self, n: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Items that are too short for an n-gram, by their number of words: that number, their hashes and items."""
        short = []
        for size in range(1, n):
            items = np.flatnonzero(self.sizes == size)
            if len(items):
                grams = np.concatenate([_grams(self.items[i], size) for i in items])
                order = np.argsort(grams, kind="stable")
                short.append((size, grams[order], items[order]))
        return short


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(PUNCTUATION).split())


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    if len(words) < n:
        return words[:0]
    h = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        h = (h + words[k : len(words) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _index(items: list[Row], n: int) -> SeedIndex:
    words = [_words(r.text) for r in items]
    grams = [_grams(w, n) for w in words]
    flat = np.concatenate([*grams, np.empty(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
    start = np.concatenate([*[np.arange(len(g)) for g in grams], np.empty(0, np.int64)]).astype(np.int64)[order]
    return SeedIndex(flat[order], item, start, words, [r.item for r in items])


def _hits(grams: np.ndarray, known: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions in `grams` of those in `known`; the table first drops most of the others."""
    if not len(known):
        return np.empty(0, np.int64)
    at = np.flatnonzero(table[(grams >> np.uint64(42)).astype(np.int64)])
    return at[known[np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)] == grams[at]]


def _table(known: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 22, bool)
    table[(known >> np.uint64(42)).astype(np.int64)] = True
    return table


def _count_seeds(known: np.ndarray, n: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per task, how many documents hold each known n-gram."""
        table, found = _table(known), np.zeros(len(known), np.int64)
        for b in batches:
            for t in b["text"]:
                g = _grams(_words(t), n)
                found[np.searchsorted(known, np.unique(g[_hits(g, known, table)]))] += 1
        at = np.flatnonzero(found)
        yield pd.DataFrame({"gram": at, "n": found[at]})

    return count


def _held(index: SeedIndex, counts: np.ndarray) -> SeedIndex:
    """Keeps the n-grams that some document holds."""
    kept = np.flatnonzero(counts)
    return SeedIndex(index.grams[kept], index.item[kept], index.start[kept], index.items, index.ids, counts[kept])


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman: best local score as a share of a full match, and where it ends in the text."""
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        # Gaps in the item: the best earlier cell, less a gap for each step from it.
        row = np.maximum.accumulate(new - GAP * steps) + GAP * steps
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best / (MATCH * max(1, len(item))), end


def _find(index: SeedIndex, n: int, min_score: float):
    known, phrases = np.unique(index.grams), index.whole_phrases(n)

    def window(item: int, place: int) -> tuple[int, int]:
        """The part of a text that holds a copy which begins near `place` and has as many words added as the score allows."""
        size = len(index.items[item])
        margin = int(MATCH * (1 - min_score) * size) + 1 + size // 4 + 2
        return max(0, place - margin), max(0, place + size + margin)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _table(known)
        for b in batches:
            found = []
            for key, t in zip(b["key"], b["text"], strict=True):
                words = _words(t)
                grams = _grams(words, n)
                hits = _hits(grams, known, table)
                first = np.searchsorted(index.grams, grams[hits], "left")
                last = np.searchsorted(index.grams, grams[hits], "right")
                best: dict[int, tuple[float, int]] = {}
                places: dict[tuple[int, int], int] = {}
                for size, phrase, items in phrases:
                    own = _grams(words, size)
                    a, b = np.searchsorted(phrase, own, "left"), np.searchsorted(phrase, own, "right")
                    for at in np.flatnonzero(a < b).tolist():
                        best |= {i: (1.0, at + size) for i in items[a[at] : b[at]].tolist() if i not in best}
                for k in np.argsort(index.held[first], kind="stable").tolist():
                    items, starts = index.item[first[k] : last[k]], index.start[first[k] : last[k]]
                    if len(items) >= SHARED:
                        longest = int(index.sizes[items].argmax())
                        low = window(items[longest], int(hits[k] - starts.max()))[0]
                        high = window(items[longest], int(hits[k] - starts.min()))[1]
                        likely = index.near(items, words[low:high], min_score)
                        items, starts = items[likely], starts[likely]
                    for item, start in zip(items.tolist(), starts.tolist(), strict=True):
                        size = len(index.items[item])
                        slack = size // 4 + 2
                        # Where the item would begin, which is before the text if its start is missing.
                        place = int(hits[k]) - start
                        # An earlier alignment covers this seed if the whole item fits in its window. Places
                        # in one step of slack + 1 words always do, so each step keeps one at most.
                        step = place // (slack + 1)
                        near = [places.get((item, step + i)) for i in (-1, 0, 1)]
                        if any(x is not None and abs(place - x) <= slack for x in near):
                            continue
                        places[item, step] = place
                        low, high = window(item, place)
                        near_words = words[low:high]
                        if np.isin(index.items[item], near_words).sum() < min_score * size:
                            continue  # even a perfect order can't reach the score
                        score, end = align(index.items[item], near_words)
                        best[item] = max(best.get(item, (0.0, 0)), (score, low + end))
                found += [(key, index.ids[i], s, end) for i, (s, end) in best.items() if s >= min_score]
            yield pd.DataFrame(found, columns=["key", "item", "score", "end_word"])

    return find


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    item_key: str = "item_id",
    n: int = 5,
    min_score: float = 0.7,
    block_items: int = 20_000,
) -> DataFrame:
    """One row per document and test item that it holds: key, item_key, score and end_word.

    `score` is the alignment score as a share of that of an exact copy. At the default minimum, a
    copy may have up to a fifth of its words replaced. Every copy that keeps n words in a row is
    compared. `end_word` is where the best copy ends in the document, in words. Items
    with fewer than n words are only found as they are, and those without a word and null texts match
    nothing. Repeated documents give their rows each; repeated items count once. Items are handled in blocks of about
    block_items rows, each broadcast on its own, so the test set may have any size.
    """
    texts = docs.select(F.col(key).alias("key"), "text")
    items = benchmark.select(F.col(item_key).alias("item"), "text").where(F.col("text").isNotNull()).distinct()
    blocks = -(-items.count() // block_items)
    kinds = dict(texts.dtypes)["key"], dict(items.dtypes)["item"]
    schema = f"key {kinds[0]}, item {kinds[1]}, score double, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        index = _index(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect(), n)
        known = np.unique(index.grams)
        counts = np.zeros(len(known), np.int64)
        if len(known):
            partial = texts.select("text").mapInPandas(_count_seeds(known, n), "gram long, n long")
            for r in partial.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # one row per seed at most
                counts[r.gram] = r.n
        seeds = _held(index, counts[np.searchsorted(known, index.grams)])
        if not len(seeds.grams) and not seeds.whole_phrases(n):
            continue
        found = found.union(texts.mapInPandas(_find(seeds, n, min_score), schema))
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "score", "end_word")
