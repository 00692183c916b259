"""Ranked lexical search over bit-sliced Bloom signatures.

Documents are read in small groups. Each term of a document sets a few bits of its signature, and so does the
term together with each power of two that its count reaches. The signatures of a group are stored by bit: one
bitmap of documents for each. The bitmaps of a query's term, combined, mark every document that holds it often
enough, and by chance some others. So the scores that these marks allow are never too low, and summed up
over the query they bound a document's score from above. Documents are scored exactly, in the order of
their bounds, until no other can be among the best found so far.

Signatures live as long as their group is being searched; nothing is stored. Statistics of the terms come
from a first pass over all documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

# A-Z become a-z, and all other ASCII characters but digits and letters part the terms.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
# A group has so many documents at most, and fewer if their number times the longest text exceeds GROUP_SIZE characters.
GROUP, GROUP_SIZE = 1_024, 1 << 24
# Long texts are cut into terms by pieces of so many bytes, and bounds are worked out for so many terms at once.
PIECE, TERMS_AT_ONCE = 1 << 20, 2_048
# Each entry sets so many bits, and a signature has so many bits for each entry of the fullest document in its group.
HASHES, BITS_PER_ENTRY = 3, 12
MOST_OFTEN = 20  # counts are told apart up to this power of two


def term_counts(text: str | None) -> Counter:
    line, found, start = (text or "").encode("utf-8", "replace").translate(TERM_BYTES), Counter(), 0
    while start < len(line):
        end = line.find(b" ", start + PIECE)
        end = len(line) if end < 0 else end
        found.update(line[start:end].split())
        start = end
    return found


def part_score(weight, count, norm):
    """What `count` occurrences of a term add to a score, in whole numbers."""
    return weight * (1_000_000_000 * count // (1000 * count + 12 * norm))


@dataclass
class Queries:
    """A block of queries: their terms, each with its weight, and how often each query has which."""

    keys: list
    terms: dict[bytes, int]
    wanted: list[tuple[np.ndarray, np.ndarray]]  # terms of each query, ascending, and how often it has each
    weight: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    def norm(self, length):
        """The length factor of a document with so many terms."""
        return 75 + 25 * length * self.documents // max(1, self.words)


def _queries(items: list[Row]) -> Queries:
    terms: dict[bytes, int] = {}
    wanted = []
    for r in items:
        pairs = sorted((terms.setdefault(t, len(terms)), n) for t, n in term_counts(r.text).items())
        wanted.append(tuple(np.array(pairs, np.int64).reshape(-1, 2).T))
    return Queries([r.item for r in items], terms, wanted)


def _count(queries: Queries):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per task: documents that hold each term; documents with a term (-1) and terms in all (-2)."""
        found = np.zeros(len(queries.terms), np.int64)
        documents = words = 0
        for b in batches:
            for text in b["text"]:
                held = term_counts(text)
                documents, words = documents + bool(held), words + held.total()
                found[[queries.terms[t] for t in queries.terms.keys() & held.keys()]] += 1
        at = np.flatnonzero(found)
        yield pd.DataFrame({"term": [-1, -2, *at], "n": [documents, words, *found[at]]})

    return count


def _places(entry: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each entry, a row for each hash; `bits` is a power of two."""
    spread = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    mixed = (entry[None, :] ^ spread) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(20)) & np.uint64(bits - 1)


def _entries(terms: np.ndarray, power: np.ndarray | int) -> np.ndarray:
    return terms * np.uint64(64) + np.asarray(power, np.uint64)


def _hash(terms) -> np.ndarray:
    return np.array([zlib.crc32(t) for t in terms], np.uint64)


class Signatures:
    """The bit-sliced signatures of a group of documents."""

    def __init__(self, counts: list[Counter]) -> None:
        entries = []
        for c in counts:
            terms, n = _hash(c), np.fromiter(c.values(), np.int64, len(c))
            reached = np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64), MOST_OFTEN) + 1
            power = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
            entries.append(_entries(np.repeat(terms, reached), power))
        fullest = max(1, *map(len, entries))
        self.bits = 1 << max(6, math.ceil(math.log2(fullest * BITS_PER_ENTRY)))
        slices = np.zeros((self.bits, -(-len(counts) // 8)), np.uint8)
        for i, e in enumerate(entries):
            slices[_places(e, self.bits).ravel().astype(np.int64), i >> 3] |= np.uint8(128 >> (i & 7))
        self.slices, self.size = slices, len(counts)

    def marked(self, terms: np.ndarray, power: int) -> np.ndarray:
        """For each term, a mark on every document that holds it 2 ** power times, and maybe on some others."""
        places = _places(_entries(terms, power), self.bits).astype(np.int64)
        return np.unpackbits(np.bitwise_and.reduce(self.slices[places], axis=0), axis=1, count=self.size).astype(bool)


def _bounds(signatures: Signatures, queries: Queries, hashes: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The most that each document (column) can score for each query (row), by the signatures."""
    # A document marked for every power of two below this one has a term so often at most.
    often = np.array([0, *[(2 << p) - 1 for p in range(MOST_OFTEN)], 1 << 32])
    gain = part_score(1, often[:, None], norms[None, :])
    bounds = np.zeros((len(queries.keys), signatures.size), np.int64)
    for start in range(0, len(hashes), TERMS_AT_ONCE):
        part = hashes[start : start + TERMS_AT_ONCE]
        reached, rows = np.zeros((len(part), signatures.size), np.int8), np.arange(len(part))
        for power in range(MOST_OFTEN + 1):
            marked = signatures.marked(part[rows], power) & (reached[rows] == power)
            reached[rows] += marked
            rows = rows[marked.any(1)]
            if not len(rows):
                break
        most = gain[reached, np.arange(signatures.size)] * queries.weight[start : start + len(part), None]
        for q, (terms, times) in enumerate(queries.wanted):
            at = slice(*np.searchsorted(terms, [start, start + len(part)]))
            bounds[q] += times[at] @ most[terms[at] - start]
    return bounds


def _search(queries: Queries, k: int):
    names, hashes = list(queries.terms), _hash(queries.terms)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.keys]  # (-score, key), the best first

        def search_group(keys: list, texts: list) -> None:
            counts = [term_counts(t) for t in texts]
            norms = np.array([queries.norm(c.total()) for c in counts], np.int64)
            bounds = _bounds(Signatures(counts), queries, hashes, norms)
            for q, (terms, times) in enumerate(queries.wanted):
                wanted = [(names[t], n, int(queries.weight[t])) for t, n in zip(terms.tolist(), times.tolist(), strict=True)]
                for i in np.argsort(-bounds[q], kind="stable").tolist():
                    bound, held = bounds[q, i], counts[i]
                    if not bound or len(best[q]) == k and bound < -best[q][-1][0]:
                        break  # this one and all after it are provably outside
                    score = sum(n * part_score(w, held[t], int(norms[i])) for t, n, w in wanted if t in held)
                    if score > 0:
                        best[q] = sorted([*best[q], (-score, keys[i])])[:k]

        for b in batches:
            # Texts of like length share a group, so that a long one doesn't widen the signatures of short ones.
            size = b["text"].str.len().fillna(0).to_numpy(np.int64)
            order, start = np.argsort(size, kind="stable"), 0
            while start < len(b):
                end = min(start + GROUP, len(b))
                while end - start > 1 and (end - start) * size[order[end - 1]] > GROUP_SIZE:
                    end = start + (end - start) // 2
                part = b.iloc[order[start:end]]
                search_group(part["key"].tolist(), part["text"].tolist())
                start = end
        found = [(queries.keys[q], key, -s) for q, rows in enumerate(best) for s, key in rows]
        yield pd.DataFrame(found, columns=["item", "key", "score"])

    return search


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    query_key: str = "item_id",
    k: int = 20,
    block_queries: int = 2_000,
) -> DataFrame:
    """(query_key, rank, key, score): for each query the k documents with the highest scores above 0.

    Terms are runs of ASCII letters and digits and of any other characters beyond ASCII; only A-Z are
    lower-cased. A query term adds more to a score the rarer it is, the more often the document has it
    and the shorter the document is; terms repeated in the query count each time. Scores are whole
    numbers, and ties go to the smaller key.

    Null and empty texts hold no term, so they are never found and ask for nothing. Documents without a
    key aren't returned but count in the statistics. Documents that share a key count one by one; equal queries
    count once, and queries that share a key but not a text are ranked together. Queries are handled
    in blocks of about block_queries, each sent to all tasks on its own, so there may be any number.
    """
    texts = docs.select(F.col(key).alias("key"), "text")
    items = queries.select(F.col(query_key).alias("item"), "text").where(F.col("text").isNotNull()).distinct()
    blocks = -(-items.count() // block_queries)
    kinds = dict(texts.dtypes)["key"], dict(items.dtypes)["item"]
    schema = f"item {kinds[1]}, key {kinds[0]}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for b in range(blocks):
        block = _queries(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect())
        partial = texts.select("text").mapInPandas(_count(block), "term long, n long")
        counts = {r.term: r.n for r in partial.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per term
        block.documents, block.words = counts.get(-1, 0), counts.get(-2, 0)
        block.weight = np.array(
            [math.floor(1000 * math.log((2 * block.documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(block.terms))],
            np.int64,
        )
        if len(block.terms):
            found = found.union(texts.where(F.col("key").isNotNull()).mapInPandas(_search(block, k), schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")
