"""Exact top-k search by inner product over an impact-ordered index.

Vectors are cut into blocks, and each block is indexed by component: its postings are the rows in order
of the whole number that they hold there. A posting's impact on a score is that number times the
query's. Postings are read from the highest impacts down, positive or negative, in all components at
once, and added up by row. What is still unread can change a score by no more than a known sum.
Reading stops once that proves that few rows can be among the best; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.vector_blocks import matrix, search_blocks, whole_vectors

# Reading first stops at this part of the highest impact, then each time at a part of that.
FIRST_CUT, NEXT_CUT = 64, 2
# One row in so many may be left to score exactly; that is cheaper than to read on.
FEW = 10


class _Block:
    """Rows of one block, and for every component its postings: the rows in order of their value."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(rows.T, self.order, 1)

    def best(self, query: np.ndarray, k: int, skip: int) -> np.ndarray:
        """Rows with the k best scores, ties to the smaller id; never a row with id skip."""
        n, dims = self.rows.shape
        weight = np.abs(query)
        allowed = self.ids != skip
        k = min(k, int(allowed.sum()))
        if not k:
            return np.empty((0, 2), np.int64)
        partial = np.zeros(n, np.int64)
        low, high = [0] * dims, [n] * dims  # the postings of a component that are still unread
        least = int((np.abs(self.values[:, [0, -1]]).max(1) * weight).max()) // FIRST_CUT
        while True:
            unread = 0
            for d in np.flatnonzero(weight).tolist():
                values, order = self.values[d], self.order[d]
                edge = least // int(weight[d])
                a, b = np.searchsorted(values, -edge, "left"), np.searchsorted(values, edge, "right")
                for start, end in ((low[d], a), (b, high[d])):
                    partial[order[start:end]] += values[start:end] * query[d]
                low[d], high[d] = a, b
                unread += edge * int(weight[d])
            # The k rows that look best give a score that any other member must reach.
            looks = np.where(allowed, partial, np.iinfo(np.int64).min // 2)
            seeds = np.argpartition(-looks, k - 1)[:k]
            possible = np.flatnonzero(looks + unread >= (self.rows[seeds] @ query).min())
            if not least or len(possible) <= max(4 * k, n // FEW):
                break
            least //= NEXT_CUT
        scores = self.rows[possible] @ query
        first = np.lexsort((self.ids[possible], -scores))[:k]
        return np.stack([self.ids[possible][first], scores[first]], 1)


def _search(k: int):
    def build(rows: pd.DataFrame):
        block = _Block(rows["id"].to_numpy(np.int64), matrix(rows["v"]))

        def answer(queries: pd.DataFrame) -> pd.DataFrame:
            found = []
            for q, v in zip(queries["id"].tolist(), matrix(queries["v"]), strict=True):
                found += [(q, i, s) for i, s in block.best(v, k, q).tolist()]
            return pd.DataFrame(found, columns=["query_id", "id", "score"])

        return answer

    return build


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    scale: int = 256,
    block_rows: int = 16_384,
) -> DataFrame:
    """(query_id, rank, key, score): for each query its k highest inner products with other rows.

    Components are turned into floor(scale * x) first and scores are exact for products below 2^63.
    Ties go to the smaller key. Rows without a key and vectors that are null or hold a null or
    non-finite component take no part. Shorter vectors count as if filled up with zeros. A query never
    meets rows with its own key. Rows that share a key count one by one, but queries that share one
    count once, as the one with the smallest vector.
    """
    rows = whole_vectors(vectors, key, vector, scale).checkpoint()
    asked = whole_vectors(queries, key, vector, scale).groupBy("id").agg(F.min("v").alias("v"))
    found = search_blocks(rows, asked, block_rows, _search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
