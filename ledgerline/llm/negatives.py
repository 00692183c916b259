"""Hard negatives for anchors: rows of another label that score almost as high as a true match.

The vectors of a block are stored by dimension. For each anchor the dimensions are read in the order
of its own magnitudes, the largest first, and added up to partial scores. The least and greatest value
of every unread dimension bound what a score can still gain or lose. Rows that can't be among the first
of a wanted range of scores leave the candidates, until the scores of those that stay are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.vector_blocks import matrix, search_blocks, whole_vectors

# Candidates are sifted each time that so many more dimensions are read.
STRIDE = 8
ANY_SCORE = (-(1 << 62), 1 << 62)


class Dimensions:
    """The vectors of a block, an array for each dimension, and the range of values in each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(rows.T)
        self.range = np.stack([rows.min(0), rows.max(0)])

    def first(self, anchor: np.ndarray, allowed: np.ndarray, ranges: list[tuple[int, int]], k: int) -> list[tuple]:
        """(range, id, score) of the k allowed rows with the highest scores in each range, ties to smaller ids."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        gains = np.sort(self.range * anchor, axis=0)[:, order]
        unread = gains.sum(1)  # the least and the most that unread dimensions can add
        at = np.flatnonzero(allowed)
        score = np.zeros(len(at), np.int64)
        for i in range(0, len(order), STRIDE):
            for d in order[i : i + STRIDE].tolist():
                score += self.columns[d][at] * anchor[d]
            unread = unread - gains[:, i : i + STRIDE].sum(1)
            least, most = score + unread[0], score + unread[1]
            possible = np.zeros(len(at), bool)
            for low, high in ranges:
                # k rows that are in the range for certain set the score that any other must reach.
                certain = least[(least >= low) & (most <= high)]
                if len(certain) >= k:
                    low = np.partition(certain, len(certain) - k)[len(certain) - k]
                possible |= (most >= low) & (least <= high)
            at, score = at[possible], score[possible]
        found = []
        for n, (low, high) in enumerate(ranges):
            inside = np.flatnonzero((score >= low) & (score <= high))
            ids = self.ids[at[inside]]
            best = np.lexsort((ids, -score[inside]))[:k]
            found += zip([n] * len(best), ids[best].tolist(), score[inside][best].tolist(), strict=True)
        return found


def _share(score: int, percent: tuple[int, int]) -> tuple[int, int]:
    """The least and greatest whole scores between two percentages of a score."""
    return -(-percent[0] * score // 100), percent[1] * score // 100


def _search(k: int, percent: tuple[int, int] | None):
    """Looks for rows of the anchor's own label, or with `percent`, of others near each of its positive scores."""

    def build(rows: pd.DataFrame):
        block = Dimensions(rows["id"].to_numpy(np.int64), rows["label"].to_numpy(), matrix(rows["v"]))

        def answer(anchors: pd.DataFrame) -> pd.DataFrame:
            found = []
            wanted = anchors["wanted"] if percent else [[0]] * len(anchors)
            vectors = matrix(anchors["v"])
            for key, label, v, scores in zip(anchors["id"].tolist(), anchors["label"], vectors, wanted, strict=True):
                same = block.labels == label
                allowed = (~same if percent else same) & (block.ids != key)
                ranges = [_share(int(s), percent) if percent else ANY_SCORE for s in scores]
                found += [(key, int(scores[n]), i, s) for n, i, s in block.first(v, allowed, ranges, k)]
            return pd.DataFrame(found, columns=["anchor_id", "wanted", "id", "score"])

        return answer

    return build


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_rows: int = 16_384,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the rows of its label with the highest scores. For each, its negatives
    are the rows of other labels that score highest within `percent` of the positive's score. Scores are
    inner products of floor(scale * x), exact below 2^62; ties go to the smaller key.

    Rows without a key or label and vectors that are null or hold a null or non-finite component take
    no part, and shorter vectors count as if filled up with zeros. An anchor never meets rows with its
    own key. Rows that share a key count one by one, but anchors that share one count once, as the one with the
    smallest vector. Other columns are ignored; empty tables give no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        named = df.where(F.col(label).isNotNull()).withColumn("label", F.col(label))
        return whole_vectors(named, key, vector, scale, "label")

    rows = usable(vectors).checkpoint()
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("v", "label")).alias("_one")).select("id", "_one.*").checkpoint()
    schema = "anchor_id long, wanted long, id long, score long"

    def best(found: DataFrame, k: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best(search_blocks(rows, asked, block_rows, _search(positives, None), schema), positives, "anchor_id")
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    found = search_blocks(rows, asked.join(wanted, "id"), block_rows, _search(negatives, percent), schema)
    found = best(found, negatives, "anchor_id", "wanted").select(
        "anchor_id",
        F.col("wanted").alias("positive_score"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"),
    )
    return near.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
