"""Searches of many query vectors among all rows, where each block of rows is loaded once.

The rows are dealt into blocks of a bounded size, one to a task. A task keeps its block and lets all
queries pass by in batches, so its memory doesn't grow with the queries, and no row is copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Answer = Callable[[pd.DataFrame], pd.DataFrame]


def sound(vector: str) -> Column:
    """True for a vector whose components are all there and finite; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int, *more: str) -> DataFrame:
    """id, v and the columns in `more` of the rows that have a key and a sound vector.

    v holds floor(scale * x) of each component x as a double.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return df.where(F.col(key).isNotNull() & sound(vector)).select(F.col(key).alias("id"), whole.alias("v"), *more)


def search_blocks(
    rows: DataFrame, queries: DataFrame, block_rows: int, build: Callable[[pd.DataFrame], Answer], schema: str
) -> DataFrame:
    """What each block of about block_rows rows answers to every query.

    Both tables have a vector of numbers in `v`; shorter ones are filled up with zeros. `build` gets
    the rows of a block and returns the function that answers a batch of queries. `rows` must give the
    same rows in the same order whenever it is read, as a checkpoint does.
    """
    longest = F.coalesce(F.max(F.size("v")), F.lit(0))
    n, dims = rows.agg(F.count(F.lit(1)), longest).first()
    dims = max(1, dims, queries.agg(longest).first()[0])
    blocks = max(1, -(-n // block_rows))
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("v")))
    held = rows.select(
        F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int").alias("_block"), F.lit(False).alias("_asks"), "*"
    )
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"), F.lit(True).alias("_asks"), "*"
    )
    both = held.unionByName(asked, allowMissingColumns=True).withColumn("v", filled)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, answer = [], None
        for b in batches:  # the rows of the block come first
            asks = b["_asks"].to_numpy(bool)
            if not asks.all():
                block.append(b[~asks])
            if asks.any():
                if block:
                    answer, block = build(pd.concat(block)), []
                if answer is not None:
                    yield answer(b[asks])

    return both.repartitionById(blocks, F.col("_block")).sortWithinPartitions("_asks").mapInPandas(search, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.int64)
