"""Near copies among vectors by cosine, through binary codes of randomly rotated vectors.

Each unit vector is turned by a random rotation, and the signs of its components are its code. The code
is itself a vector, and its inner product with the vector it stands for, stored as the correction
factor f, makes <code, other> / f an unbiased estimate of the cosine with any other vector. The
estimate is off by more than a known bound only in very rare cases. So pairs whose upper bound stays below the
limit are settled by the code alone, and only the others are computed exactly.

To find pairs without comparing all with all, vectors meet in buckets: the signs along further random
directions, a few at a time, name the bucket of a vector in each of several tables. The number of tables
follows from the share of pairs at the limit that must be found; closer pairs are found more surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.simhash import smallest_reachable
from ledgerline.llm.vector_blocks import sound

SEED = 12
# The estimate's error is about normal; so many of its standard deviations are allowed for.
DEVIATIONS = 4.0
CHUNK = 512


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def directions(dims: int, n: int) -> np.ndarray:
    return np.random.default_rng(SEED + 1).normal(size=(dims, n))


def bucket_plan(n: int, min_cosine: float, recall: float, bucket_rows: int) -> tuple[int, int]:
    """(signs in a bucket's name, tables) for buckets of about bucket_rows of n vectors.

    Two vectors at an angle of t agree in a sign with probability 1 - t / pi.
    """
    signs = max(0, math.ceil(math.log2(max(1, n) / bucket_rows)))
    agree = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, 1 if agree == 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))


def bucket_names(units: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """The bucket of each vector in every table, a row for each vector."""
    if not signs:
        return np.zeros((len(units), tables), np.int64)
    bits = units @ directions(units.shape[1], signs * tables) > 0
    return bits.reshape(len(units), tables, signs) @ (1 << np.arange(signs, dtype=np.int64))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each unit vector, eight signs to a byte, and its correction factor."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(units.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors (rows) with unit vectors (columns), and a bound on each row's error."""
    dims = others.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    found = signs @ (others @ rotation(dims)).T.astype(np.float32) / (factors[:, None] * math.sqrt(dims)).astype(np.float32)
    error = np.sqrt(np.maximum(0, 1 - factors**2)) / factors / math.sqrt(max(1, dims - 1))
    return found, DEVIATIONS * error


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _indexed(signs: int, tables: int):
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for _, same in b.groupby(b["v"].map(len)):
                units = _units(same["v"])
                codes, factors = encode(units)
                names = bucket_names(units, signs, tables)
                yield same.assign(code=[c.tobytes() for c in codes], factor=factors, names=list(names))

    return index


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives the vectors that the pairs (a, b) join one root each, the smallest."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return
        low, high = np.minimum(x, y), np.maximum(x, y)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root[:] = root[root]


def _compare(min_cosine: float, signs: int, tables: int):
    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        """For one bucket, or two parts of a large one: the links of each vector and one that it joins up with."""
        bucket = bucket.sort_values("node", ignore_index=True)
        table, one_part = int(bucket["table"][0]), bucket["i"][0] == bucket["j"][0]
        units, weight = _units(bucket["v"]), bucket["copies"].to_numpy()
        codes = np.stack([np.frombuffer(c, np.uint8) for c in bucket["code"]])
        factors, part = bucket["factor"].to_numpy(), bucket["part"].to_numpy()
        earlier = bucket_names(units, signs, tables)[:, :table]
        links, root = np.zeros(len(bucket), np.int64), np.arange(len(bucket))
        for start in range(0, len(bucket), CHUNK):
            rows = slice(start, start + CHUNK)
            likely, error = estimates(codes[rows], factors[rows], units[start:])
            a, b = np.nonzero(likely >= (min_cosine - error)[:, None])
            a, b = a + start, b + start
            pairs = (a < b) & (one_part | (part[a] != part[b]))
            a, b = a[pairs], b[pairs]
            for few in range(0, len(a), 1 << 16):
                x, y = a[few : few + (1 << 16)], b[few : few + (1 << 16)]
                # A pair counts in the first table where it meets.
                new = (np.einsum("ij,ij->i", units[x], units[y]) >= min_cosine) & ~(earlier[x] == earlier[y]).any(1)
                x, y = x[new], y[new]
                links += np.bincount(x, weight[y], len(links)).astype(np.int64)
                links += np.bincount(y, weight[x], len(links)).astype(np.int64)
                _join_up(root, x, y)
        linked = np.flatnonzero(links)
        node = bucket["node"].to_numpy()
        return pd.DataFrame({"node": node[linked], "links": links[linked], "root": node[root[linked]]})

    return compare


def near_copies(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = 0.9,
    recall: float = 0.99,
    bucket_rows: int = 2_048,
) -> DataFrame:
    """One row per vector: key, n_links, component_id and kept.

    Vectors link if their cosine in double precision is min_cosine (above 0) or more. `recall` is the share of the pairs
    exactly at that limit that are found at least; all links found are true. n_links counts the other
    vectors linked directly and component_id is the smallest key reachable over links. `kept` marks one
    vector of each component, the one that names it.

    Equal vectors are compared once and counted by their number. A bucket with more than bucket_rows vectors is cut into
    parts, and each two parts meet in a task of their own. Vectors that are null, zero or hold a null or
    non-finite component, and rows without a key, link with nothing and are kept. Vectors of different
    lengths never link. Rows that share a key count one by one.
    """
    name = [F.xxhash64("v").alias("_h1"), F.xxhash64(F.lit(1), "v").alias("_h2")]
    kind = vectors.schema[vector].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("id"), F.when(F.col(key).isNotNull() & sound(vector), F.col(vector)).alias("v"))
    rows = rows.withColumn("v", F.when(F.exists("v", lambda x: x != 0), F.col("v")))
    alike = rows.where(F.col("v").isNotNull()).groupBy(*name).agg(
        F.min("id").alias("low"), F.count(F.lit(1)).alias("copies"), F.any_value("v").alias("v")
    )
    nodes = alike.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    signs, tables = bucket_plan(nodes.count(), min_cosine, recall, bucket_rows)
    index = nodes.select("node", "copies", "v").mapInPandas(
        _indexed(signs, tables), f"node long, copies long, v {kind}, code binary, factor double, names array<long>"
    )
    placed = index.select("*", F.size("v").alias("dims"), F.posexplode("names").alias("table", "name")).drop("names")
    bucket = ["dims", "table", "name"]
    full = placed.groupBy(*bucket).count().where(F.col("count") > bucket_rows)
    parts = F.coalesce(F.ceil(F.col("count") / bucket_rows), F.lit(1)).cast("int")
    cut = placed.join(full, bucket, "left").withColumn("parts", parts)
    cut = cut.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    ends = F.least("part", "_other").alias("i"), F.greatest("part", "_other").alias("j")
    meeting = cut.select("node", "copies", "v", "code", "factor", "part", *bucket, *ends)
    found = meeting.groupBy(*bucket, "i", "j").applyInPandas(
        _compare(min_cosine, signs, tables), "node long, links long, root long"
    ).checkpoint()
    joins = found.where("node != root").select(F.col("root").alias("a"), F.col("node").alias("b")).distinct()
    components = smallest_reachable(nodes.select(F.col("node").alias("fp"), "low"), joins)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("_h1", "_h2", "node", "copies").join(components.withColumnRenamed("fp", "node"), "node")
    known = known.join(counts, "node", "left").select(
        "_h1", "_h2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    named = rows.select("id", *[F.when(F.col("v").isNotNull(), h).alias(f"_h{i}") for i, h in enumerate(name, 1)])
    component = F.coalesce("component_id", "id")
    return named.join(known, ["_h1", "_h2"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
