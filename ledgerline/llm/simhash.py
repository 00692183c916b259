"""SimHash near-duplicate groups through deletion-variant signatures.

Two fingerprints that differ in at most d bits agree, but for one bit at most, in one of d // 2 + 1
segments. So every segment is indexed once for each of its bits with that bit wiped out: similar
fingerprints share a variant, an equality join finds them, and a bit count settles each candidate.
That takes fewer and so more selective segments than exact segment matches would.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
CHUNK = 1 << 16


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-shingle]).tolist()
    digest = xxhash.xxh64_intdigest
    stops = (ends[shingle - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), CHUNK):  # bounds the memory that a very long text takes
        part = zip(starts[k : k + CHUNK], stops[k : k + CHUNK], strict=True)
        h = np.array([digest(line[a:b], SEED) for a, b in part], ">u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def simhash(text: Column, shingle: int = 4) -> Column:
    """64-bit fingerprint as a signed long; 0 for texts that are null or hold no word.

    A-Z are lower-cased and words are runs of characters other than ASCII white space. Every run of
    `shingle` words counts, repeats included; a bit is set if over half of their hashes have it.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    return fingerprint.asNondeterministic()(text.cast("binary"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of max_bits // 2 + 1 segments that cover 64 bits."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in column `fp` that differ in 1 to max_bits bits."""
    variants = []
    for low, width in _segments(max_bits):
        segment = F.shiftrightunsigned("fp", low).bitwiseAND((1 << width) - 1)
        for bit in range(width):
            wiped = segment.bitwiseAND(((1 << width) - 1) ^ (1 << bit))
            variants.append(F.struct(F.lit(low + bit).cast("byte").alias("at"), wiped.alias("rest")))
    index = prints.select("fp", F.inline(F.array(*variants)))
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    # Pairs often share several variants. One counts: the first segment that differs in one bit at
    # most, at that bit, or at its lowest bit if the segment is equal.
    first = F.lit(-1)
    for low, width in reversed(_segments(max_bits)):
        part = F.shiftrightunsigned(differ, low).bitwiseAND((1 << width) - 1)
        single = part.bitwiseAND(part - 1) == 0
        at = low + F.when(part == 0, 0).otherwise(F.bit_count(part - 1))
        first = F.when(single, at).otherwise(first)
    matches = (
        (F.col("a.at") == F.col("b.at"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(differ) <= max_bits)
        & (F.col("a.at") == first)
    )
    return a.join(b, matches).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(fp, component_id): the smallest `low` among the nodes reachable from each `fp` over the links.

    Each round, every node joins the neighbour that comes first in a random order, and the links are
    redrawn between the nodes so joined. A dense group falls into one node at once, a long chain
    shrinks by a share of its length, and it ends when no link is left. Every round is written to
    the checkpoint folder.
    """
    links, roots, turn = links.select("a", "b").checkpoint(), None, 0
    while not links.isEmpty():
        ways = F.array(*[F.struct(F.col(x).alias("fp"), F.col(y).alias("other")) for x in "ab" for y in "ab"])
        order = F.struct(F.xxhash64("other", F.lit(turn)).alias("place"), "other")
        joined = links.select(F.inline(ways)).groupBy("fp").agg(F.min(order)["other"].alias("into")).checkpoint()
        ends = [joined.select(F.col("fp").alias(x), F.col("into").alias(f"new_{x}")) for x in "ab"]
        redrawn = links.join(ends[0], "a").join(ends[1], "b").where(F.col("new_a") != F.col("new_b"))
        links = redrawn.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        links = links.distinct().checkpoint()
        if roots is None:
            roots = joined.withColumnRenamed("into", "root")
        else:
            moved = roots.join(joined.withColumnRenamed("fp", "root"), "root", "left")
            roots = moved.select("fp", F.coalesce("into", "root").alias("root")).checkpoint()
        turn += 1
    if roots is None:
        return nodes.select("fp", F.col("low").alias("component_id"))
    lowest = nodes.join(roots, "fp").groupBy("root").agg(F.min("low").alias("_low"))
    found = roots.join(lowest, "root").select("fp", "_low")
    return nodes.join(found, "fp", "left").select("fp", F.coalesce("_low", "low").alias("component_id"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits) and component_id.

    Documents link if their fingerprints differ in at most max_bits bits; component_id is the
    smallest key reachable over links. Texts without words all have fingerprint 0 and link like any
    others. Equal texts meet in one fingerprint, so a group of copies of any size costs one node.
    Rows with a null key take part but never name a component that has another key.
    """
    prints = docs.select(F.col(key).alias("_key"), simhash(F.col("text"), shingle).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("_key").alias("low")).checkpoint()
    nodes = nodes.withColumn("low", F.coalesce("low", F.lit((1 << 63) - 1)))
    components = smallest_reachable(nodes, similar_fingerprints(nodes, max_bits))
    return prints.join(components, "fp").select(
        F.col("_key").alias(key),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.nullif("component_id", F.lit((1 << 63) - 1)).alias("component_id"),
    )
