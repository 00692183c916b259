"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, up to a number of passes over its own text.
Documents are taken by a hash, so reruns agree and nothing is sorted: sizes are summed by source
and hash bucket, the bucket where the running sum meets the source's budget is found, and only that
bucket is split further. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The hash is read 12 bits at a time: 4096 buckets for a source at each of the levels.
BUCKET_BITS = 12
LEVELS = 5


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_passes: float) -> DataFrame:
    """One row per source with `target`, the size it should have in the mix.

    `sizes` has a row per source: `source` (null is a source of its own) and `source_size`. Sources
    in code point order, null last, take the weights in turn. A source is given at most max_passes
    times its size, and what it can't take goes to the others by weight. So the targets are
    min(cap, level x weight) for the one level at which they add up to the whole mix: with sources
    ordered by cap / weight, the first one whose cap isn't reached settles the level, which is the
    highest of those that fit. If all caps
    together are below the mix, every source gets its cap.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("_w"),
        (F.col("source_size") * max_passes).alias("_cap"),
    )
    filling = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * share
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    levels = weighed.withColumn("_level", level)
    open_level = F.max(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))).over(everything)
    return levels.withColumn("_open", open_level).select(
        "source",
        "source_size",
        F.coalesce(F.least("_cap", F.col("_open") * F.col("_w")), F.col("_cap")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_passes: int = 2,
    drawn_by: str | None = None,
) -> DataFrame:
    """One row per document: key, source, size, source_size, target, passes and taken.

    `passes` says how often the mix holds the document (0 to max_passes) and `taken` is that times
    its size. Every source's taken words differ from its target by less than its boundary document,
    or group of equal rows, holds. Equal rows with one key are taken together. Null or empty texts
    have size 0. The draw hashes the text with the key, or with the column drawn_by if the key may
    change between runs. An empty table gives no rows. `docs` may have any further columns.
    """
    sized = docs.select(
        F.col(key).alias("_key"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col(drawn_by or key), F.col("text")).alias("_h"),
    ).checkpoint()  # the text is read and counted once
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_passes).select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("_full"),
    )
    # A source's budget for part of its documents; the sources fit in one small table.
    state = targets.withColumn("_left", F.col("target") - F.col("_full") * F.col("source_size")).withColumn(
        "_prefix", F.lit(0).cast("long")
    )

    def bits(level: int) -> Column:
        return F.shiftrightunsigned("_h", 64 - BUCKET_BITS * level)

    for level in range(1, LEVELS + 1):
        same = F.col("source").eqNullSafe(F.col("_source"))
        inside = same if level == 1 else same & (bits(level - 1) == F.col("_prefix"))
        histogram = (
            sized.join(state.select("_source", "_prefix"), inside)
            .groupBy("_source", bits(level).alias("_bucket"))
            .agg(F.sum("size").alias("_sum"))
        )
        running = Window.partitionBy("_source").orderBy("_bucket")
        reached = histogram.withColumn("_until", F.sum("_sum").over(running)).withColumnRenamed("_source", "_s")
        # The first bucket that would pass the budget is the boundary; those before it go in whole.
        boundary = (
            reached.join(state.select("_source", "_left"), F.col("_s").eqNullSafe(F.col("_source")))
            .where(F.col("_until") > F.col("_left"))
            .groupBy("_s")
            .agg(F.min(F.struct("_bucket", (F.col("_until") - F.col("_sum")).alias("_before"), "_sum")).alias("_b"))
        )
        state = (
            state.join(boundary, F.col("_source").eqNullSafe(F.col("_s")), "left")
            .select(
                "_source",
                "source_size",
                "target",
                "_full",
                (F.col("_left") - F.coalesce(F.col("_b._before"), F.lit(0))).alias("_left"),
                # No boundary: the budget takes everything, which a prefix above all others says.
                F.coalesce(F.col("_b._bucket"), F.lit(1 << (BUCKET_BITS * level))).alias("_prefix"),
                F.col("_b._sum").alias("_sum"),
            )
            .checkpoint()
        )
    # What shares all 60 bits is one document or equal rows: in if that comes nearer to the budget.
    whole = F.coalesce(F.col("_left") * 2 >= F.col("_sum"), F.lit(False))
    extra = (bits(LEVELS) < F.col("_prefix")) | ((bits(LEVELS) == F.col("_prefix")) & whole)
    passes = F.least(F.lit(max_passes), F.col("_full") + F.when(extra & (F.col("size") > 0), 1).otherwise(0))
    return sized.join(state, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("_key").alias(key),
        "source",
        "size",
        "source_size",
        "target",
        passes.cast("int").alias("passes"),
        (passes * F.col("size")).cast("long").alias("taken"),
    )
