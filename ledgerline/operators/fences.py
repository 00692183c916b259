"""A quantity fence over the last landing days, kept up from one small summary per day.

A summary is a KLL sketch of the day's quantities. Sketches of several days merge into one of all their
sales, whose quartiles are off by less than half a percent of the ranks. So a new day reads no earlier sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fields import utc_day
from ledgerline.operators.cleaning import with_fence
from ledgerline.schemas import MIN_FENCE_ROWS

FENCE_DAYS = 30
# Sets the size of a sketch, some tens of kilobytes, and its rank error of about 0.2 percent.
SKETCH_K = 2048


def with_landing_day(valid: DataFrame, landed: DataFrame) -> DataFrame:
    """Valid sales with the UTC day on which their file landed last; `landed` has file_name and file_modified.

    Each task holds the days of its files in memory and lets the sales pass, so it need not sort them.
    """
    days = landed.groupBy(F.col("file_name").alias("source_file")).agg(utc_day(F.max("file_modified")).alias("landing_day"))
    return valid.join(days.hint("shuffle_hash"), "source_file")


def landing_summaries(valid: DataFrame) -> DataFrame:
    """landing_day, n and sketch: the summary of each day's quantities."""
    return valid.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("quantity", SKETCH_K).alias("sketch")
    )


def rolling_fences(summaries: DataFrame, days: int = FENCE_DAYS) -> DataFrame:
    """landing_day, n, q1, q3, iqr and upper over each landing day and the calendar days before it."""
    counted = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_later")
    windows = summaries.select("*", counted).withColumn("landing_day", F.date_add("landing_day", F.col("_later")))
    merged = windows.join(summaries.select("landing_day"), "landing_day", "left_semi").groupBy("landing_day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(q) for p, q in ((0.25, "q1"), (0.75, "q3"))]
    return with_fence(merged.select("landing_day", "n", *quartiles))


def with_dropped(fences: DataFrame, valid: DataFrame) -> DataFrame:
    """The fences with the exact number of each landing day's own sales above its fence."""
    limits = fences.where(F.col("n") >= MIN_FENCE_ROWS).select("landing_day", "upper")
    above = valid.join(F.broadcast(limits), "landing_day").where(F.col("quantity") > F.col("upper"))  # a row per day
    dropped = above.groupBy("landing_day").agg(F.count(F.lit(1)).alias("dropped"))
    return fences.join(dropped, "landing_day", "left").withColumn("dropped", F.coalesce("dropped", F.lit(0).cast("long")))
