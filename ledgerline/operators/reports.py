"""Reports over the staging history: per-day channel totals, product rankings and their variants.

Keys are grouped exactly as stored: 'web_app' and 'web_app ' are two channels, 'P1' and 'P1 '
two products.  total_sales is always units (the sum of quantity), never a row count.

Filtering on one day uses a literal date, so on the date-partitioned staging table only that
day's folder is read, and on a plain Parquet file the filter is pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import TOP_K

def _units() -> Column:
    return F.sum("quantity").cast("bigint").alias("total_sales")


def _revenue() -> Column:
    return F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue")


def latest_date(df: DataFrame, col: str = "date") -> dt.date | None:
    """The greatest date in df, or None when df is empty (one small aggregate)."""
    return df.agg(F.max(col).alias("d")).first()["d"]


def resolve_day(staged: DataFrame, day: dt.date | str | None) -> dt.date | None:
    """The report day: the given date normalised to a date, else the greatest staged date."""
    if day is None:
        return latest_date(staged)
    if isinstance(day, str):
        return dt.date.fromisoformat(day[:10])
    if isinstance(day, dt.datetime):
        return day.date()
    return day


def on_day(staged: DataFrame, day: dt.date) -> DataFrame:
    return staged.where(F.col("date") == F.lit(day))


def daily_channel_sales(staged: DataFrame, day: dt.date | None) -> DataFrame:
    """One row per exact channel with rows on the day: date, channel, total_sales, total_revenue."""
    if day is None:
        return staged.limit(0).select("date", "channel", _units(), _revenue()).where(F.lit(False))
    return on_day(staged, day).groupBy("date", "channel").agg(_units(), _revenue())


def product_sales(staged: DataFrame, day: dt.date | None) -> DataFrame:
    """Units and revenue per exact product_id on one day, across channels."""
    rows = staged.where(F.lit(False)) if day is None else on_day(staged, day)
    return rows.groupBy("product_id").agg(_units(), _revenue())


def rank_order() -> list[Column]:
    """Units descending, then revenue descending, then product_id ascending."""
    return [F.col("total_sales").desc(), F.col("total_revenue").desc(), F.col("product_id").asc()]


def top_products(products: DataFrame, k: int = TOP_K) -> DataFrame:
    """The first k products in rank order; ties at the cut are not extended (a top-k sort)."""
    return products.orderBy(*rank_order()).limit(k)


def top_products_per(totals: DataFrame, group: list[str], k: int = TOP_K) -> DataFrame:
    """Top k products within each group, with rank 1..k.

    A row_number filter lets Spark keep only the first k per group inside each map task
    before the shuffle (window group limit), so no group's full product list meets in one task.
    """
    w = Window.partitionBy(*group).orderBy(*rank_order())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*group, "rank", "product_id", "total_sales", "total_revenue")
    )


def backfill_daily(staged: DataFrame) -> DataFrame:
    """The daily channel report for every staged day at once."""
    return staged.groupBy("date", "channel").agg(_units(), _revenue())


def backfill_top_products(staged: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top-k product ranking for every staged day at once."""
    totals = staged.groupBy("date", "product_id").agg(_units(), _revenue())
    return top_products_per(totals, ["date"], k)


def top_products_by_channel(staged: DataFrame, day: dt.date | None, k: int = TOP_K) -> DataFrame:
    rows = staged.where(F.lit(False)) if day is None else on_day(staged, day)
    totals = rows.groupBy("channel", "product_id").agg(_units(), _revenue())
    return top_products_per(totals, ["channel"], k)


def hourly_channel_sales(staged: DataFrame, day: dt.date | None) -> DataFrame:
    """Units and revenue per hour of day (0-23, no zone shift) and exact channel on one day."""
    rows = staged.where(F.lit(False)) if day is None else on_day(staged, day)
    return rows.groupBy(F.hour("timestamp").cast("int").alias("hour"), "channel").agg(_units(), _revenue())


def daily_totals(staged: DataFrame) -> DataFrame:
    """Rows, units and revenue per staged day across channels."""
    return staged.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), _units(), _revenue())


def product_day_sales(staged: DataFrame) -> DataFrame:
    return staged.groupBy("product_id", "date").agg(_units(), _revenue())


def source_file_totals(staged: DataFrame) -> DataFrame:
    """Rows, units, revenue and first / last day per source_file (null is one group)."""
    return staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _units(),
        _revenue(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def channel_revenue_share(staged: DataFrame, day: dt.date | None) -> DataFrame:
    """Each channel's revenue on the day and its share of the day's revenue (null when that is 0)."""
    per_channel = daily_channel_sales(staged, day)
    day_total = per_channel.groupBy("date").agg(F.sum("total_revenue").alias("_day_revenue"))
    return per_channel.join(day_total, "date").select(
        "channel",
        "total_revenue",
        F.when(F.col("_day_revenue") != 0, (F.col("total_revenue") / F.col("_day_revenue")).cast("double")).alias("share"),
    )


def report_totals_reconcile(staged: DataFrame, day: dt.date | None) -> DataFrame:
    """Channel totals and product totals of one day, side by side, with ok when they agree."""
    rows = staged.where(F.lit(False)) if day is None else on_day(staged, day)
    by_channel = rows.groupBy("channel").agg(_units(), _revenue())
    by_product = rows.groupBy("product_id").agg(_units(), _revenue())
    both = by_channel.select(F.lit("channel").alias("_side"), "total_sales", "total_revenue").unionByName(
        by_product.select(F.lit("product").alias("_side"), "total_sales", "total_revenue")
    )

    def side_sum(side: str, col: str, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(col))), F.lit(0)).cast(dtype)

    out = both.agg(
        side_sum("channel", "total_sales", "bigint").alias("channel_sales"),
        side_sum("channel", "total_revenue", "decimal(18,2)").alias("channel_revenue"),
        side_sum("product", "total_sales", "bigint").alias("product_sales"),
        side_sum("product", "total_revenue", "decimal(18,2)").alias("product_revenue"),
    ).select(
        F.lit(day).cast("date").alias("date"),
        "channel_sales",
        "channel_revenue",
        "product_sales",
        "product_revenue",
        (
            (F.col("channel_sales") == F.col("product_sales"))
            & (F.col("channel_revenue") == F.col("product_revenue"))
        ).alias("ok"),
    )
    return out if day is not None else out.where(F.lit(False))


def daily_distinct_products(staged: DataFrame) -> DataFrame:
    """Exact count of distinct product_id strings per date and channel."""
    return staged.groupBy("date", "channel").agg(F.count_distinct("product_id").alias("products"))


def approx_daily_distinct_products(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct products per date and channel from mergeable HLL sketches.

    The sketch counts small sets exactly (it keeps the hashed values until it grows past a
    few hundred), and beyond that has a relative standard error near 1.04 / sqrt(2^lg_config_k)
    (0.8% at 14).  Each task builds partial sketches; only sketches cross the shuffle.
    """
    return staged.groupBy("date", "channel").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).cast("bigint").alias("products")
    )


def store_daily_sales(clean: DataFrame) -> DataFrame:
    """Clean rows per physical store and day: rows, units and revenue as doubles."""
    return (
        clean.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("quantity").cast("double").alias("total_sales"),
            F.sum("total_revenue").cast("double").alias("total_revenue"),
        )
    )


def most_sold_products(staged: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most units over all days, ties to the smaller code.

    Units are summed within each task first, so a product with a tenth of all sales costs no more.
    """
    units = staged.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_sales"))
    return units.orderBy(F.desc("total_sales"), "product_id").limit(k)
