"""What daily totals will grow to, and why revenue changed from one week to the next.

Both work on the staging history without the rows that repeated runs loaded again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.fields import utc_day
from ledgerline.operators.history import staging_repair
from ledgerline.operators.reports import resolve_day


def growth_by_lag(units: DataFrame, newest: dt.date, longest: int) -> DataFrame:
    """(lag, growth): how much days grew from so many days after them to one day later.

    `units` has units per date and lag, the days from a sale to its load. Only days that are old enough to show
    the later figure count.
    """
    steps = F.least(F.datediff(F.lit(newest), "date"), F.lit(longest)) - 1
    days = units.select("date").distinct().where(steps >= 0)
    grid = days.select("date", F.explode(F.sequence(F.lit(0), steps + 1)).alias("lag"))
    grid = grid.join(units.groupBy("date", F.greatest("lag", F.lit(0)).alias("lag")).agg(F.sum("units").alias("units")), ["date", "lag"], "left")
    until = F.sum(F.coalesce("units", F.lit(0))).over(Window.partitionBy("date").orderBy("lag"))
    after = F.lead("until").over(Window.partitionBy("date").orderBy("lag"))
    pairs = grid.withColumn("until", until).withColumn("after", after).where(F.col("after").isNotNull())
    totals = pairs.groupBy("lag").agg(F.sum("until").alias("until"), F.sum("after").alias("after"))
    return totals.select("lag", F.when(F.col("until") == 0, 1.0).otherwise(F.col("after") / F.col("until")).alias("growth"))


def nowcast_daily_totals(staged: DataFrame) -> DataFrame:
    """Each day's channel totals so far, and what they will be once late sales are in.

    A day grows as earlier days did at the same age: its factor is the product of their growth from its age on.
    """
    rows = staging_repair(staged).withColumn("_loaded", utc_day("created_at"))
    sums = rows.groupBy("date", "channel", "_loaded").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("total_revenue").cast("decimal(18,2)").alias("revenue")
    )
    sums = sums.checkpoint()
    lag = F.datediff("_loaded", "date")
    last = sums.agg(F.max("_loaded").alias("newest"), F.max(lag).alias("longest")).first()
    totals = sums.groupBy("date", "channel").agg(
        F.sum("units").cast("bigint").alias("total_sales"), F.sum("revenue").cast("decimal(18,2)").alias("total_revenue")
    )
    growth = growth_by_lag(sums.select("date", lag.alias("lag"), "units"), last["newest"], last["longest"] or 0)
    # What is still to come from each lag on; there is a row for every lag, so no more than days in the calendar.
    to_come = growth.select("lag", F.product("growth").over(Window.orderBy(F.desc("lag"))).alias("factor"))
    ages = totals.select("date").distinct().withColumn("lag", F.greatest(F.datediff(F.lit(last["newest"]), "date"), F.lit(0)))
    factors = ages.join(to_come, "lag").select("date", "factor")
    found = totals.join(factors, "date", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    return found.select(
        "date",
        "channel",
        "total_sales",
        "total_revenue",
        "factor",
        (F.col("total_sales") * F.col("factor")).alias("expected_sales"),
        (F.col("total_revenue").cast("double") * F.col("factor")).alias("expected_revenue"),
    )


def revenue_change_drivers(staged: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Per channel, revenue of the week up to a day and of the week before, and what made the difference.

    For products sold in both weeks: volume_effect, the change in units at the old price, and price_effect, the change in
    price on the new units. new_products and lost_products are the revenue of products sold in one week only.
    """
    day = resolve_day(staged, day)
    age = F.datediff(F.lit(day), "date")
    rows = staging_repair(staged.where(age.between(0, 13))).withColumn("_now", age < 7)

    def of(now: bool, column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_now") == now, F.col(column))), F.lit(0))

    products = rows.groupBy("channel", "product_id").agg(
        of(False, "quantity").alias("units_before"),
        of(True, "quantity").alias("units_now"),
        of(False, "total_revenue").alias("before"),
        of(True, "total_revenue").alias("now"),
    )
    both = (F.col("units_before") != 0) & (F.col("units_now") != 0)
    price_before = F.col("before").cast("double") / F.col("units_before")
    price_now = F.col("now").cast("double") / F.col("units_now")

    def added(value: F.Column, where: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0))

    return products.groupBy("channel").agg(
        F.sum("before").cast("decimal(18,2)").alias("revenue_before"),
        F.sum("now").cast("decimal(18,2)").alias("revenue_now"),
        added((F.col("units_now") - F.col("units_before")) * price_before, both).cast("double").alias("volume_effect"),
        added((price_now - price_before) * F.col("units_now"), both).cast("double").alias("price_effect"),
        added(F.col("now"), ~both).cast("decimal(18,2)").alias("new_products"),
        added(-F.col("before"), ~both).cast("decimal(18,2)").alias("lost_products"),
    )
