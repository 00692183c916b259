"""Next-day unit forecasts per channel from the staged daily history.

For each exact channel, its daily units over all staged days are fitted
with an ordinary least-squares line (day offset against units) using Spark's regr_*
aggregates; the forecast is that line one day after the latest staged day, floored at zero.
A channel with a single day forecasts that day's units.  The work is two
aggregates: one per (channel, day), then one per channel over those daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.reports import latest_date


def forecast_channel_units(staged: DataFrame) -> DataFrame:
    """channel, forecast_date, forecast_units, days_used, slope, mean_units."""
    last = latest_date(staged)
    last_col = F.lit(last).cast("date")
    daily = staged.groupBy("channel", "date").agg(F.sum("quantity").cast("double").alias("units"))
    fitted = daily.withColumn("x", F.datediff("date", last_col).cast("double")).groupBy("channel").agg(
        F.count(F.lit(1)).alias("days_used"),
        F.regr_slope("units", "x").alias("slope"),
        F.regr_intercept("units", "x").alias("intercept"),
        F.avg("units").alias("mean_units"),
        F.max_by("units", "x").alias("last_units"),
    )
    line = F.col("intercept") + F.col("slope") * F.lit(1.0)
    forecast = F.when(F.col("days_used") < 2, F.col("last_units")).otherwise(F.coalesce(line, F.col("mean_units")))
    return fitted.select(
        "channel",
        F.date_add(last_col, 1).alias("forecast_date"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
        F.col("days_used").cast("bigint").alias("days_used"),
        F.coalesce("slope", F.lit(0.0)).alias("slope"),
        "mean_units",
    )
