"""Checks and repairs over the staging history and the reporting table.

Per-file and per-content lookups are done as an aggregate (combined map-side) joined back
to the rows; the aggregate has one row per file or per distinct content, so a file or a
group of copies holding a large share of the rows never gathers in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.fields import normal_key, trim_white_space, utc_day
from ledgerline.operators.reports import backfill_daily, latest_date

# Columns that make up a staged sale's content: everything but the row id and load time.
STAGED_CONTENT = [
    "timestamp",
    "product_id",
    "channel",
    "quantity",
    "price_per_unit",
    "total_revenue",
    "date",
    "source_file",
]


# Above every row id, so that a load time times this plus an id sorts by time, then id.
ID_RANGE = Decimal(10**19)
# Stands for an unknown load time, which counts as the earliest.
NO_LOAD_TIME = -(10**17)


def late_rows(df: DataFrame, extra: list[str]) -> DataFrame:
    """Rows dated before the latest date of their own source_file, with days_late."""
    rows = df.where(F.col("source_file").isNotNull())
    latest = rows.groupBy("source_file").agg(F.max("date").alias("_latest"))
    return (
        rows.join(latest, "source_file")
        .where(F.col("date") < F.col("_latest"))
        .select(*extra, F.datediff("_latest", "date").cast("int").alias("days_late"))
    )


def staged_late_rows(staged: DataFrame) -> DataFrame:
    """Staged rows dated before the latest day of their source file: id, source_file, date, days_late."""
    return late_rows(staged, ["id", "source_file", "date"])


def _first_loads(staged: DataFrame) -> DataFrame:
    """One row per equal content (nulls equal): first_id and first_created_at of the earliest load, and copies.

    Load time and id are packed into one decimal, whose minimum Spark keeps in a hash aggregate
    combined map-side.  However many copies of one sale were loaded, each task sends one row for it.
    """
    loaded = F.coalesce(F.unix_micros("created_at"), F.lit(NO_LOAD_TIME))
    packed = loaded.cast("decimal(18,0)") * F.lit(ID_RANGE) + F.col("id").cast("decimal(19,0)")
    first = staged.groupBy(*STAGED_CONTENT).agg(
        F.min(packed.cast("decimal(38,0)")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    loaded = F.floor(F.col("_first") / F.lit(ID_RANGE)).cast("long")
    return first.select(
        *STAGED_CONTENT,
        F.pmod("_first", F.lit(ID_RANGE)).cast("long").alias("first_id"),
        F.timestamp_micros(F.nullif(loaded, F.lit(NO_LOAD_TIME))).alias("first_created_at"),
        "copies",
    )


def staging_rerun_repeats(staged: DataFrame) -> DataFrame:
    """Rows a repeated run loaded again: id and the id of the row that is kept.

    The rows are joined back to the per-content first load on null-safe equality.  The
    aggregate side has one row per repeated content, so adaptive execution can split a partition that
    a heavily repeated sale makes large and copy the matching aggregate rows to each split.
    """
    repeated = _first_loads(staged).where(F.col("copies") > 1)
    first = repeated.select(*[F.col(c).alias(f"_f_{c}") for c in STAGED_CONTENT], "first_id")
    same = [staged[c].eqNullSafe(first[f"_f_{c}"]) for c in STAGED_CONTENT]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return staged.join(first, cond).where(F.col("id") != F.col("first_id")).select("id", "first_id")


def staging_repair(staged: DataFrame) -> DataFrame:
    """Staging with repeated loads removed: one row per equal content, the earliest load kept.

    The aggregate itself is the answer (content plus the first load's id and created_at), so
    no join back to the rows is needed.
    """
    kept = _first_loads(staged)
    picked = {"id": F.col("first_id"), "created_at": F.col("first_created_at")}
    return kept.select(*[picked.get(c, F.col(c)).alias(c) for c in staged.columns])


def key_spellings(staged: DataFrame, column: str) -> DataFrame:
    """(value, spelling) for each value of a key column that should be spelt otherwise.

    Values that agree but for case and outer white space are one key. It is spelt, without that white space,
    as on most staged rows; on ties, the first spelling by code point counts.
    """
    counts = staged.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_trimmed", trim_white_space("value"))
    spelt = counts.groupBy("_trimmed").agg((-F.sum("_rows")).alias("_order")).withColumn("_key", F.lower("_trimmed"))
    best = spelt.groupBy("_key").agg(F.min(F.struct("_order", "_trimmed"))["_trimmed"].alias("spelling"))
    named = counts.withColumn("_key", F.lower("_trimmed")).join(best, "_key")
    return named.where(F.col("value") != F.col("spelling")).select("value", "spelling")


def respell(staged: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """Every staged row, with the key column spelt as key_spellings says.

    Only values that change are in the join, so the many rows of a well-spelt key match nothing.
    """
    new = spellings.select(F.col("value").alias(column), F.col("spelling").alias("_spelling"))
    joined = staged.join(new, column, "left").withColumn(column, F.coalesce("_spelling", column))
    return joined.select(*staged.columns)


def report_completeness(staged: DataFrame) -> DataFrame:
    """How much of each day's channel totals was there after each load day that added to them.

    Batches loaded twice count once. loaded_on is the UTC day of created_at; totals are those of all rows
    loaded up to it, and share is their part of the units loaded so far in all (null if those are 0).
    """
    loads = (
        staging_repair(staged)
        .groupBy("date", "channel", utc_day("created_at").alias("loaded_on"))
        .agg(F.sum("quantity").alias("_units"), F.sum("total_revenue").alias("_revenue"))
    )
    everything = Window.partitionBy("date", "channel")
    so_far = everything.orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    units = F.sum("_units").over(so_far)
    return loads.select(
        "date",
        "channel",
        "loaded_on",
        units.cast("bigint").alias("total_sales"),
        F.sum("_revenue").over(so_far).cast("decimal(18,2)").alias("total_revenue"),
        (units.cast("double") / F.nullif(F.sum("_units").over(everything), F.lit(0))).alias("share"),
    )


def latest_staged_day(staged: DataFrame) -> DataFrame:
    """The greatest staged date and the number of rows on it; no row for empty staging.

    The day is resolved first (one small aggregate) and then filtered on as a literal, so on
    a date-partitioned table only that day's partition is read.
    """
    day = latest_date(staged)
    on_latest = staged.where(F.lit(False)) if day is None else staged.where(F.col("date") == F.lit(day))
    return on_latest.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def recomputed_reporting(staged: DataFrame) -> DataFrame:
    """Per (report_date, exact channel): totals recomputed from the whole staging history."""
    return backfill_daily(staged).withColumnRenamed("date", "report_date")


def reporting_drift(staged: DataFrame, reporting: DataFrame) -> DataFrame:
    """Keys where the stored reporting totals and the staged history disagree or one side is absent."""
    staged_totals = recomputed_reporting(staged).select(
        "report_date",
        "channel",
        F.col("total_sales").alias("staged_sales"),
        F.col("total_revenue").alias("staged_revenue"),
        F.lit(True).alias("_staged"),
    )
    stored = reporting.select(
        "report_date",
        "channel",
        F.col("total_sales").cast("bigint").alias("stored_sales"),
        F.col("total_revenue").cast("decimal(18,2)").alias("stored_revenue"),
        F.lit(True).alias("_stored"),
    )
    both = stored.join(staged_totals, ["report_date", "channel"], "full_outer")
    status = (
        F.when(F.col("_stored").isNull(), F.lit("unreported"))
        .when(F.col("_staged").isNull(), F.lit("not_staged"))
        .when(
            ~F.col("stored_sales").eqNullSafe(F.col("staged_sales"))
            | ~F.col("stored_revenue").eqNullSafe(F.col("staged_revenue")),
            F.lit("differs"),
        )
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("report_date", "channel", "stored_sales", "stored_revenue", "staged_sales", "staged_revenue", "status")
    )


def channel_day_gaps(staged: DataFrame) -> DataFrame:
    """Runs of days with no staged row for a channel, between its first and last staged day.

    Channels are compared by their normal key (white space trimmed, lower case), so a padded
    or re-cased spelling on some days neither hides nor invents a gap.  Each channel's
    distinct days are ordered by a window over that channel alone (one row per day), and a
    gap is any step to the next staged day longer than one day.
    """
    days = staged.select(normal_key("channel").alias("channel"), "date").distinct()
    nxt = days.withColumn("_next", F.lead("date").over(Window.partitionBy("channel").orderBy("date")))
    return nxt.where(F.datediff("_next", "date") > 1).select(
        "channel",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).cast("bigint").alias("missing_days"),
    )


def product_price_changes(staged: DataFrame) -> DataFrame:
    """Days a product sold at more than one unit price, or at other prices than its last staged day.

    One aggregate per (product, day) gives the day's lowest and highest price and the number of
    distinct prices; a window over each product's days (one row per staged day, so bounded by
    the calendar however much the product sells) brings in the previous staged day's range.
    Catches mistyped prices and price changes that the channel totals hide.
    """
    daily = staged.groupBy("product_id", "date").agg(
        F.min("price_per_unit").alias("min_price"),
        F.max("price_per_unit").alias("max_price"),
        F.count_distinct("price_per_unit").alias("prices"),
    )
    by_day = Window.partitionBy("product_id").orderBy("date")
    with_prev = daily.select(
        "*",
        F.lag("date").over(by_day).alias("prev_date"),
        F.lag("min_price").over(by_day).alias("prev_min_price"),
        F.lag("max_price").over(by_day).alias("prev_max_price"),
    )
    changed = F.col("prev_date").isNotNull() & (
        (F.col("min_price") != F.col("prev_min_price")) | (F.col("max_price") != F.col("prev_max_price"))
    )
    return with_prev.where((F.col("prices") > 1) | changed).select(
        "product_id",
        "date",
        "min_price",
        "max_price",
        F.col("prices").cast("bigint").alias("prices"),
        "prev_date",
        "prev_min_price",
        "prev_max_price",
    )
