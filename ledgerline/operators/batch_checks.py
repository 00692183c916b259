"""Diagnostics over one landed batch: parsing, repeats, rejects, fences and key spelling.

They share the cleaning rules of ``ledgerline.operators.cleaning`` and add no rule of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fields import normal_key, parse_decimal, parse_timestamp, timestamp_format, utc_micros
from ledgerline.operators.cleaning import (
    COPIES_COL,
    INVALID_COL,
    LINE_COL,
    REASONS_COL,
    CleanRun,
    exact_quartiles,
    fence_stats_frame,
    quantity_counts,
    with_fence,
)
from ledgerline.operators.history import late_rows
from ledgerline.schemas import MIN_FENCE_ROWS, PARSED_COLUMNS


def parse_sale_fields(sale_rows: DataFrame) -> DataFrame:
    """Each landed row with its timestamp, quantity and price parsed (null where they do not parse)."""
    return sale_rows.select(
        "file_name",
        "line_no",
        parse_timestamp("timestamp").alias("ts"),
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("price_per_unit").alias("price_per_unit"),
    )


def dedup_sales_rows(run: CleanRun) -> DataFrame:
    """One row per group of repeated landed rows, in parsed form, before validation."""
    return run.deduplicated.select(
        F.col("source_file").alias("file_name"),
        F.col("timestamp").alias("ts"),
        "product_id",
        "channel",
        "quantity",
        "price_per_unit",
        "store_id",
        "note",
    )


def duplicate_groups(run: CleanRun) -> DataFrame:
    """Repeat groups with more than one row: file_name, first_line, copies."""
    return run.flagged.where(F.col(COPIES_COL) > 1).select(
        F.col("source_file").alias("file_name"),
        F.col(LINE_COL).alias("first_line"),
        F.col(COPIES_COL).alias("copies"),
    )


def cross_file_repeats(run: CleanRun) -> DataFrame:
    """Sales (same product, channel, time, quantity, price) present in two or more files.

    Distinct (sale, file) pairs are formed first (a map-side-combined aggregate), so each
    group lists only its distinct files: however many copies of a sale landed, its list is
    bounded by the number of files in the batch.
    """
    sale = ["product_id", "channel", "timestamp", "quantity", "price_per_unit"]
    pairs = run.flagged.select(*sale, "source_file").distinct()
    return (
        pairs.groupBy(*sale)
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("source_file")).alias("file_names"))
        .where(F.col("files") >= 2)
        .select(
            "product_id",
            "channel",
            F.col("timestamp").alias("ts"),
            "quantity",
            "price_per_unit",
            "files",
            "file_names",
        )
    )


def reject_reasons(run: CleanRun) -> DataFrame:
    """Each rejected deduplicated row with the list of rules it broke (run built with_reasons)."""
    return run.flagged.where(F.col(INVALID_COL)).select(*PARSED_COLUMNS, F.col(REASONS_COL).alias("reasons"))


def reject_reason_counts(run: CleanRun) -> DataFrame:
    """Rejected rows per file and broken rule; a row breaking two rules counts under both."""
    return (
        reject_reasons(run)
        .select(F.col("source_file").alias("file_name"), F.explode("reasons").alias("reason"))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def invalid_share_by_file(run: CleanRun) -> DataFrame:
    """Per file: deduplicated rows, rejected rows and their share."""
    return (
        run.flagged.groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(INVALID_COL)).alias("rejected"))
        .withColumn("share", (F.col("rejected") / F.col("rows")).cast("double"))
    )


def timestamp_format_counts(sale_rows: DataFrame) -> DataFrame:
    """Landed rows per file and timestamp layout (month_first, iso, missing, unparsed); repeats count."""
    return (
        sale_rows.groupBy("file_name", timestamp_format("timestamp").alias("format"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quantity_fence_stats(run: CleanRun, approximate: bool = False) -> DataFrame:
    """n, q1, q3, iqr and upper of the batch's valid quantities (one row)."""
    return fence_stats_frame(run.valid, approximate)


def channel_quantity_fences(run: CleanRun) -> DataFrame:
    """Quartiles and fence per exact channel, and how many of its rows exceed its own fence."""
    counts = quantity_counts(run.valid, "channel")
    stats = with_fence(exact_quartiles(counts, "channel"))
    above = (F.col("n") >= MIN_FENCE_ROWS) & (F.col("quantity") > F.col("upper"))
    dropped = (
        counts.join(stats.select("channel", "n", "upper"), "channel")
        .groupBy("channel")
        .agg(F.sum(F.when(above, F.col("rows")).otherwise(0)).alias("dropped"))
    )
    return stats.join(dropped, "channel").select("channel", "n", "q1", "q3", "iqr", "upper", "dropped")


def key_variants(clean: DataFrame) -> DataFrame:
    """Channel and product codes that differ only by surrounding white space or case.

    One row per (column, exact value) whose normal form (trimmed, U+00A0 included, lower-cased)
    is shared by two or more exact values, with the clean row count of that exact value.
    """
    values = clean.select(F.lit("channel").alias("column"), F.col("channel").alias("value")).unionByName(
        clean.select(F.lit("product_id").alias("column"), F.col("product_id").alias("value"))
    )
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).withColumn("normal", normal_key("value"))
    shared = counts.groupBy("column", "normal").agg(F.count(F.lit(1)).alias("_values")).where(F.col("_values") >= 2)
    return counts.join(shared.select("column", "normal"), ["column", "normal"]).select("column", "normal", "value", "rows")


def late_sales(clean: DataFrame) -> DataFrame:
    """Clean rows dated before the latest date of their own file, with days_late."""
    return late_rows(clean, ["source_file", "timestamp", "product_id", "channel", "date"])


def file_landing_delay(sale_rows: DataFrame) -> DataFrame:
    """Per landed file: when it landed, its first and last parsed sale time, and the delay in hours.

    The delay runs from the file's last sale to its landing, with sale times read as UTC;
    rows whose time does not parse are left out of first_sale and last_sale.  One hash
    aggregate per file, combined map-side.
    """
    ts = parse_timestamp("timestamp")
    per_file = sale_rows.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.min(ts).alias("first_sale"),
        F.max(ts).alias("last_sale"),
        F.count(ts).alias("timed_rows"),
    )
    delay = (F.unix_micros("file_modified") - utc_micros(F.col("last_sale"))) / F.lit(3_600_000_000.0)
    return per_file.select("file_name", "file_modified", "first_sale", "last_sale", "timed_rows", delay.alias("delay_hours"))
