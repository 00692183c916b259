"""Deliveries of landed files: files sent again under another name, and rejects worth recovering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.fields import null_if_missing, parse_decimal, parse_timestamp, plain_amount
from ledgerline.operators.cleaning import (
    FenceStats,
    above_fence,
    batch_from_sale_rows,
    dealt_by_sale,
    derive_revenue_and_date,
    invalid_mask,
    parse_fields,
    partitions_for,
)
from ledgerline.schemas import CLEAN_COLUMNS, PARSED_COLUMNS
from ledgerline.session import shared_work_root


def _sale() -> Column:
    """The parsed fields of a landed row as one value; rows that cleaning would reject have one too.

    Quantity and price are given as text, the same for equal numbers. Spark rewrites numbers when it joins on
    them, and would then shuffle sales again that are already in the right partition.
    """
    text = {c: (parse_decimal(c) + F.lit(0.0)).cast("string").alias(c) for c in ("quantity", "price_per_unit")}  # -0 + 0 = 0
    others = [null_if_missing(c).alias(c) for c in ("product_id", "channel", "store_id", "note")]
    return F.struct(parse_timestamp("timestamp").alias("timestamp"), *others, *text.values())


def _file_sales(sale_rows: DataFrame) -> DataFrame:
    """The sale of each landed row with its file."""
    return sale_rows.select("file_name", _sale().alias("sale"))


def resent_files(delivery: DataFrame, earlier: DataFrame) -> DataFrame:
    """For each delivered file, the earlier file that holds most of its sales.

    Columns: file_name, sales (distinct ones), earlier_file (ties go to the smallest name, null if no file
    holds any), shared (how many that file holds) and resent (more than half). Line order, repeated lines
    and the way a number is written make no difference.
    """
    count = partitions_for(delivery.sparkSession, delivery.count() + earlier.count())
    # Equal sales of both sides meet in one partition, so that this is the only shuffle of all rows.
    new, old = (_file_sales(rows).repartition(count, "sale").distinct() for rows in (delivery, earlier))
    old = old.withColumnRenamed("file_name", "earlier_file")
    sales = new.groupBy("file_name").agg(F.count(F.lit(1)).alias("sales"))
    shared = new.join(old, "sale").groupBy("file_name", "earlier_file").agg(F.count(F.lit(1)).alias("shared"))
    most = shared.groupBy("file_name").agg(F.min(F.struct((-F.col("shared")).alias("less"), "earlier_file")).alias("_most"))
    return sales.join(most, "file_name", "left").select(
        "file_name",
        "sales",
        F.col("_most.earlier_file").alias("earlier_file"),
        F.coalesce(-F.col("_most.less"), F.lit(0)).cast("bigint").alias("shared"),
        F.coalesce(-F.col("_most.less") * 2 > F.col("sales"), F.lit(False)).alias("resent"),
    )


def without_resent_sales(delivery: DataFrame, earlier: DataFrame, resent: DataFrame) -> DataFrame:
    """The delivered rows, less those of a resent file whose sale its earlier file holds."""
    again = resent.where("resent").select("file_name", "earlier_file")
    rows = delivery.withColumn("_sale", _sale()).join(again, "file_name", "left")
    repeated = earlier.join(again.select(F.col("earlier_file").alias("file_name")), "file_name", "left_semi")
    held = _file_sales(repeated).distinct().select(F.col("file_name").alias("earlier_file"), F.col("sale").alias("_sale"))
    return rows.join(held, ["earlier_file", "_sale"], "left_anti").select(*delivery.columns)


def recover_rejects(sale_rows: DataFrame, fence: FenceStats) -> tuple[DataFrame, DataFrame]:
    """Sales rejected only for a dollar sign, thousands commas or spaces around a number, and the other rejects.

    fence holds the quartiles of the batch as landed; recovered quantities above it stay with the other rejects.
    A sale that some row of the same file gives in plain numbers isn't a reject. Both results have parsed
    values as now read; the recovered sales also have their revenue and day.
    """
    plain = parse_decimal("quantity").isNotNull() & parse_decimal("price_per_unit").isNotNull()
    amounts = {c: plain_amount(c) for c in ("quantity", "price_per_unit")}
    read = batch_from_sale_rows(sale_rows).withColumn("_plain", plain).withColumns(amounts)
    sales = dealt_by_sale(parse_fields(read), sale_rows.count()).groupBy(*PARSED_COLUMNS).agg(F.max("_plain").alias("_plain"))
    shared_work_root(sale_rows.sparkSession)  # so that there is a folder for checkpoints
    rejected = sales.where(~F.col("_plain") | invalid_mask()).checkpoint()  # few rows, read for both results
    lost = invalid_mask() | above_fence(fence.fence)
    recovered = derive_revenue_and_date(rejected.where(~lost)).select(*CLEAN_COLUMNS)
    return recovered, rejected.where(lost).select(*PARSED_COLUMNS)
