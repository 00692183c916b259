"""Cleaning one landed batch: parse, drop repeats, quarantine invalid rows, fence outliers.

The order matters and is fixed: required columns are checked, the three typed fields are
parsed, repeated rows are dropped (on parsed values, so '2' equals '2.0'), the rows breaking
a rule are split off as rejects, and only then is the quantity fence computed over all the
remaining rows of the batch, across channels and days.

Everything is a DataFrame transformation.  The only value brought to the driver is the
one-row fence (count and two quartiles), which becomes a literal in the outlier filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.fields import is_missing, null_if_missing, parse_decimal, parse_timestamp
from ledgerline.schemas import (
    CLEAN_COLUMNS,
    EXTRAS_COL,
    IQR_MULTIPLIER,
    MIN_FENCE_ROWS,
    PARSED_COLUMNS,
    REQUIRED_COLUMNS,
    SALE_FIELDS,
)

# Internal helper columns carried next to the parsed fields.
LINE_COL = "_line_no"
COPIES_COL = "_copies"
INVALID_COL = "_invalid"
REASONS_COL = "_reasons"

# The most landed rows that one task groups; they take some 300 MB of its memory.
PARTITION_ROWS = 500_000

# The rules a row can break, in the order reasons are listed.
REJECT_RULES = [
    "timestamp_missing",
    "timestamp_unparsed",
    "product_missing",
    "channel_missing",
    "quantity_missing",
    "quantity_unparsed",
    "quantity_not_positive",
    "price_missing",
    "price_unparsed",
    "price_negative",
]


def require_columns(df: DataFrame, names: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Raise ValueError naming every required column the batch lacks (names are case-sensitive)."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    return df


def batch_from_sale_rows(sale_rows: DataFrame) -> DataFrame:
    """A landed batch from rows already split into fields: the file name becomes source_file."""
    return landed_batch(sale_rows, source_col="file_name", line_col="line_no")


def landed_batch(
    raw: DataFrame,
    source_col: str = "_source_file",
    line_col: str | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Select the sale fields of a raw batch with a source_file column; absent optional fields are null.

    line_col, when given, orders the lines of a file; it only decides which copy of a repeat
    speaks for the group and is never part of any key.  carry names further columns kept as
    they are (such as the time a file landed, which a stream keys its watermark on).
    """
    require_columns(raw)
    cols = [F.col(source_col).alias("source_file")]
    for c in SALE_FIELDS:
        cols.append(F.col(c).cast("string").alias(c) if c in raw.columns else F.lit(None).cast("string").alias(c))
    if line_col is not None:
        cols.append(F.col(line_col).alias(LINE_COL))
    cols += [F.col(c) for c in carry]
    return raw.select(*cols)


def reject_reasons_expr(ts: Column, product: Column, channel: Column, qty: Column, price: Column) -> Column:
    """Array of the rule names a row breaks, in REJECT_RULES order, from its raw text fields."""
    pq, pp = parse_decimal(qty), parse_decimal(price)
    checks = [
        is_missing(ts),
        ~is_missing(ts) & parse_timestamp(ts).isNull(),
        is_missing(product),
        is_missing(channel),
        is_missing(qty),
        ~is_missing(qty) & pq.isNull(),
        F.coalesce(pq <= 0, F.lit(False)),
        is_missing(price),
        ~is_missing(price) & pp.isNull(),
        F.coalesce(pp < 0, F.lit(False)),
    ]
    flagged = F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, REJECT_RULES)])
    return F.filter(flagged, lambda x: x.isNotNull())


def typed_fields() -> list[Column]:
    """The sale fields of a landed row as typed values."""
    return [
        parse_timestamp("timestamp").alias("timestamp"),
        null_if_missing("product_id").alias("product_id"),
        null_if_missing("channel").alias("channel"),
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("price_per_unit").alias("price_per_unit"),
        null_if_missing("store_id").alias("store_id"),
        null_if_missing("note").alias("note"),
    ]


def parse_fields(batch: DataFrame, with_reasons: bool = False) -> DataFrame:
    """Typed fields: timestamp as timestamp_ntz, quantity and price as double, keys as typed.

    A missing token becomes null in every field.  Keys are never trimmed or re-cased.  Columns
    other than source_file and the sale fields are carried through unchanged.
    """
    extra = [c for c in batch.columns if c not in ("source_file", *SALE_FIELDS)]
    cols = [F.col("source_file"), *typed_fields()]
    if with_reasons:
        cols.append(
            reject_reasons_expr(
                F.col("timestamp"), F.col("product_id"), F.col("channel"), F.col("quantity"), F.col("price_per_unit")
            ).alias(REASONS_COL)
        )
    return batch.select(*cols, *extra)


def invalid_mask() -> Column:
    """True for a parsed row missing one of the five fields, with quantity <= 0 or price < 0; never null."""
    missing = None
    for c in REQUIRED_COLUMNS:
        m = F.col(c).isNull()
        missing = m if missing is None else missing | m
    return missing | F.coalesce((F.col("quantity") <= 0) | (F.col("price_per_unit") < 0), F.lit(False))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """How many partitions to deal so many landed rows over: more rows make more partitions, not larger ones."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // PARTITION_ROWS))


def dealt_by_sale(parsed: DataFrame, rows: int) -> DataFrame:
    """The rows with equal ones in one partition, so that grouping them by all fields needs no further shuffle.

    rows is how many there are. Grouping holds a whole partition in memory, so their number sets that of the partitions.

    Few rows repeat, so grouping them before the shuffle would hold nearly all rows of an input split in
    memory and save little.  Numbers are left out, since Spark rewrites them when it groups by them.
    """
    count = partitions_for(parsed.sparkSession, rows)
    return parsed.repartition(count, "source_file", "timestamp", "product_id", "channel", "store_id", "note")


def dedup(parsed: DataFrame, rows: int) -> DataFrame:
    """One row per group of rows equal in every parsed field (nulls equal), with its copy count.

    Where the batch carries the text of its files' further columns, that must be equal as well.
    line numbers never take part in the key; when present, the first line of the group keeps
    its helper columns (such as reject reasons).  All rows are shuffled once (see dealt_by_sale).
    """
    keys = [c for c in parsed.columns if c in PARSED_COLUMNS or c == EXTRAS_COL]
    carried = [c for c in parsed.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias(COPIES_COL)]
    if LINE_COL in parsed.columns:
        aggs.append(F.min(LINE_COL).alias(LINE_COL))
        aggs += [F.min_by(c, LINE_COL).alias(c) for c in carried if c != LINE_COL]
    else:
        aggs += [F.first(c).alias(c) for c in carried]
    return dealt_by_sale(parsed, rows).groupBy(*keys).agg(*aggs)


@dataclass(frozen=True)
class FenceStats:
    """Quartiles and upper fence of the valid quantities of one batch."""

    n: int
    q1: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + IQR_MULTIPLIER * self.iqr

    @property
    def applies(self) -> bool:
        return self.n >= MIN_FENCE_ROWS

    @property
    def fence(self) -> float | None:
        """The fence rows are filtered with, or None when the batch is too small to fence."""
        return self.upper if self.applies else None


def quantity_counts(valid: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct quantity (and key), combined map-side: what quartiles are taken from."""
    return valid.groupBy(*keys, "quantity").agg(F.count(F.lit(1)).alias("rows"))


def exact_quartiles(counts: DataFrame, *keys: str) -> DataFrame:
    """n, q1 and q3 per key from quantity_counts, interpolated at p(n - 1); one row if there are no keys.

    Quantities are positive, so they are first counted in steps of their logarithm, of which there are
    under half a million however many rows there are. Only values in the steps that hold a quartile are put in order.
    """
    counts = counts.withColumn("_step", F.floor(F.log("quantity") * 256))
    in_order = Window.partitionBy(*keys).orderBy("_step")
    steps = counts.groupBy(*keys, "_step").agg(F.sum("rows").alias("_rows"))
    steps = steps.withColumn("_before", F.sum("_rows").over(in_order) - F.col("_rows"))
    steps = steps.withColumn("n", F.sum("_rows").over(Window.partitionBy(*keys)))

    def place(p: float) -> Column:
        return p * (F.col("n") - 1)

    def holds(p: float) -> Column:
        return (F.col("_before") <= F.ceil(place(p))) & (F.col("_before") + F.col("_rows") > F.floor(place(p)))

    near = steps.where(holds(0.25) | holds(0.75)).select(*keys, "_step", "_before", "n")
    within = Window.partitionBy(*keys, "_step").orderBy("quantity")
    ranked = counts.join(near, [*keys, "_step"]).withColumn("_until", F.col("_before") + F.sum("rows").over(within))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_until") > rank) & (F.col("_until") - F.col("rows") <= rank), F.col("quantity")))

    found = ranked.groupBy(*keys).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        *[value_at(f(place(p))).alias(f"_{f.__name__}{p}") for p in (0.25, 0.75) for f in (F.floor, F.ceil)],
    )

    def between(p: float) -> Column:
        low, high = F.col(f"`_floor{p}`"), F.col(f"`_ceil{p}`")
        return low + (place(p) - F.floor(place(p))) * (high - low)

    return found.select(*keys, "n", between(0.25).alias("q1"), between(0.75).alias("q3"))


def with_fence(quartiles: DataFrame) -> DataFrame:
    """Adds iqr and upper, the fence."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("iqr", iqr).withColumn("upper", F.col("q3") + F.lit(IQR_MULTIPLIER) * iqr)


def fence_stats_frame(valid: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row: n, q1, q3, iqr, upper of quantity.

    The approximate form uses percentile_approx, whose rank error is at most n / accuracy.
    """
    if not approximate:
        return with_fence(exact_quartiles(quantity_counts(valid)))
    near = F.percentile_approx("quantity", [0.25, 0.75], accuracy).alias("_q")
    quartiles = [F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("q1", "q3"))]
    return with_fence(valid.agg(F.count("quantity").alias("n"), near).select("n", *quartiles))


def fence_stats(valid: DataFrame, approximate: bool = False) -> FenceStats:
    row = fence_stats_frame(valid, approximate).first()
    return FenceStats(int(row["n"]), row["q1"], row["q3"])


def above_fence(fence: float | None) -> Column:
    """True for rows the fence drops: quantity strictly above it (never when there is no fence)."""
    if fence is None:
        return F.lit(False)
    return F.col("quantity") > F.lit(float(fence))


def derive_revenue_and_date(df: DataFrame) -> DataFrame:
    """total_revenue = quantity x price before any rounding; date = calendar day of timestamp."""
    return df.withColumn("total_revenue", F.col("quantity") * F.col("price_per_unit")).withColumn(
        "date", F.to_date("timestamp")
    )


def row_counts(flagged: DataFrame, above: Column, *keys: str, with_files: bool = False) -> DataFrame:
    """Input, repeat, invalid, outlier and clean row counts of flagged sales; above marks quantities over the fence."""
    outlier = ~F.col(INVALID_COL) & above
    aggs = [F.count_distinct("source_file").alias("files")] if with_files else []
    aggs += [
        F.sum(COPIES_COL).cast("bigint").alias("input_rows"),
        (F.sum(COPIES_COL) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col(INVALID_COL)).alias("invalid_rows"),
        F.count_if(outlier).alias("outlier_rows"),
        F.count_if(~F.col(INVALID_COL) & ~outlier).alias("clean_rows"),
    ]
    out = flagged.groupBy(*keys).agg(*aggs) if keys else flagged.agg(*aggs)
    return out.na.fill(0, ["input_rows", "duplicate_rows", "invalid_rows", "outlier_rows", "clean_rows"])


class CleanRun:
    """The cleaning of one batch, with each intermediate result as a DataFrame.

    The deduplicated, flagged batch is persisted once, since the fence, the rejects, the clean
    rows and the counts are separate actions over it.  rows is how many rows the batch has at most;
    without it they are counted, which is quick only for a batch read straight from a table.
    """

    def __init__(
        self,
        batch: DataFrame,
        approximate_fence: bool = False,
        with_reasons: bool = False,
        persist: bool = True,
        rows: int | None = None,
    ):
        self.batch = batch
        self.approximate_fence = approximate_fence
        rows = batch.count() if rows is None else rows
        flagged = dedup(parse_fields(batch, with_reasons), rows).withColumn(INVALID_COL, invalid_mask())
        self.flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK) if persist else flagged

    def _public(self, df: DataFrame, extra: list[str] | None = None) -> DataFrame:
        return df.select(*PARSED_COLUMNS, *(extra or []))

    @property
    def deduplicated(self) -> DataFrame:
        return self._public(self.flagged)

    @property
    def valid(self) -> DataFrame:
        return self.flagged.where(~F.col(INVALID_COL))

    @property
    def rejects(self) -> DataFrame:
        """Rejected rows with their parsed values; a missing or unparsed field is null."""
        return self._public(self.flagged.where(F.col(INVALID_COL)))

    @cached_property
    def stats(self) -> FenceStats:
        return fence_stats(self.valid, self.approximate_fence)

    @property
    def outliers(self) -> DataFrame:
        return self._public(self.valid.where(above_fence(self.stats.fence)))

    @property
    def kept(self) -> DataFrame:
        return self.valid.where(~above_fence(self.stats.fence))

    @property
    def clean(self) -> DataFrame:
        return derive_revenue_and_date(self._public(self.kept)).select(*CLEAN_COLUMNS)

    def counts_by(self, *keys: str, with_files: bool = False) -> DataFrame:
        """Input, repeat, invalid, outlier and clean row counts, optionally per key column."""
        return row_counts(self.flagged, above_fence(self.stats.fence), *keys, with_files=with_files)

    def run_counts(self) -> DataFrame:
        """One row: files, input_rows, duplicate_rows, invalid_rows, outlier_rows, clean_rows, fence."""
        counts = self.counts_by(with_files=True)
        return counts.withColumn("fence", F.lit(self.stats.fence).cast("double"))

    def unpersist(self) -> None:
        self.flagged.unpersist()


def clean_sales(batch: DataFrame) -> DataFrame:
    """The clean sale rows of one landed batch (see CleanRun)."""
    return CleanRun(batch).clean
