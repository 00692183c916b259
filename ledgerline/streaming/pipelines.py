"""Streaming jobs over landed rows and landing lines.

``start_classified`` parses every landed row, drops repeats and flags the rows that break a rule.
A repeat may arrive at any time: the digests of all sales seen so far are kept in a state store on
disk (RocksDB), so no row is dropped for being late, nothing grows in memory and no batch reads
earlier output.  With an hourly sink, it also adds up the units and revenue of each micro-batch's
new valid rows per hour and channel.  Hours far behind the newest sale are marked as settled; this
mark is worked out from the stored sums and isn't Spark's own watermark.

``RunCountsLog`` logs how many rows each micro-batch brought, repeated, rejected and kept.

``start_file_row_counts`` counts every landed row per file (repeats included), and
``start_landing_ingest`` runs the full cleaning and loading job on each micro-batch of landing
lines.  Jobs that write with ``foreachBatch`` name each output after the batch id and replace
it when a batch is retried, so a retried batch writes the same result again instead of twice.

Outlier fences need a whole batch, so the row pipeline stops before the fence; the landing
ingest fences each micro-batch on its own rows, as a batch run over those files would.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerline.operators.cleaning import CleanRun, invalid_mask, landed_batch, parse_fields
from ledgerline.operators.reports import latest_date
from ledgerline.plans.etl import generate_reports
from ledgerline.schemas import PARSED_COLUMNS, PARSED_SCHEMA, REPORTING_COLUMNS
from ledgerline.sources.landing import ingest_lines
from ledgerline.sources.store import SalesStore, make_dirs
from ledgerline.streaming.sources import number_csv_lines

# Process everything available, then stop; a scheduler restarts the query for the next files.
AVAILABLE_NOW = {"availableNow": True}

# How long after an hour its sales may be expected; an hour further behind the newest sale is settled.
SALE_LATENESS = "14 days"

# State kept on the executors' disks, with only its changes copied to the checkpoint after a batch.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored sales would look each one up again when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

log = logging.getLogger("ledgerline")

CLASSIFIED_SCHEMA = StructType(
    PARSED_SCHEMA.fields
    + [
        StructField("rejected", BooleanType()),
        StructField("batch_id", LongType()),
    ]
)

FILE_ROWS_SCHEMA = StructType([StructField("file_name", StringType()), StructField("rows", LongType())])

HOURLY_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("channel", StringType()),
        StructField("units", DoubleType()),
        StructField("revenue", DoubleType()),
        StructField("rows", LongType()),
    ]
)


def _start(stream: DataFrame, checkpoint: str, trigger: dict | None):
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )


def _plain_zero(c: str) -> Column:
    """The value with -0.0 written as 0.0, so that equal numbers form one deduplication key."""
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c))


# ----- parsed, deduplicated, flagged rows -----


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time a stream is started; it keeps them, the session doesn't."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def classified_rows(rows: DataFrame) -> DataFrame:
    """Landed rows (file_name, sale fields as text) parsed, deduplicated and flagged.

    Two rows are one sale when their file and parsed fields are equal, missing equal to missing,
    whenever they landed.  They are told apart by a SHA-256 digest of these fields, so that long
    notes don't fill the state of a stream.
    """
    parsed = parse_fields(landed_batch(rows, source_col="file_name"))
    plain = parsed.withColumns({c: _plain_zero(c) for c in ("quantity", "price_per_unit")})
    content = F.to_json(F.struct(*PARSED_COLUMNS), {"ignoreNullFields": "false"})
    landed = plain.observe("landed", F.count(F.lit(1)).alias("rows"))
    fresh = landed.withColumn("_digest", F.unhex(F.sha2(content, 256))).dropDuplicates(["_digest"]).drop("_digest")
    flagged = fresh.withColumn("rejected", invalid_mask())
    return flagged.observe("kept", F.count(F.lit(1)).alias("rows"), F.count_if("rejected").alias("rejected"))


def start_classified(
    rows: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    hourly_sink: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the classified rows of a landed-row stream, each once, to a Parquet folder per batch id.

    A retried batch starts from the state before it and replaces its own folder, so it writes the
    same rows again.  The state is dealt over state_partitions (the session's shuffle partitions if
    not given), which stay as they are from the first start on: choose them for the sales to come.
    """
    spark = rows.sparkSession
    settings = DISK_STATE | ({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {})
    for folder in filter(None, (sink, hourly_sink)):
        make_dirs(spark, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if hourly_sink:
            written = classified(spark, sink).where((F.col("batch_id") == batch_id) & ~F.col("rejected"))
            hourly_sums(written).write.mode("overwrite").parquet(f"{hourly_sink}/batch_id={batch_id}")

    with _settings(spark, settings):
        return _start(classified_rows(rows), checkpoint, trigger).foreachBatch(write).start()


class RunCountsLog(StreamingQueryListener):
    """Logs and keeps the counts of each micro-batch of ``start_classified``, as a batch run logs its own.

    They are observed while the rows are written, so they cost no further pass.  Add it with
    ``spark.streams.addListener``.  ``counts`` holds the latest ``keep`` micro-batches.
    """

    def __init__(self, keep: int = 1000):
        self.counts: deque[dict[str, int]] = deque(maxlen=keep)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        landed, kept = (event.progress.observedMetrics.get(name) for name in ("landed", "kept"))
        if landed is None or kept is None:
            return
        found = {
            "batch_id": event.progress.batchId,
            "input_rows": landed["rows"],
            "repeats": landed["rows"] - kept["rows"],
            "invalid": kept["rejected"],
            "valid": kept["rows"] - kept["rejected"],
        }
        self.counts.append(found)
        log.info("stream counts: %s", ", ".join(f"{k} {v}" for k, v in found.items()))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def classified(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the classified sink holds."""
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(sink)


def valid_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated rows that break no rule (no outlier fence applied)."""
    return classified(spark, sink).where(~F.col("rejected")).select(*PARSED_COLUMNS)


def rejected_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated rows that break a rule, with their parsed values, as the rejects file holds them."""
    return classified(spark, sink).where(F.col("rejected")).select(*PARSED_COLUMNS)


# ----- per-file counts -----


def start_file_row_counts(rows: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the landed rows of each file per micro-batch; one small output per batch id."""
    make_dirs(rows.sparkSession, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _start(rows.select("file_name"), checkpoint, trigger).foreachBatch(write).start()


def file_counts(spark: SparkSession, classified_sink: str, counts_sink: str) -> DataFrame:
    """Per file: all landed rows, and its deduplicated rows split into valid and rejected."""
    landed = spark.read.schema(FILE_ROWS_SCHEMA).parquet(counts_sink).groupBy("file_name").agg(
        F.sum("rows").cast("bigint").alias("rows")
    )
    split = classified(spark, classified_sink).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_if(~F.col("rejected")).alias("valid"),
        F.count_if(F.col("rejected")).alias("rejected"),
    )
    return landed.join(split, "file_name", "left").select(
        "file_name",
        "rows",
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


# ----- hourly channel totals -----


def hourly_sums(valid: DataFrame) -> DataFrame:
    """Units, revenue and rows of valid sale rows per hour and channel."""
    return valid.groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start"), "channel").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price_per_unit")).alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def hourly_totals(spark: SparkSession, sink: str, sale_lateness: str = SALE_LATENESS) -> DataFrame:
    """Totals of every hour and channel the stream has seen, late sales included.

    ``settled`` marks hours behind the watermark, which is sale_lateness before the newest hour.
    """
    sums = spark.read.schema(HOURLY_SCHEMA).parquet(sink)
    newest = F.lit(sums.agg(F.max("hour_start")).first()[0]).cast("timestamp_ntz")
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    return (
        sums.groupBy("hour_start", "channel")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.sum("rows").alias("rows"))
        .select(
            "hour_start",
            hour_end.alias("hour_end"),
            "channel",
            "units",
            "revenue",
            "rows",
            (hour_end <= newest - F.expr(f"INTERVAL {sale_lateness}")).alias("settled"),
        )
    )


# ----- loading landing files as they arrive -----


def load_landing_batch(
    store: SalesStore,
    lines: DataFrame,
    batch_id: int,
    run_ts: dt.datetime | None = None,
) -> dt.date | None:
    """The full job over one micro-batch of landing lines, safe to repeat for the same batch.

    Files are ingested (bad ones skipped), the rows cleaned with a fence over this batch,
    the rejects written under the batch id, the batch's files restaged (replacing any rows an
    earlier attempt staged from them), and the latest day of the batch reported and upserted.
    Returns that day, or None when nothing was clean.
    """
    ingest = ingest_lines(lines, keep_position=True)
    files = ingest.files.where(F.col("loaded")).select(F.col("file_name").alias("source_file"))
    run = CleanRun(ingest.rows.withColumnRenamed("_source_file", "source_file"), rows=ingest.row_count())
    try:
        store.write_rejects(run.rejects, run_ts, name=f"invalid_rows_batch_{batch_id}")
        clean = store.materialize(run.clean, f"clean_batch_{batch_id}")
        day = latest_date(clean)
        if day is None:
            return None
        store.ensure_tables()
        store.replace_batch(clean, files, run_ts)
        generate_reports(store, day, run_ts)
        return day
    finally:
        run.unpersist()


def start_landing_ingest(
    lines: DataFrame,
    store: SalesStore,
    checkpoint: str,
    trigger: dict | None = None,
    from_csv: bool = False,
    run_ts: dt.datetime | None = None,
) -> StreamingQuery:
    """Load each micro-batch of a landing-line stream into the store's staging and reporting tables.

    lines comes from ``landing_line_stream``, or from ``landing_csv_stream`` with from_csv.
    """
    prepare: Callable[[DataFrame], DataFrame] = number_csv_lines if from_csv else (lambda b: b)

    def process(batch: DataFrame, batch_id: int) -> None:
        cached = prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            load_landing_batch(store, cached, batch_id, run_ts)
        finally:
            cached.unpersist()

    return _start(lines, checkpoint, trigger).foreachBatch(process).start()


def reporting_totals(store: SalesStore) -> DataFrame:
    """The store's reporting table without its audit column."""
    return store.reporting().select(*[c for c in REPORTING_COLUMNS if c != "updated_at"])

