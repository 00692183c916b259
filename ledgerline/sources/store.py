"""The staging and reporting tables, and the files a run writes.

Staging is a Parquet folder partitioned by ``date``. Reads use an explicit schema, so filters on the
date prune folders and the remaining filters are pushed into the Parquet scan.

* A store may start from a read-only ``history`` of earlier loads. It is read where it is and never
  copied; ``staging()`` returns its rows beside the store's own.
* Staging is append-only (``append_staging``). ``replace_batch`` is the rerun-safe load: it rewrites
  the store's own days that hold rows of the batch's files, and hides those files in the history.
  A load that stops half way is completed by running it again.
* Reporting is a log of merges. ``upsert_reporting`` writes the new figures to a folder of their own,
  which counts once Spark has marked it finished; a key's latest figures are the table's. Nothing is
  deleted, so a merge that stops half way leaves the table as it was. Every FOLD_EVERY merges, the whole
  table is written as one, and reads start there. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.schemas import (
    CHANNEL_MAX_CHARS,
    PRODUCT_ID_MAX_CHARS,
    REPORTING_COLUMNS,
    REPORTING_KEY,
    REPORTING_SCHEMA,
    SOURCE_FILE_MAX_CHARS,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
)

# After so many merges the reporting table is written anew as one, which an empty folder of this name marks.
FOLD_EVERY, WHOLE_TABLE = 50, "_WHOLE_TABLE"

MERGE_SCHEMA = StructType([*REPORTING_SCHEMA.fields, StructField("merge", LongType())])

# CSV writer options that keep padded keys and render zone-less times plainly.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "quote": '"',
    "escape": '"',
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on the path's file system if it is absent."""
    fs, p = _hadoop_path(spark, path)
    fs.mkdirs(p)


def clustered_by(df: DataFrame, col: str) -> DataFrame:
    """Rows grouped by a partition column before a partitioned write, in right-sized tasks.

    The rebalance hint shuffles rows by the column like a repartition, so each table partition
    gets few files, but adaptive execution splits a partition larger than the advisory size
    (a busy day) over several tasks and merges small ones, so no task holds a whole day.
    """
    return df.hint("rebalance", col)


def conform_staging_types(clean: DataFrame, run_ts: Column) -> DataFrame:
    """Clean rows in the stored staging types, with a ``refused`` flag for values the table rejects.

    quantity is rounded half to even to an int; price and revenue are rounded half away from
    zero to cents, revenue from the unrounded quantity.  A value is refused when a key is
    longer than its column or a number overflows its type.
    """
    qty = F.bround("quantity", 0).try_cast("int")
    price = F.round("price_per_unit", 2).try_cast("decimal(12,2)")
    revenue = F.round("total_revenue", 2).try_cast("decimal(14,2)")
    refused = (
        (F.length("product_id") > PRODUCT_ID_MAX_CHARS)
        | (F.length("channel") > CHANNEL_MAX_CHARS)
        | F.coalesce(F.length("source_file") > SOURCE_FILE_MAX_CHARS, F.lit(False))
        | (qty.isNull() & F.col("quantity").isNotNull())
        | (price.isNull() & F.col("price_per_unit").isNotNull())
        | (revenue.isNull() & F.col("total_revenue").isNotNull())
    )
    return clean.select(
        "timestamp",
        "product_id",
        "channel",
        qty.alias("quantity"),
        price.alias("price_per_unit"),
        revenue.alias("total_revenue"),
        "date",
        "source_file",
        run_ts.cast("timestamp").alias("created_at"),
        F.coalesce(refused, F.lit(False)).alias("refused"),
    )


def _enforce(conformed: DataFrame) -> DataFrame:
    """Stored rows, failing the write on the first value the table would refuse."""
    ok = F.when(F.col("refused"), F.raise_error(F.lit("staging row refused: key too long or value overflows")))
    return conformed.where(ok.otherwise(F.lit(True))).select(*STAGING_COLUMNS)


@dataclass
class SalesStore:
    """Staging and reporting tables plus the rejects and report folders under one root."""

    spark: SparkSession
    root: str
    history: DataFrame | None = None  # staged rows of earlier loads, only read

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging"

    @property
    def reporting_path(self) -> str:
        return f"{self.root}/reporting"

    @property
    def replaced_path(self) -> str:
        """Names of the files whose rows in the history no longer count."""
        return f"{self.root}/replaced_files"

    @property
    def rejects_dir(self) -> str:
        return f"{self.root}/rejects"

    @property
    def reports_dir(self) -> str:
        return f"{self.root}/reports"

    def _scratch(self, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
        return f"{self.root}/_work/{name}_{stamp}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write df under the store's work folder and read it back, cutting its lineage."""
        path = self._scratch(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    # ----- tables -----

    def ensure_tables(self) -> None:
        """Create both tables if absent; existing data is left untouched."""
        if not path_exists(self.spark, self.staging_path):
            empty = self.spark.createDataFrame([], STAGING_SCHEMA)
            empty.write.mode("errorifexists").partitionBy("date").parquet(self.staging_path)
        if not self._merges("/_SUCCESS"):
            self._write_merge(self.spark.createDataFrame([], REPORTING_SCHEMA))

    def _loaded(self) -> DataFrame:
        """The staged rows that this store has loaded itself."""
        return self.spark.read.schema(STAGING_SCHEMA).parquet(self.staging_path).select(*STAGING_COLUMNS)

    def staging(self) -> DataFrame:
        if self.history is None:
            return self._loaded()
        old = self.history.select(*[F.col(c).cast(STAGING_SCHEMA[c].dataType) for c in STAGING_COLUMNS])
        if path_exists(self.spark, self.replaced_path):
            replaced = self.spark.read.schema("source_file string").parquet(self.replaced_path)
            old = old.join(replaced, "source_file", "left_anti").select(*STAGING_COLUMNS)
        return old.unionByName(self._loaded())

    def _merges(self, inside: str = "") -> list[str]:
        """Names of the merge folders that hold the given file; a finished merge holds _SUCCESS."""
        fs, pattern = _hadoop_path(self.spark, f"{self.reporting_path}/merge=*{inside}")
        found = [f.getPath() for f in fs.globStatus(pattern) or []]
        return [(p.getParent() if inside else p).getName() for p in found]

    def _write_merge(self, rows: DataFrame) -> DataFrame:
        number = 1 + max((_number(m) for m in self._merges()), default=0)
        path = f"{self.reporting_path}/merge={number}"
        rows.repartition(1).write.mode("errorifexists").parquet(path)
        if number % FOLD_EVERY == 0:
            folded = f"{self.reporting_path}/merge={number + 1}"
            self.reporting().repartition(1).write.mode("errorifexists").parquet(folded)
            make_dirs(self.spark, f"{folded}/{WHOLE_TABLE}")
        return self.spark.read.schema(REPORTING_SCHEMA).parquet(path)

    def reporting(self) -> DataFrame:
        """The latest figures of every key; the table has one row per day and channel, so it stays small."""
        start = max((_number(m) for m in self._merges(f"/{WHOLE_TABLE}")), default=0)
        paths = [f"{self.reporting_path}/{m}" for m in self._merges("/_SUCCESS") if _number(m) >= start]
        merges = self.spark.read.schema(MERGE_SCHEMA).option("basePath", self.reporting_path).parquet(*paths)
        figures = [c for c in REPORTING_COLUMNS if c not in REPORTING_KEY]
        latest = merges.groupBy(*REPORTING_KEY).agg(F.max_by(F.struct(*figures), "merge").alias("_latest"))
        return latest.select(*REPORTING_KEY, *[F.col(f"_latest.{c}").alias(c) for c in figures])

    def seed(self, staged: DataFrame | None = None, reporting: DataFrame | None = None) -> "SalesStore":
        """Start from what earlier runs left: staged rows are read where they are, reporting is copied."""
        self.history = staged
        if reporting is not None:
            self._write_merge(reporting.select(*[F.col(c).cast(REPORTING_SCHEMA[c].dataType) for c in REPORTING_COLUMNS]))
        self.ensure_tables()
        return self

    # ----- staging loads -----

    def append_staging(self, clean: DataFrame, run_ts: dt.datetime | None = None) -> int:
        """Append clean rows in stored types; nothing is compared with rows already staged.

        Rows are clustered by day before the write (see ``clustered_by``), so each day
        partition gets few files.
        Returns the number of rows appended; an empty batch writes nothing.
        """
        rows = _enforce(conform_staging_types(clean, _ts(run_ts)))
        obs = Observation("staged")
        rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        clustered_by(rows, "date").write.mode("append").partitionBy("date").parquet(self.staging_path)
        return int(obs.get["rows"])

    def replace_batch(self, clean: DataFrame, files: DataFrame, run_ts: dt.datetime | None = None) -> int:
        """Rerun-safe load: staged rows from the batch's files are replaced by the batch.

        Of the store's own days, only those with rows of those files or of the batch are rewritten.
        files has one column, source_file, with the batch's file names.
        """
        new = self.materialize(_enforce(conform_staging_types(clean, _ts(run_ts))), "batch")
        names = files.select("source_file").where(F.col("source_file").isNotNull()).distinct()
        names = self.materialize(names, "batch_files")
        old = self._loaded()
        touched = _days(old.join(names, "source_file", "left_semi").select("date").unionByName(new.select("date")), "date")
        keep = old.where(F.col("date").isin(touched)).join(names, "source_file", "left_anti")
        merged = self.materialize(keep.select(*STAGING_COLUMNS).unionByName(new), "restage")
        emptied = set(touched) - set(_days(merged, "date"))
        (
            clustered_by(merged, "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.staging_path)
        )
        for day in sorted(emptied):
            self._empty_staging_day(day)
        if self.history is not None:
            names.write.mode("append").parquet(self.replaced_path)
        return new.count()

    def _empty_staging_day(self, day: dt.date) -> None:
        """Overwrite one staging day partition with no rows.

        A dynamic partition overwrite replaces only the days its output has rows for, so a day
        whose staged rows all came from the replaced files, and that the new batch does not
        fill again, is overwritten here with an empty file of the staging schema.
        """
        empty = self.spark.createDataFrame([], STAGING_SCHEMA).drop("date")
        empty.write.mode("overwrite").parquet(f"{self.staging_path}/date={day.isoformat()}")

    # ----- reporting -----

    def upsert_reporting(self, totals: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
        """Merge (date, channel, total_sales, total_revenue) rows into reporting by exact key.

        Existing keys get the new figures, new keys are inserted, other keys of the touched
        days and all other days are left as they were.  Upserted rows get updated_at = run time.
        Returns the upserted rows.
        """
        new = totals.select(
            F.col("date").cast("date").alias("report_date"),
            F.col("channel"),
            F.col("total_sales").cast("bigint").alias("total_sales"),
            F.col("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
            _ts(run_ts).cast("timestamp").alias("updated_at"),
        )
        return self._write_merge(new)

    # ----- files -----

    def write_rejects(self, rejects: DataFrame, run_ts: dt.datetime | None = None, name: str | None = None) -> str | None:
        """Write a run's rejected rows as one CSV output, whitespace kept; nothing when there are none.

        The output is named for the run time plus a short unique suffix, so two runs given the
        same clock keep separate outputs.  A caller that may repeat a run (a retried
        micro-batch) passes a fixed name instead, and the repeat replaces the first output.
        """
        if rejects.isEmpty():
            return None
        if name is None:
            stamp = (run_ts or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S_%f")
            path, mode = f"{self.rejects_dir}/invalid_rows_{stamp}_{uuid.uuid4().hex[:8]}", "errorifexists"
        else:
            path, mode = f"{self.rejects_dir}/{name}", "overwrite"
        rejects.write.mode(mode).options(**CSV_OPTIONS).csv(path)
        return path

    def write_batch_rejects(self, rejects: DataFrame, batch: str, run_ts: dt.datetime | None = None) -> str | None:
        """Write the rejected rows of several batches, each batch's to a CSV folder of its own; nothing when none."""
        if rejects.isEmpty():
            return None
        stamp = (run_ts or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S_%f")
        path = f"{self.rejects_dir}/invalid_rows_{stamp}_{uuid.uuid4().hex[:8]}"
        clustered_by(rejects, batch).write.partitionBy(batch).options(**CSV_OPTIONS).csv(path)
        return path

    def write_report(self, report: DataFrame, name: str, order: list[Column]) -> str:
        """Write one small report as a single ordered CSV part, replacing that report's earlier output."""
        path = f"{self.reports_dir}/{name}"
        rows = report.repartition(1).sortWithinPartitions(*order)
        rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return path

    def write_daily_reports(self, daily: DataFrame, day: dt.date | None = None) -> str:
        """Write channel reports as one ordered CSV part per day, replacing those days' earlier reports.

        A given day is written also if it has no rows: then its report is a header alone.
        """
        path = f"{self.reports_dir}/daily_sales"
        if day is not None:
            rows = daily.repartition(1).sortWithinPartitions("channel")
            rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/day={day.isoformat()}")
            return path
        rows = daily.withColumn("day", F.col("date")).repartition("day").sortWithinPartitions("day", "channel")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
        writer.options(**CSV_OPTIONS).csv(path)
        return path


def _number(merge: str) -> int:
    return int(merge.split("=")[1])


def _days(df: DataFrame, col: str) -> list[dt.date]:
    """The distinct days of a date column, as literals for a partition filter.

    A set of calendar days is bounded by the calendar (a few hundred per year of history),
    whatever the row count, so it is safe to bring to the driver; filtering on it as a
    literal lets the scan read only those day partitions.
    """
    return [r[0] for r in df.select(col).distinct().collect()]


def _ts(run_ts: dt.datetime | None) -> Column:
    return F.lit(run_ts) if run_ts is not None else F.current_timestamp()
