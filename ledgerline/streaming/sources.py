"""Streaming sources: landed rows and landing lines as they arrive in a folder.

Each source reads new files of a folder on every trigger, oldest first, and records what it
has read in the query's checkpoint, so a restarted query goes on with the files it has not
seen.  A file is always read whole within one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerline.schemas import SALE_FIELDS

# Landed rows already split into fields (one row per data line of a landed file).
SALE_ROW_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("file_modified", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in SALE_FIELDS]
)

# Raw text lines of landed CSV files.
LANDING_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("file_modified", TimestampType()),
    ]
)


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def sale_row_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows from Parquet files dropped into a folder."""
    return _reader(spark, max_files_per_trigger).schema(SALE_ROW_SCHEMA).parquet(folder)


def landing_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines from Parquet files dropped into a folder.

    Every landed file must be carried whole by one source file, so that its header and its
    data lines reach the same micro-batch.
    """
    return _reader(spark, max_files_per_trigger).schema(LANDING_LINE_SCHEMA).parquet(folder)


def landing_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the *.csv files dropped into a folder, with the file's name and landing time.

    The lines keep the file's split offset; a line's position inside its split is added per
    micro-batch by ``number_csv_lines``, since a stream cannot number rows itself.
    """
    df = _reader(spark, max_files_per_trigger).option("pathGlobFilter", "*.csv").text(folder)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )


def number_csv_lines(batch: DataFrame) -> DataFrame:
    """Give the lines of one micro-batch of ``landing_csv_stream`` a file-order line_no.

    Within a split the rows keep file order, so (split offset, row id) orders a file's lines.
    """
    return batch.select(
        "file_name",
        F.struct(F.col("_block").alias("block"), F.monotonically_increasing_id().alias("pos")).alias("line_no"),
        "line",
        "file_modified",
    )
