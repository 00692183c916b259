"""Column names, stored schemas and the rule constants shared by every job."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The five fields a sale must carry, in the order rejects and reasons list them.
REQUIRED_COLUMNS = ["timestamp", "product_id", "channel", "quantity", "price_per_unit"]

# Every sale field a landed file may carry, in output order.
SALE_FIELDS = REQUIRED_COLUMNS + ["store_id", "note"]

# Helper column with the text of a landed row's further columns, where those tell repeats apart.
EXTRAS_COL = "_extras"

# Text values that mean "missing" in a landed field (compared exactly, case and spaces included).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "<NA>"]

# Outlier fence: upper = Q3 + IQR_MULTIPLIER * (Q3 - Q1), applied only with at least MIN_FENCE_ROWS rows.
IQR_MULTIPLIER = 1.5
MIN_FENCE_ROWS = 3

# Number of products in the top-products report.
TOP_K = 5

# Stored column limits of the staging table.
PRODUCT_ID_MAX_CHARS = 128
CHANNEL_MAX_CHARS = 64
SOURCE_FILE_MAX_CHARS = 256

# Parsed rows: the typed batch after coercion.
PARSED_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("product_id", StringType()),
        StructField("channel", StringType()),
        StructField("quantity", DoubleType()),
        StructField("price_per_unit", DoubleType()),
        StructField("store_id", StringType()),
        StructField("note", StringType()),
    ]
)
PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]
CLEAN_COLUMNS = PARSED_COLUMNS + ["total_revenue", "date"]

# The staging table as stored (no id column: nothing computes with it).
STAGING_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampNTZType(), False),
        StructField("product_id", StringType(), False),
        StructField("channel", StringType(), False),
        StructField("quantity", IntegerType(), False),
        StructField("price_per_unit", DecimalType(12, 2), False),
        StructField("total_revenue", DecimalType(14, 2), False),
        StructField("date", DateType(), False),
        StructField("source_file", StringType(), True),
        StructField("created_at", TimestampType(), True),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# The reporting table as stored; (report_date, channel) is its key.
REPORTING_SCHEMA = StructType(
    [
        StructField("report_date", DateType(), False),
        StructField("channel", StringType(), False),
        StructField("total_sales", LongType(), False),
        StructField("total_revenue", DecimalType(18, 2), False),
        StructField("updated_at", TimestampType(), True),
    ]
)
REPORTING_COLUMNS = [f.name for f in REPORTING_SCHEMA.fields]
REPORTING_KEY = ["report_date", "channel"]

# Raw landed batch: every sale field still text, plus the file it came from.
RAW_BATCH_SCHEMA = StructType(
    [StructField("_source_file", StringType())] + [StructField(c, StringType()) for c in SALE_FIELDS]
)
