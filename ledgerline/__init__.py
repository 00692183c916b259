"""ledgerline: clean and report on multi-channel sales data with Spark DataFrames.

Modules:
  functions  column expressions for parsing the landed text fields
  sources    landing-file ingestion and the staging / reporting table store
  operators  cleaning, outlier fence, reports and history analytics
  plans      the composed jobs (full run, rerun, replay, backfill) and table-folder entry points
  streaming  the same rules applied to streams of landed rows or files
"""

__version__ = "0.1.0"
