"""DuckDB statements of what the jobs return, written independently over the same tables.

Each constant states in plain SQL what one job returns, with the tables registered as views
under their own names (``sale_rows``, ``landing_lines``, ``staged_history``,
``reporting_daily``).  The test suite runs them and compares the Spark results with them.
The report day defaults to the greatest staged date, as in the jobs.

Shared pieces (parsing, repeats, rejection, fence) are built once below and reused, so every
query that depends on the cleaning rules states them the same way.
"""

from __future__ import annotations

# Text values that mean "missing" in a landed field.
_MISSING_TOKENS = "('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>')"
_MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {_MISSING_TOKENS})"


def _present(x: str) -> str:
    return f"(CASE WHEN NOT {_missing(x)} THEN {x} END)"


def _month_first_ts(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_MONTH_FIRST}', {i})"

    text = f"lpad({g(3)}, 4, '0') || '-' || lpad({g(1)}, 2, '0') || '-' || lpad({g(2)}, 2, '0') || ' ' || lpad({g(4)}, 2, '0') || ':' || {g(5)} || ':00'"
    return f"(CASE WHEN regexp_matches({x}, '{_MONTH_FIRST}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"


def _iso_ts(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_ISO}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"


def _ts(x: str) -> str:
    p = _present(x)
    return f"coalesce({_month_first_ts(p)}, {_iso_ts(p)})"


def _dec(x: str) -> str:
    p = _present(x)
    return f"(CASE WHEN regexp_matches({p}, '{_DECIMAL}') THEN TRY_CAST({p} AS DOUBLE) END)"


def _ts_format(x: str) -> str:
    return (
        f"CASE WHEN {_missing(x)} THEN 'missing' WHEN {_month_first_ts(x)} IS NOT NULL THEN 'month_first' "
        f"WHEN {_iso_ts(x)} IS NOT NULL THEN 'iso' ELSE 'unparsed' END"
    )


def _cents(x: str) -> str:
    """Round a double half away from zero to cents, from its shortest decimal text."""
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2)"


PARSED_COLS_SQL = "source_file, \"timestamp\", product_id, channel, quantity, price_per_unit, store_id, note"

# Landed rows parsed; then one row per repeat group with its copies and first line; then flagged.
CLEANING_CTES = f"""
parsed AS (
  SELECT file_name AS source_file, line_no,
         {_ts('"timestamp"')} AS "timestamp",
         {_present('product_id')} AS product_id,
         {_present('channel')} AS channel,
         {_dec('quantity')} AS quantity,
         {_dec('price_per_unit')} AS price_per_unit,
         {_present('store_id')} AS store_id,
         {_present('note')} AS note,
         "timestamp" AS raw_ts, product_id AS raw_product, channel AS raw_channel,
         quantity AS raw_qty, price_per_unit AS raw_price
  FROM sale_rows
),
deduped AS (
  SELECT {PARSED_COLS_SQL}, count(*) AS copies, min(line_no) AS first_line,
         arg_min(raw_ts, line_no) AS raw_ts, arg_min(raw_product, line_no) AS raw_product,
         arg_min(raw_channel, line_no) AS raw_channel, arg_min(raw_qty, line_no) AS raw_qty,
         arg_min(raw_price, line_no) AS raw_price
  FROM parsed GROUP BY ALL
),
flagged AS (
  SELECT *, coalesce("timestamp" IS NULL OR product_id IS NULL OR channel IS NULL OR quantity IS NULL
         OR price_per_unit IS NULL OR quantity <= 0 OR price_per_unit < 0, true) AS invalid
  FROM deduped
),
fence AS (
  SELECT count(quantity) AS n,
         quantile_cont(quantity, 0.25) AS q1,
         quantile_cont(quantity, 0.75) AS q3
  FROM flagged WHERE NOT invalid
),
fenced AS (
  SELECT f.*, CASE WHEN fence.n >= 3 THEN fence.q3 + 1.5 * (fence.q3 - fence.q1) END AS upper
  FROM flagged f CROSS JOIN fence
),
clean AS (
  SELECT {PARSED_COLS_SQL}, quantity * price_per_unit AS total_revenue, CAST("timestamp" AS DATE) AS "date"
  FROM fenced WHERE NOT invalid AND (upper IS NULL OR quantity <= upper)
)"""

_DAY_CTE = "day AS (SELECT max(\"date\") AS d FROM staged_history)"

_UNITS = "CAST(sum(quantity) AS BIGINT) AS total_sales, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue"

CLEAN_SALES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM clean"

QUARANTINE_REJECTS_SQL = f"WITH {CLEANING_CTES} SELECT {PARSED_COLS_SQL} FROM flagged WHERE invalid"

OUTLIER_ROWS_SQL = f"WITH {CLEANING_CTES} SELECT {PARSED_COLS_SQL} FROM fenced WHERE NOT invalid AND quantity > upper"

QUANTITY_FENCE_STATS_SQL = f"""WITH {CLEANING_CTES}
SELECT n, q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper FROM fence"""

RUN_COUNTS_SQL = f"""WITH {CLEANING_CTES}
SELECT count(DISTINCT source_file) AS files,
       CAST(sum(copies) AS BIGINT) AS input_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE invalid) AS invalid_rows,
       count(*) FILTER (WHERE NOT invalid AND quantity > upper) AS outlier_rows,
       count(*) FILTER (WHERE NOT invalid AND (upper IS NULL OR quantity <= upper)) AS clean_rows,
       max(upper) AS fence
FROM fenced"""

RUN_COUNTS_BY_CHANNEL_SQL = f"""WITH {CLEANING_CTES}
SELECT channel,
       CAST(sum(copies) AS BIGINT) AS input_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE invalid) AS invalid_rows,
       count(*) FILTER (WHERE NOT invalid AND quantity > upper) AS outlier_rows,
       count(*) FILTER (WHERE NOT invalid AND (upper IS NULL OR quantity <= upper)) AS clean_rows
FROM fenced GROUP BY channel"""

PARSE_SALE_FIELDS_SQL = f"""
SELECT file_name, line_no, {_ts('"timestamp"')} AS ts, {_dec('quantity')} AS quantity,
       {_dec('price_per_unit')} AS price_per_unit
FROM sale_rows"""

DEDUP_SALES_ROWS_SQL = f"""WITH {CLEANING_CTES}
SELECT source_file AS file_name, "timestamp" AS ts, product_id, channel, quantity, price_per_unit, store_id, note
FROM deduped"""

DUPLICATE_GROUPS_SQL = f"""WITH {CLEANING_CTES}
SELECT source_file AS file_name, first_line, copies FROM deduped WHERE copies > 1"""

CROSS_FILE_REPEATS_SQL = f"""WITH {CLEANING_CTES},
pairs AS (SELECT DISTINCT product_id, channel, "timestamp", quantity, price_per_unit, source_file FROM deduped)
SELECT product_id, channel, "timestamp" AS ts, quantity, price_per_unit, count(*) AS files,
       list_sort(list(source_file)) AS file_names
FROM pairs GROUP BY product_id, channel, "timestamp", quantity, price_per_unit HAVING count(*) >= 2"""

_REASONS = f"""list_filter([
    CASE WHEN {_missing('raw_ts')} THEN 'timestamp_missing' END,
    CASE WHEN NOT {_missing('raw_ts')} AND "timestamp" IS NULL THEN 'timestamp_unparsed' END,
    CASE WHEN {_missing('raw_product')} THEN 'product_missing' END,
    CASE WHEN {_missing('raw_channel')} THEN 'channel_missing' END,
    CASE WHEN {_missing('raw_qty')} THEN 'quantity_missing' END,
    CASE WHEN NOT {_missing('raw_qty')} AND quantity IS NULL THEN 'quantity_unparsed' END,
    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
    CASE WHEN {_missing('raw_price')} THEN 'price_missing' END,
    CASE WHEN NOT {_missing('raw_price')} AND price_per_unit IS NULL THEN 'price_unparsed' END,
    CASE WHEN price_per_unit < 0 THEN 'price_negative' END], lambda x: x IS NOT NULL)"""

REJECT_REASONS_SQL = f"""WITH {CLEANING_CTES}
SELECT {PARSED_COLS_SQL}, {_REASONS} AS reasons FROM flagged WHERE invalid"""

REJECT_REASON_COUNTS_SQL = f"""WITH {CLEANING_CTES},
r AS (SELECT source_file, unnest({_REASONS}) AS reason FROM flagged WHERE invalid)
SELECT source_file AS file_name, reason, count(*) AS rows FROM r GROUP BY ALL"""

INVALID_SHARE_BY_FILE_SQL = f"""WITH {CLEANING_CTES}
SELECT source_file AS file_name, count(*) AS rows, count(*) FILTER (WHERE invalid) AS rejected,
       CAST(count(*) FILTER (WHERE invalid) AS DOUBLE) / count(*) AS share
FROM flagged GROUP BY source_file"""

TIMESTAMP_FORMAT_COUNTS_SQL = f"""
SELECT file_name, {_ts_format('"timestamp"')} AS format, count(*) AS rows FROM sale_rows GROUP BY ALL"""

CHANNEL_QUANTITY_FENCES_SQL = f"""WITH {CLEANING_CTES},
s AS (SELECT channel, count(quantity) AS n, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
      FROM flagged WHERE NOT invalid GROUP BY channel)
SELECT s.channel, s.n, s.q1, s.q3, s.q3 - s.q1 AS iqr, s.q3 + 1.5 * (s.q3 - s.q1) AS upper,
       (SELECT count(*) FROM flagged f WHERE NOT f.invalid AND f.channel = s.channel AND s.n >= 3
          AND f.quantity > s.q3 + 1.5 * (s.q3 - s.q1)) AS dropped
FROM s"""

KEY_VARIANTS_SQL = f"""WITH {CLEANING_CTES},
v AS (SELECT 'channel' AS "column", channel AS value FROM clean
      UNION ALL SELECT 'product_id', product_id FROM clean),
c AS (SELECT "column", value, count(*) AS rows,
             lower(regexp_replace(value, '^[\\s\\x{{A0}}]+|[\\s\\x{{A0}}]+$', '', 'g')) AS normal
      FROM v GROUP BY ALL),
s AS (SELECT "column", normal FROM c GROUP BY ALL HAVING count(*) >= 2)
SELECT c."column", c.normal, c.value, c.rows FROM c JOIN s USING ("column", normal)"""

LATE_SALES_SQL = f"""WITH {CLEANING_CTES},
l AS (SELECT source_file, max("date") AS latest FROM clean WHERE source_file IS NOT NULL GROUP BY source_file)
SELECT c.source_file, c."timestamp", c.product_id, c.channel, c."date",
       CAST(datediff('day', c."date", l.latest) AS INTEGER) AS days_late
FROM clean c JOIN l USING (source_file) WHERE c."date" < l.latest"""

STORE_DAILY_SALES_SQL = f"""WITH {CLEANING_CTES}
SELECT store_id, "date", count(*) AS rows, CAST(sum(quantity) AS DOUBLE) AS total_sales,
       CAST(sum(total_revenue) AS DOUBLE) AS total_revenue
FROM clean WHERE store_id IS NOT NULL GROUP BY ALL"""

CONFORM_STORED_TYPES_SQL = f"""WITH {CLEANING_CTES}
SELECT "timestamp", product_id, channel, CAST(round_even(quantity, 0) AS INTEGER) AS quantity,
       CAST({_cents('price_per_unit')} AS DECIMAL(12, 2)) AS price_per_unit,
       CAST({_cents('total_revenue')} AS DECIMAL(14, 2)) AS total_revenue, "date", source_file,
       (length(product_id) > 128 OR length(channel) > 64 OR coalesce(length(source_file) > 256, false)
        OR abs(quantity) >= 2147483647.5 OR abs(price_per_unit) >= 1e10 OR abs(total_revenue) >= 1e12) AS refused
FROM clean"""

# Clean rows of the batch in stored types, as a full run stages them.
_STAGED_BATCH_CTE = f"""batch AS (
  SELECT "timestamp", product_id, channel, CAST(round_even(quantity, 0) AS INTEGER) AS quantity,
         CAST({_cents('price_per_unit')} AS DECIMAL(12, 2)) AS price_per_unit,
         CAST({_cents('total_revenue')} AS DECIMAL(14, 2)) AS total_revenue, "date", source_file
  FROM clean)"""


def _report_after_runs(copies: int) -> str:
    extra = " UNION ALL ".join(["SELECT \"date\", channel, quantity, total_revenue FROM batch"] * copies)
    return f"""WITH {CLEANING_CTES}, {_STAGED_BATCH_CTE},
d AS (SELECT max("date") AS d FROM batch),
s AS (SELECT "date", channel, quantity, total_revenue FROM staged_history UNION ALL {extra})
SELECT "date", channel, {_UNITS} FROM s, d WHERE "date" = d.d GROUP BY ALL"""


ETL_END_TO_END_SQL = _report_after_runs(1)
ETL_RERUN_SAME_BATCH_SQL = _report_after_runs(2)

APPEND_STAGING_SQL = f"""WITH {CLEANING_CTES}, {_STAGED_BATCH_CTE}
SELECT "timestamp", product_id, channel, quantity, price_per_unit, total_revenue, "date", source_file
FROM staged_history
UNION ALL SELECT "timestamp", product_id, channel, quantity, price_per_unit, total_revenue, "date", source_file FROM batch"""

REPLACE_BATCH_RERUN_SQL = f"""WITH {CLEANING_CTES}, {_STAGED_BATCH_CTE}
SELECT "timestamp", product_id, channel, quantity, price_per_unit, total_revenue, "date", source_file
FROM staged_history WHERE source_file IS NULL OR source_file NOT IN (SELECT DISTINCT file_name FROM sale_rows)
UNION ALL SELECT "timestamp", product_id, channel, quantity, price_per_unit, total_revenue, "date", source_file FROM batch"""

# ----- reports over the staging history -----

DAILY_CHANNEL_SALES_SQL = f"""WITH {_DAY_CTE}
SELECT "date", channel, {_UNITS} FROM staged_history, day WHERE "date" = day.d GROUP BY ALL"""

PRODUCT_SALES_FOR_DAY_SQL = f"""WITH {_DAY_CTE}
SELECT product_id, {_UNITS} FROM staged_history, day WHERE "date" = day.d GROUP BY ALL"""

TOP5_PRODUCTS_SQL = f"""{PRODUCT_SALES_FOR_DAY_SQL}
ORDER BY total_sales DESC, total_revenue DESC, product_id ASC LIMIT 5"""

BACKFILL_DAILY_SQL = f"""SELECT "date", channel, {_UNITS} FROM staged_history GROUP BY ALL"""

BACKFILL_TOP5_PRODUCTS_SQL = f"""WITH t AS (SELECT "date", product_id, {_UNITS} FROM staged_history GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "date" ORDER BY total_sales DESC, total_revenue DESC,
      product_id ASC) AS INTEGER) AS rank FROM t)
SELECT "date", rank, product_id, total_sales, total_revenue FROM r WHERE rank <= 5"""

TOP5_PRODUCTS_BY_CHANNEL_SQL = f"""WITH {_DAY_CTE},
t AS (SELECT channel, product_id, {_UNITS} FROM staged_history, day WHERE "date" = day.d GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY total_sales DESC, total_revenue DESC,
      product_id ASC) AS INTEGER) AS rank FROM t)
SELECT channel, rank, product_id, total_sales, total_revenue FROM r WHERE rank <= 5"""

HOURLY_CHANNEL_SALES_SQL = f"""WITH {_DAY_CTE}
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, channel, {_UNITS}
FROM staged_history, day WHERE "date" = day.d GROUP BY ALL"""

DAILY_TOTALS_SQL = f"""SELECT "date", count(*) AS rows, {_UNITS} FROM staged_history GROUP BY ALL"""

PRODUCT_DAY_SALES_SQL = f"""SELECT product_id, "date", {_UNITS} FROM staged_history GROUP BY ALL"""

SOURCE_FILE_TOTALS_SQL = f"""SELECT source_file, count(*) AS rows, {_UNITS}, min("date") AS first_date,
       max("date") AS last_date FROM staged_history GROUP BY ALL"""

DAILY_DISTINCT_PRODUCTS_SQL = """SELECT "date", channel, count(DISTINCT product_id) AS products
FROM staged_history GROUP BY ALL"""

CHANNEL_REVENUE_SHARE_SQL = f"""WITH {_DAY_CTE},
c AS (SELECT channel, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue
      FROM staged_history, day WHERE "date" = day.d GROUP BY channel)
SELECT channel, total_revenue,
       CASE WHEN sum(total_revenue) OVER () <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS share
FROM c"""

REPORT_TOTALS_RECONCILE_SQL = f"""WITH {_DAY_CTE},
r AS (SELECT CAST(sum(quantity) AS BIGINT) AS s, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS v
      FROM staged_history, day WHERE "date" = day.d)
SELECT day.d AS "date", s AS channel_sales, v AS channel_revenue, s AS product_sales, v AS product_revenue,
       true AS ok
FROM r, day WHERE day.d IS NOT NULL"""

LATEST_STAGED_DAY_SQL = f"""WITH {_DAY_CTE}
SELECT "date", count(*) AS rows FROM staged_history, day WHERE "date" = day.d GROUP BY "date\""""

STAGED_LATE_ROWS_SQL = """WITH l AS (SELECT source_file, max("date") AS latest FROM staged_history
           WHERE source_file IS NOT NULL GROUP BY source_file)
SELECT s.id, s.source_file, s."date", CAST(datediff('day', s."date", l.latest) AS INTEGER) AS days_late
FROM staged_history s JOIN l USING (source_file) WHERE s."date" < l.latest"""

_STAGING_GROUPS_CTE = """g AS (
  SELECT id, first_value(id) OVER (
           PARTITION BY "timestamp", product_id, channel, quantity, price_per_unit, total_revenue, "date", source_file
           ORDER BY created_at, id) AS first_id
  FROM staged_history)"""

STAGING_RERUN_REPEATS_SQL = f"""WITH {_STAGING_GROUPS_CTE}
SELECT id, first_id FROM g WHERE id <> first_id"""

STAGING_REPAIR_SQL = f"""WITH {_STAGING_GROUPS_CTE}
SELECT s.* FROM staged_history s JOIN g USING (id) WHERE g.id = g.first_id"""

_RECOMPUTED_CTE = f"""r AS (SELECT "date" AS report_date, channel, {_UNITS} FROM staged_history GROUP BY ALL)"""

REBUILD_REPORTING_SQL = f"""WITH {_RECOMPUTED_CTE}
SELECT report_date, channel, total_sales, total_revenue FROM r
UNION ALL
SELECT report_date, channel, total_sales, total_revenue FROM reporting_daily o
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.report_date = o.report_date AND r.channel = o.channel)"""

REPORTING_DRIFT_SQL = f"""WITH {_RECOMPUTED_CTE},
j AS (SELECT coalesce(o.report_date, r.report_date) AS report_date, coalesce(o.channel, r.channel) AS channel,
             CAST(o.total_sales AS BIGINT) AS stored_sales, CAST(o.total_revenue AS DECIMAL(18, 2)) AS stored_revenue,
             r.total_sales AS staged_sales, r.total_revenue AS staged_revenue,
             CASE WHEN o.channel IS NULL THEN 'unreported'
                  WHEN r.channel IS NULL THEN 'not_staged'
                  WHEN o.total_sales <> r.total_sales OR o.total_revenue <> r.total_revenue THEN 'differs' END AS status
      FROM reporting_daily o FULL OUTER JOIN r ON o.report_date = r.report_date AND o.channel = r.channel)
SELECT * FROM j WHERE status IS NOT NULL"""

UPSERT_DAILY_REPORTING_SQL = f"""WITH {_DAY_CTE},
n AS (SELECT "date" AS report_date, channel, {_UNITS} FROM staged_history, day WHERE "date" = day.d GROUP BY ALL)
SELECT report_date, channel, total_sales, total_revenue FROM n
UNION ALL
SELECT report_date, channel, total_sales, total_revenue FROM reporting_daily o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.report_date = o.report_date AND n.channel = o.channel)"""

ENSURE_TABLES_SQL = """SELECT 'staging' AS "table", count(*) AS rows FROM staged_history
UNION ALL SELECT 'reporting', count(*) FROM reporting_daily"""

# ----- landing lines -----

_KEPT_LINES_CTE = """kept AS (
  SELECT file_name, line_no,
         CASE WHEN strpos(line, '#') > 0
              THEN regexp_replace(split_part(line, '#', 1), '\\s+$', '')
              ELSE line END AS text
  FROM landing_lines),
kept_lines AS (SELECT * FROM kept WHERE length(text) > 0)"""

STRIP_COMMENT_LINES_SQL = f"WITH {_KEPT_LINES_CTE} SELECT file_name, line_no, text FROM kept_lines"

# Per file: header (first kept line) and its field names; a file whose every line is simple is
# enough to check the header logic, so fields are split on commas outside quotes.
_HEADERS_CTE = f"""{_KEPT_LINES_CTE},
headers AS (SELECT file_name, arg_min(text, line_no) AS header FROM kept_lines GROUP BY file_name)"""


def _header_missing(h: str) -> str:
    names = ["timestamp", "product_id", "channel", "quantity", "price_per_unit"]
    parts = ", ".join(f"CASE WHEN NOT list_contains(string_split({h}, ','), '{n}') THEN '{n}' END" for n in names)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


HEADER_VARIANTS_SQL = f"""WITH {_HEADERS_CTE}
SELECT header, count(*) AS files, {_header_missing('header')} AS missing FROM headers GROUP BY header"""

# ----- feed health -----

CHANNEL_DAY_GAPS_SQL = """WITH d AS (
  SELECT DISTINCT lower(regexp_replace(channel, '^[\\s\\x{A0}]+|[\\s\\x{A0}]+$', '', 'g')) AS channel, "date"
  FROM staged_history),
n AS (SELECT channel, "date", lead("date") OVER (PARTITION BY channel ORDER BY "date") AS next_date FROM d)
SELECT channel, CAST("date" + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - "date" - 1 AS BIGINT) AS missing_days
FROM n WHERE next_date - "date" > 1"""

FILE_LANDING_DELAY_SQL = f"""WITH p AS (SELECT file_name, file_modified, {_ts('"timestamp"')} AS ts FROM sale_rows)
SELECT file_name, max(file_modified) AS file_modified, min(ts) AS first_sale, max(ts) AS last_sale,
       count(ts) AS timed_rows,
       (epoch(max(file_modified)) - epoch(max(ts))) / 3600.0 AS delay_hours
FROM p GROUP BY file_name"""

PRODUCT_PRICE_CHANGES_SQL = """WITH d AS (
  SELECT product_id, "date", min(price_per_unit) AS min_price, max(price_per_unit) AS max_price,
         count(DISTINCT price_per_unit) AS prices
  FROM staged_history GROUP BY product_id, "date"),
n AS (SELECT *, lag("date") OVER w AS prev_date, lag(min_price) OVER w AS prev_min_price,
             lag(max_price) OVER w AS prev_max_price
      FROM d WINDOW w AS (PARTITION BY product_id ORDER BY "date"))
SELECT product_id, "date", min_price, max_price, CAST(prices AS BIGINT) AS prices,
       prev_date, prev_min_price, prev_max_price
FROM n
WHERE prices > 1 OR (prev_date IS NOT NULL AND (min_price <> prev_min_price OR max_price <> prev_max_price))"""

# ----- deliveries and recovery -----


def _file_sales(table: str) -> str:
    return f"""SELECT DISTINCT file_name, {_ts('"timestamp"')} AS ts, {_present('product_id')} AS product_id,
       {_present('channel')} AS channel, {_dec('quantity')} AS quantity, {_dec('price_per_unit')} AS price,
       {_present('store_id')} AS store_id, {_present('note')} AS note FROM {table}"""


RESENT_FILES_SQL = f"""WITH new AS ({_file_sales('next_delivery')}), old AS ({_file_sales('sale_rows')}),
total AS (SELECT file_name, count(*) AS sales FROM new GROUP BY file_name),
pairs AS (
  SELECT n.file_name, o.file_name AS earlier_file, count(*) AS shared
  FROM new n JOIN old o ON hash(n.ts, n.product_id, n.channel, n.quantity, n.price, n.store_id, n.note)
                         = hash(o.ts, o.product_id, o.channel, o.quantity, o.price, o.store_id, o.note)
   AND n.ts IS NOT DISTINCT FROM o.ts AND n.product_id IS NOT DISTINCT FROM o.product_id
   AND n.channel IS NOT DISTINCT FROM o.channel AND n.quantity IS NOT DISTINCT FROM o.quantity
   AND n.price IS NOT DISTINCT FROM o.price AND n.store_id IS NOT DISTINCT FROM o.store_id
   AND n.note IS NOT DISTINCT FROM o.note
  GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY shared DESC, earlier_file) AS place FROM pairs)
SELECT t.file_name, t.sales, r.earlier_file, coalesce(r.shared, 0) AS shared,
       coalesce(r.shared * 2 > t.sales, false) AS resent
FROM total t LEFT JOIN ranked r ON r.file_name = t.file_name AND r.place = 1"""


def _money(x: str) -> str:
    bare = f"regexp_replace(trim({x}, ' '), '^\\$', '')"
    grouped = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?([eE][+-]?\d+)?$"
    return _dec(f"(CASE WHEN regexp_matches({bare}, '{grouped}') THEN replace({bare}, ',', '') ELSE {bare} END)")


RECOVER_REJECTS_SQL = f"""WITH {CLEANING_CTES},
read AS (
  SELECT source_file, "timestamp", product_id, channel, {_money('raw_qty')} AS quantity,
         {_money('raw_price')} AS price_per_unit, store_id, note,
         quantity IS NOT NULL AND price_per_unit IS NOT NULL AS plain
  FROM parsed),
sales AS (SELECT * EXCLUDE (plain), bool_or(plain) AS plain FROM read GROUP BY ALL)
SELECT {PARSED_COLS_SQL}, quantity * price_per_unit AS total_revenue, CAST("timestamp" AS DATE) AS "date"
FROM sales CROSS JOIN (SELECT n, q3 + 1.5 * (q3 - q1) AS upper FROM fence)
WHERE NOT plain AND "timestamp" IS NOT NULL AND product_id IS NOT NULL AND channel IS NOT NULL
  AND quantity > 0 AND price_per_unit >= 0 AND (n < 3 OR quantity <= upper)"""

REPORT_COMPLETENESS_SQL = f"""WITH {_STAGING_GROUPS_CTE},
kept AS (SELECT s.* FROM staged_history s JOIN g USING (id) WHERE g.id = g.first_id),
days AS (SELECT DISTINCT "date", channel, CAST(created_at AS DATE) AS loaded_on FROM kept),
total AS (SELECT "date", channel, sum(quantity) AS units FROM kept GROUP BY ALL)
SELECT d."date", d.channel, d.loaded_on, CAST(sum(k.quantity) AS BIGINT) AS total_sales,
       CAST(sum(k.total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(k.quantity) AS DOUBLE) / nullif(max(t.units), 0) AS share
FROM days d
JOIN kept k ON k."date" = d."date" AND k.channel = d.channel AND CAST(k.created_at AS DATE) <= d.loaded_on
JOIN total t ON t."date" = d."date" AND t.channel = d.channel
GROUP BY d."date", d.channel, d.loaded_on"""


def _spelt(column: str) -> str:
    trimmed = rf"regexp_replace({column}, '^[\s\x{{A0}}]+|[\s\x{{A0}}]+$', '', 'g')"
    return f"""{column}_counts AS (SELECT {trimmed} AS spelling, count(*) AS n FROM staged_history GROUP BY ALL),
{column}_best AS (SELECT lower(spelling) AS code, spelling FROM {column}_counts
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) = 1),
{column}_new AS (SELECT id, b.spelling FROM staged_history s JOIN {column}_best b ON b.code = lower({trimmed}))"""


UNIFY_STAGED_KEYS_SQL = f"""WITH {_spelt('channel')}, {_spelt('product_id')}
SELECT s.* REPLACE (c.spelling AS channel, p.spelling AS product_id)
FROM staged_history s JOIN channel_new c USING (id) JOIN product_id_new p USING (id)"""


def _staged_batch_of(table: str) -> str:
    """The clean rows of a table of landed rows, cleaned as a batch of its own, in stored types."""
    return f"(WITH {CLEANING_CTES.replace('FROM sale_rows', f'FROM {table}')}, {_STAGED_BATCH_CTE} SELECT * FROM batch)"


MAINTAIN_SALES_TOTALS_SQL = f"""
SELECT "date", channel, product_id, count(*) AS rows, {_UNITS}
FROM (SELECT "date", channel, product_id, quantity, total_revenue FROM staged_history
      UNION ALL SELECT "date", channel, product_id, quantity, total_revenue FROM {_staged_batch_of('sale_rows')}
      UNION ALL SELECT "date", channel, product_id, quantity, total_revenue FROM {_staged_batch_of('next_delivery')})
GROUP BY ALL"""

RELOAD_SALE_DAYS_SQL = f"""
WITH conformed AS ({CONFORM_STORED_TYPES_SQL}),
days AS (SELECT "date" FROM conformed GROUP BY "date" HAVING NOT bool_or(refused))
SELECT "date" AS report_date, channel, {_UNITS} FROM conformed WHERE "date" IN (FROM days) GROUP BY ALL
UNION ALL
SELECT report_date, channel, total_sales, total_revenue FROM reporting_daily WHERE report_date NOT IN (FROM days)"""

TOP_PRODUCTS_BETWEEN_SQL = f"""
WITH {_DAY_CTE},
sold AS (SELECT product_id, {_UNITS} FROM staged_history, day WHERE "date" BETWEEN d - 29 AND d GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, total_revenue DESC, product_id) AS INTEGER) AS rank, *
FROM sold QUALIFY rank <= 5"""

NOWCAST_DAILY_TOTALS_SQL = f"""
WITH repaired AS ({STAGING_REPAIR_SQL}),
lagged AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS loaded FROM repaired),
newest AS (SELECT max(loaded) AS day, max(loaded - "date") AS longest FROM lagged),
steps AS (SELECT unnest(range(0, longest)) AS k FROM newest),
growth AS (
  SELECT k, coalesce(sum(quantity) FILTER (WHERE loaded - "date" <= k + 1)
         / nullif(CAST(sum(quantity) FILTER (WHERE loaded - "date" <= k) AS DOUBLE), 0), 1) AS growth
  FROM steps, newest, lagged WHERE newest.day - "date" >= k + 1 GROUP BY k),
totals AS (SELECT "date", channel, {_UNITS} FROM repaired GROUP BY ALL),
factors AS (
  SELECT days."date", coalesce(product(growth), 1) AS factor
  FROM (SELECT DISTINCT "date" FROM totals) days CROSS JOIN newest LEFT JOIN growth ON k >= newest.day - days."date" GROUP BY ALL)
SELECT totals.*, factor, total_sales * factor AS expected_sales, CAST(total_revenue AS DOUBLE) * factor AS expected_revenue
FROM totals JOIN factors USING ("date")"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH repaired AS ({STAGING_REPAIR_SQL}), {_DAY_CTE},
products AS (
  SELECT channel, product_id,
         coalesce(sum(quantity) FILTER (WHERE "date" > d - 7), 0) AS u1, coalesce(sum(quantity) FILTER (WHERE "date" <= d - 7), 0) AS u0,
         coalesce(sum(total_revenue) FILTER (WHERE "date" > d - 7), 0) AS r1, coalesce(sum(total_revenue) FILTER (WHERE "date" <= d - 7), 0) AS r0
  FROM repaired, day WHERE "date" BETWEEN d - 13 AND d GROUP BY ALL)
SELECT channel, CAST(sum(r0) AS DECIMAL(18, 2)) AS revenue_before, CAST(sum(r1) AS DECIMAL(18, 2)) AS revenue_now,
       coalesce(sum((u1 - u0) * (CAST(r0 AS DOUBLE) / u0)) FILTER (WHERE u0 <> 0 AND u1 <> 0), 0) AS volume_effect,
       coalesce(sum((CAST(r1 AS DOUBLE) / u1 - CAST(r0 AS DOUBLE) / u0) * u1) FILTER (WHERE u0 <> 0 AND u1 <> 0), 0) AS price_effect,
       CAST(coalesce(sum(r1) FILTER (WHERE u0 = 0 OR u1 = 0), 0) AS DECIMAL(18, 2)) AS new_products,
       CAST(-coalesce(sum(r0) FILTER (WHERE u0 = 0 OR u1 = 0), 0) AS DECIMAL(18, 2)) AS lost_products
FROM products GROUP BY channel"""

_TESTED_NUMBER = "CASE column_name WHEN 'quantity' THEN quantity WHEN 'price_per_unit' THEN price_per_unit END"
_TESTED_TEXT = " ".join(f"WHEN '{c}' THEN {c}" for c in ("product_id", "r.channel", "store_id", "note")).replace("'r.", "'")

APPLY_SALE_RULES_SQL = f"""
WITH {CLEANING_CTES},
r AS (SELECT row_number() OVER () AS n, {PARSED_COLS_SQL} FROM deduped),
tested AS (
  SELECT n, rule_id, CASE
    WHEN "check" = 'filled' THEN CASE column_name WHEN 'timestamp' THEN "timestamp" IS NULL WHEN 'quantity' THEN quantity IS NULL
      WHEN 'price_per_unit' THEN price_per_unit IS NULL {_TESTED_TEXT.replace(' WHEN', ' IS NULL WHEN')} IS NULL END
    WHEN "check" = 'above' THEN {_TESTED_NUMBER} <= {_dec('value')}
    WHEN "check" = 'at_least' THEN {_TESTED_NUMBER} < {_dec('value')}
    WHEN "check" = 'at_most' THEN {_TESTED_NUMBER} > {_dec('value')}
    WHEN "check" = 'longest' AND regexp_full_match(value, '[0-9]+')
      THEN length(CASE column_name {_TESTED_TEXT} END) > TRY_CAST(value AS HUGEINT) END AS breaks
  FROM r JOIN sale_rules s ON s.channel IS NULL OR s.channel = r.channel)
SELECT {PARSED_COLS_SQL}, broken
FROM r JOIN (SELECT n, list(rule_id ORDER BY rule_id) AS broken FROM tested WHERE breaks GROUP BY n) USING (n)"""
