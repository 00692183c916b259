"""Column expressions that turn landed text fields into typed values.

All of them are built from Spark's own SQL functions, so they stay inside whole-stage
codegen and never leave the JVM.  None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MISSING_TOKENS

# M/d/yyyy H:mm or d/M/yyyy H:mm: 1-2 digit month, day and hour, 2-digit minute.
SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
# yyyy-MM-dd HH:mm:ss.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A number whose whole digits are parted by commas into groups of three.
GROUPED_PATTERN = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?([eE][+-]?\d+)?\z"
# White space that a right-trim removes, Unicode spaces such as U+00A0 included.
TRAILING_SPACE_PATTERN = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"
# Leading or trailing white space of a key, U+00A0 included.
EDGE_SPACE_PATTERN = r"^[\s\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+$"
# One CSV field, starting at the line start or just after a comma: a double-quoted run with
# doubled quotes inside and what follows it, or anything up to the next comma.  The comma is looked behind rather
# than consumed, so an empty first field does not swallow the field after it.  Possessive
# quantifiers keep the match iterative, so fields of any length cannot overflow the stack.
CSV_FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# The quoted run that opens a field, and the text after its closing quote.
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a text field is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The field itself, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).cast("int")


def _slash_ts(text: Column, month: int, day: int) -> Column:
    def part(i: int) -> Column:
        return _group(text, SLASH_PATTERN, i)

    return F.when(
        text.rlike(SLASH_PATTERN) & (part(3) > 0),
        F.try_make_timestamp_ntz(part(3), part(month), part(day), part(4), part(5), F.lit(0)),
    )


def _month_first_ts(text: Column) -> Column:
    return _slash_ts(text, month=1, day=2)


def _iso_ts(text: Column) -> Column:
    def part(i: int) -> Column:
        return _group(text, ISO_PATTERN, i)

    # make_timestamp reads second 60 as the next minute; a written time never has it.
    return F.when(
        text.rlike(ISO_PATTERN) & (part(1) > 0) & (part(6) < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def parse_timestamp(c: Column | str) -> Column:
    """Sale time as timestamp_ntz, or null when the text is missing or names no real time (year 0 has none)."""
    text = null_if_missing(c)
    return F.coalesce(_month_first_ts(text), _iso_ts(text))


def parse_day_first_timestamp(c: Column | str) -> Column:
    """As parse_timestamp, but of a date with slashes the first number is the day."""
    text = null_if_missing(c)
    return F.coalesce(_slash_ts(text, month=2, day=1), _iso_ts(text))


def timestamp_format(c: Column | str) -> Column:
    """Which layout a timestamp text uses: month_first, iso, missing or unparsed."""
    c = _col(c)
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(_month_first_ts(c).isNotNull(), F.lit("month_first"))
        .when(_iso_ts(c).isNotNull(), F.lit("iso"))
        .otherwise(F.lit("unparsed"))
    )


def utc_micros(ntz: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC, whatever the session zone."""
    return F.unix_micros(
        F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), F.second(ntz), F.lit("UTC"))
    )


def utc_day(c: Column | str) -> Column:
    """The day of a time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """A plain decimal text as double, or null.  inf, NaN, '$5.00', '1,200.00', 'two' and '1e999' give null."""
    text = null_if_missing(c)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def plain_amount(c: Column | str) -> Column:
    """An amount's text without outer spaces, one leading '$' and thousands commas."""
    text = F.regexp_replace(F.trim(_col(c)), r"^\$", "")
    return F.when(text.rlike(GROUPED_PATTERN), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def strip_comment(c: Column | str) -> Column:
    """Cut a line at its first '#', even inside quotes, and right-trim only lines that were cut."""
    c = _col(c)
    return F.when(
        F.instr(c, "#") > 0,
        F.regexp_replace(F.substring_index(c, "#", 1), TRAILING_SPACE_PATTERN, ""),
    ).otherwise(c)


def _has_quote(c: Column) -> Column:
    return F.instr(c, '"') > 0


def _quoted_csv_fields(c: Column) -> Column:
    raw = F.regexp_extract_all(c, F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.rlike(QUOTED_PATTERN),
            F.concat(
                F.replace(F.regexp_extract(x, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')), F.regexp_extract(x, QUOTED_PATTERN, 2)
            ),
        ).otherwise(x),
    )


def csv_fields(c: Column | str) -> Column:
    """Split one CSV line into its fields: comma separated, '"' quoting, doubled quotes inside.

    Field white space is kept.  Quoted fields lose their quotes and have doubled quotes undone.
    A line without a quote is split on its commas; only quoted lines go through the regex.
    """
    c = _col(c)
    return F.when(_has_quote(c), _quoted_csv_fields(c)).otherwise(F.split(c, ",", -1))


def csv_field_count(c: Column | str) -> Column:
    """How many fields csv_fields finds in a line, counting commas when the line has no quote."""
    c = _col(c)
    commas = F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))
    return F.when(_has_quote(c), F.size(_quoted_csv_fields(c))).otherwise(commas + 1)


def trim_white_space(c: Column | str) -> Column:
    """Text without leading and trailing white space of any kind that Unicode knows."""
    return F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def normal_key(c: Column | str) -> Column:
    """A key with surrounding white space (U+00A0 included) removed and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, ""))
