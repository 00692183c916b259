"""Field parsers on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.fields import (
    csv_field_count,
    csv_fields,
    parse_decimal,
    parse_timestamp,
    strip_comment,
    timestamp_format,
)

CSV_CASES = [
    (",P661,x,5", ["", "P661", "x", "5"]),
    ("a,,b", ["a", "", "b"]),
    ("a,", ["a", ""]),
    (",", ["", ""]),
    ("a", ["a"]),
    ('"x,y",z', ["x,y", "z"]),
    ('x,"a,b",y', ["x", "a,b", "y"]),
    (',"q""t",', ["", 'q"t', ""]),
    ('"a""b",,"c"', ['a"b', "", "c"]),
    ('"ab"x,"c,d" "e"', ["abx", 'c,d "e"']),
    ("  padded , kept ", ["  padded ", " kept "]),
    ("P#12,web_app", ["P#12", "web_app"]),
]


def test_csv_fields_and_counts(spark):
    df = spark.createDataFrame([(line,) for line, _ in CSV_CASES], "line string")
    got = {r.line: (r.f, r.n) for r in df.select("line", csv_fields("line").alias("f"), csv_field_count("line").alias("n")).collect()}
    for line, fields in CSV_CASES:
        assert got[line] == (fields, len(fields)), line


TS_CASES = [
    ("9/12/2025 9:20", dt.datetime(2025, 9, 12, 9, 20)),
    ("09/02/2025 14:05", dt.datetime(2025, 9, 2, 14, 5)),
    ("2025-09-12 09:20:31", dt.datetime(2025, 9, 12, 9, 20, 31)),
    ("2025-02-30 10:00:00", None),
    ("13/45/2025 9:00", None),
    ("09/12/25", None),
    ("not-a-date", None),
    ("2025-09-12 09:20:60", None),
    (" 9/12/2025 9:20", None),
    ("NA", None),
    ("", None),
    (None, None),
]


def test_parse_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TS_CASES], "t string")
    got = [r.ts for r in df.select(parse_timestamp("t").alias("ts")).collect()]
    assert got == [want for _, want in TS_CASES]


def test_timestamp_format(spark):
    df = spark.createDataFrame([("9/12/2025 9:20",), ("2025-09-12 09:20:31",), ("null",), ("x",)], "t string")
    assert [r.f for r in df.select(timestamp_format("t").alias("f")).collect()] == ["month_first", "iso", "missing", "unparsed"]


@pytest.mark.parametrize(
    "text,want",
    [
        ("2", 2.0),
        ("2.0", 2.0),
        ("-3", -3.0),
        (".5", 0.5),
        ("1e1", 10.0),
        ("12.", 12.0),
        ("0", 0.0),
        ("inf", None),
        ("NaN", None),
        ("x", None),
        ("two", None),
        ("$5.00", None),
        ("1,200.00", None),
        ("12.5.0", None),
        (" 5", None),
        ("N/A", None),
        (None, None),
    ],
)
def test_parse_decimal(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_decimal("v").alias("d")).first().d == want


def test_strip_comment(spark):
    rows = [
        ("a,b # note", "a,b"),
        ("# whole line", ""),
        ('"P#12",x', '"P'),
        ("no comment  ", "no comment  "),
        ("x # nbsp", "x"),
    ]
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    assert [r.s for r in df.select(strip_comment(F.col("line")).alias("s")).collect()] == [want for _, want in rows]


def test_line_ends_overflows_and_year_zero_do_not_parse(spark):
    texts = ["12\n", "1e999", "-1e999", "9/12/2025 9:20\n", "2025-09-12 09:20:00\n", "0000-01-01 00:00:00", "1/1/0000 0:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {tuple(r) for r in df.select(parse_decimal("t"), parse_timestamp("t")).collect()} == {(None, None)}
