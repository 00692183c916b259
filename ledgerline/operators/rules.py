"""Validation rules kept as data: each row of a table names a column, a check and what to compare with.

The rules become column expressions, so all of them are tested in one pass over the sales. They are read
to the driver, since a rule is written by hand and a table of them stays small.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.schemas import PARSED_COLUMNS, SALE_FIELDS

NUMBER_COLUMNS = ["quantity", "price_per_unit"]
TEXT_COLUMNS = ["product_id", "channel", "store_id", "note"]
PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LONGEST_TEXT = 2**31 - 1

# How a number breaks each check.
NUMBER_CHECKS: dict[str, Callable[[Column, float], Column]] = {
    "above": lambda c, value: c <= value,
    "at_least": lambda c, value: c < value,
    "at_most": lambda c, value: c > value,
}


def broken_by(rule: Row) -> Column | None:
    """True for parsed sales that break the rule; None for a rule that can't be used."""
    name, value = rule["column_name"], rule["value"] or ""
    if rule["check"] == "filled" and name in SALE_FIELDS:
        breaks = F.col(name).isNull()
    elif rule["check"] in NUMBER_CHECKS and name in NUMBER_COLUMNS and PLAIN_DECIMAL.fullmatch(value):
        breaks = NUMBER_CHECKS[rule["check"]](F.col(name), float(value))
    elif rule["check"] == "longest" and name in TEXT_COLUMNS and re.fullmatch("[0-9]+", value):
        breaks = F.length(name) > min(int(value), LONGEST_TEXT)
    else:
        return None
    if rule["channel"] is not None:
        breaks = breaks & (F.col("channel") == rule["channel"])
    return F.coalesce(breaks, F.lit(False))  # missing and unparsed values pass


def apply_rules(sales: DataFrame, rules: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Parsed sales that break a rule, with the ids of those rules in `broken`; and the unusable rules."""
    known = sorted(rules.collect(), key=lambda r: r["rule_id"])
    tests = [(r, broken_by(r)) for r in known]
    marks = [F.when(breaks, F.lit(r["rule_id"]).cast("long")) for r, breaks in tests if breaks is not None]
    broken = F.array_compact(F.array(*marks)) if marks else F.array().cast("array<long>")
    found = sales.select(*PARSED_COLUMNS, broken.alias("broken")).where(F.size("broken") > 0)
    return found, [r for r, breaks in tests if breaks is None]
