"""Jobs over all landed sales shuffle them once and don't group them before, on sales made up for the test."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.operators.cleaning import CleanRun, batch_from_sale_rows
from ledgerline.operators.deliveries import resent_files
from ledgerline.operators.fences import with_landing_day
from ledgerline.streaming.pipelines import DISK_STATE

LANDED = "file_name string, line_no long, timestamp string, product_id string, channel string, quantity string, price_per_unit string, store_id string, note string"


def plan(df, steps: str = r"(\w*Aggregate|Exchange hashpartitioning\(\w+)") -> list[str]:
    """The steps of the plan that match, by default aggregates and shuffles, the last one first."""
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return re.findall(steps, out.getvalue())


def landed(spark):
    rows = [("a.csv", i, "2025-09-01 10:00:00", "P1", "web", q, "1", None, None) for i, q in enumerate(("0", "-0", "2", "2.0"))]
    return spark.createDataFrame(rows, LANDED)


def test_repeats_are_grouped_after_the_shuffle(spark):
    run = CleanRun(batch_from_sale_rows(landed(spark)), persist=False)
    steps = plan(run.flagged)
    assert steps[-1] == "Exchange hashpartitioning(source_file" and len([s for s in steps if "Exchange" in s]) == 1
    assert sorted(r.quantity for r in run.deduplicated.collect()) == [0, 2]


def test_more_rows_make_more_partitions_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 100)
    rows = [("a.csv", i, "2025-09-01 10:00:00", f"P{i}", "web", "1", "1", None, None) for i in range(5000)]
    batch = batch_from_sale_rows(spark.createDataFrame(rows, LANDED))
    grouped = CleanRun(batch, persist=False).flagged.groupBy(F.spark_partition_id()).count()
    sizes = [r["count"] for r in grouped.collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200


def test_sales_of_deliveries_meet_after_one_shuffle(spark):
    earlier = landed(spark).withColumn("file_name", F.concat("file_name", F.lit(".old")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = resent_files(landed(spark), earlier)
        shuffles = [s for s in plan(found) if "Exchange" in s]
        assert [tuple(r) for r in found.collect()] == [("a.csv", 2, "a.csv.old", 2, True)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The delivery is read for its number of sales and for the join; the other three shuffle figures per file.
    assert sorted(shuffles) == 3 * ["Exchange hashpartitioning(file_name"] + 3 * ["Exchange hashpartitioning(sale"]


def test_sales_are_not_sorted_to_find_their_landing_day(spark):
    sales = landed(spark).withColumn("file_modified", F.timestamp_seconds(F.col("line_no") * 86_400))
    dated = with_landing_day(batch_from_sale_rows(sales), sales)
    assert plan(dated, r"\b(Sort|\w+Join)\b") == ["ShuffledHashJoin"]
    assert {str(r.landing_day) for r in dated.collect()} == {"1970-01-04"} and dated.count() == 4


def test_stored_sales_are_not_counted():
    assert DISK_STATE["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] == "false"
