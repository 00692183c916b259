"""Landed-row streams keep late, resent and old sales (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import time

from ledgerline.session import new_run_folder
from ledgerline.streaming import pipelines
from ledgerline.streaming.sources import SALE_ROW_SCHEMA, sale_row_stream


def test_every_arrival_counts_once(spark):
    root = new_run_folder(spark, "stream_rows")
    noon = dt.datetime(2025, 5, 2, 12)

    def row(file, landed, time, quantity):
        return {"file_name": file, "line_no": 1, "file_modified": landed, "timestamp": time, "product_id": "LAMP",
                "channel": "kiosk", "quantity": quantity, "price_per_unit": "2"}

    arrivals = [
        [row("a.csv", noon, "2025-05-02 11:10:00", "1"), row("a.csv", noon, "2025-05-02 11:10:00", "1.0")],
        [row("b.csv", noon - dt.timedelta(hours=5), "2025-05-02 11:20:00", "2")],  # landed before the first
        [row("a.csv", noon + dt.timedelta(days=3), "5/2/2025 11:10", "1")],  # sent again
        [row("c.csv", noon, "2023-01-01 00:30:00", "4"), row("c.csv", noon, None, "4")],
    ]
    counts = pipelines.RunCountsLog()
    spark.streams.addListener(counts)
    for rows in arrivals:
        spark.createDataFrame(rows, SALE_ROW_SCHEMA).write.mode("append").parquet(f"{root}/landed")
        stream = sale_row_stream(spark, f"{root}/landed")
        pipelines.start_classified(stream, f"{root}/rows", f"{root}/ck", hourly_sink=f"{root}/hours").awaitTermination()
    valid = pipelines.valid_rows(spark, f"{root}/rows")
    assert sorted((r.source_file, r.quantity) for r in valid.collect()) == [("a.csv", 1), ("b.csv", 2), ("c.csv", 4)]
    assert pipelines.rejected_rows(spark, f"{root}/rows").count() == 1
    hours = {r.hour_start: (r.units, r.revenue, r.settled) for r in pipelines.hourly_totals(spark, f"{root}/hours").collect()}
    assert hours == {dt.datetime(2025, 5, 2, 11): (3, 6, False), dt.datetime(2023, 1, 1): (4, 8, True)}
    for _ in range(100):  # listeners hear of a micro-batch a little after it ends
        if len(counts.counts) == len(arrivals):
            break
        time.sleep(0.1)
    spark.streams.removeListener(counts)
    logged = [(c["batch_id"], c["input_rows"], c["repeats"], c["invalid"], c["valid"]) for c in counts.counts]
    assert logged == [(0, 2, 1, 0, 1), (1, 1, 0, 0, 1), (2, 1, 1, 0, 0), (3, 2, 0, 1, 1)]
    provider = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" not in spark.conf.get(provider)  # only the stream keeps its state there
