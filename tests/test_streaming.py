"""Streaming jobs: stream equals batch, restarts and late data."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from vitalstream.operators import quality as Q
from vitalstream.plans import feeds as feeds_jobs


T0 = 1704067200


def test_lag_counts_every_reading(spark):
    rows = [("A", T0 + 10, 5, T0 + 20), ("A", T0 + 30, 7, T0 + 900), ("A", T0 + 700, 1, T0 + 650)]
    delivered = spark.createDataFrame(rows, "account string, t bigint, steps_count bigint, p bigint").selectExpr(
        "account", "timestamp_seconds(t) AS ts", "steps_count", "timestamp_seconds(p) AS publish_time")
    lag = {r.window_end: (r.lag_seconds, r.n_readings, r.n_late)
           for r in Q.feed_lag(delivered).where("feed = 'steps'").collect()}
    assert sorted(lag.values()) == [(-550.0, 1, 0), (300.0, 2, 1)]


def test_a_table_may_be_one_file_or_a_folder_of_files(spark, scratch):
    # Made-up messages; the second part repeats one of the first.
    parts = [[(1, b"a"), (2, b"\xff")], [(2, b"\xff"), (3, b"")]]
    for part in parts:
        rows = [(n, payload, dt.datetime(2025, 3, 3, 0, n)) for n, payload in part]
        spark.createDataFrame(rows, "msg_id long, payload binary, publish_time timestamp").coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/folder/notices.parquet")
        spark.createDataFrame([(9,)], "other long").write.mode("append").parquet(f"{scratch}/folder/events.parquet")
    spark.read.parquet(f"{scratch}/folder/notices.parquet").coalesce(1).write.parquet(f"{scratch}/one")
    os.makedirs(f"{scratch}/file")
    shutil.copyfile(*glob.glob(f"{scratch}/one/*.parquet"), f"{scratch}/file/notices.parquet")
    for form in ("folder", "file"):
        got = feeds_jobs.message_source(spark, f"{scratch}/{form}")
        assert got.columns == ["msg_id", "publish_time", "value"]
        assert sorted((r.msg_id, bytes(r.value)) for r in got.collect()) == [(1, b"a"), (2, b"\xff"), (3, b"")]
