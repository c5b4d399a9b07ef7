"""Message sink and keyed advice store."""

from __future__ import annotations

import json


def test_a_store_without_advice_is_empty(spark, scratch):
    from vitalstream.plans import feeds
    # Made-up input: a notice that is rejected, so nothing is delivered.
    spark.sql("SELECT 1L AS msg_id, X'00' AS payload, TIMESTAMP '2025-03-03' AS publish_time").write.parquet(
        f"{scratch}/notices.parquet")
    spark.sql("SELECT 'data/a.gz' AS object_name, 1 AS line_no, '' AS line").write.parquet(
        f"{scratch}/reading_lines.parquet")
    stored = feeds.advice_store(spark, scratch)
    assert stored.columns == ["account", "window_start", "window_end", "total_steps", "avg_glucose", "recommendation"]
    assert stored.count() == 0


def test_advice_is_stored_from_tables_of_several_files(spark, scratch):
    from vitalstream.plans import feeds
    # Made-up notices and readings: each object has one line and its own notice.
    both = spark.range(4).selectExpr("id", "concat('r', id, '.gz') AS file").repartition(2)
    both.selectExpr("id AS msg_id", """encode(concat('{"event_time": "2025-03-03T00:00:00", "bucket_name": \
"vitals-landing-demo", "folder_name": "data", "file_name": "', file, '"}'), 'UTF-8') AS payload""",
                    "TIMESTAMP '2025-03-03' AS publish_time").write.parquet(f"{scratch}/notices.parquet")
    both.selectExpr("concat('data/', file) AS object_name", "1 AS line_no", """concat('{"account": "A', id, \
'", "time": 60, "steps_count": ', id, ', "glucose_level": 90}') AS line""").write.parquet(f"{scratch}/reading_lines.parquet")
    got = feeds.advice_store(spark, scratch).where("window_end = TIMESTAMP '1970-01-01 00:05:00'")
    assert sorted((r.account, r.total_steps) for r in got.collect()) == [("A0", 0), ("A1", 1), ("A2", 2), ("A3", 3)]
