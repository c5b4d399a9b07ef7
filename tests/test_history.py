"""The history of readings, its reconciliation with the steps feed, and gaps."""

from __future__ import annotations

import collections
import json

from pyspark.sql import functions as F

from vitalstream.operators import gaps as G
from vitalstream.operators import history as H
from vitalstream.operators import notifications as N
from vitalstream.operators import vitals as V
from vitalstream.plans import history, readings
from vitalstream.plans.feeds import steps_feed


def _lines(spark, *values):
    """Made-up lines: (object, account, time, steps, glucose), numbers as they are to be written."""
    rows = [(o, i, f'{{"account": {json.dumps(a)}, "time": {t}, "steps_count": {s}, "glucose_level": {g}}}')
            for i, (o, a, t, s, g) in enumerate(values)]
    return spark.createDataFrame(rows, "object_name string, line_no int, line string")


def test_readings_are_equal_by_value(spark, scratch):
    lines = _lines(spark, ("x", "A", 86400, 5, "NaN"), ("y", "A", "86400.0", 5, "NaN"), ("x", "A", 5, 5, "0.0"),
                   ("x", "A", "5.00", 5, "-0.0"), ("x", "A ", 5, 5, "0.0"), ("x", "a", 4102444800, -5, 1),
                   ("x", "A", "9223372036854.0", 5, 1), ("x", "A", 5, "5.0", 1))
    for _ in range(2):
        history.store_history(lines, f"{scratch}/table", f"{scratch}/rejects")
    stored = history.read_history(spark, f"{scratch}/table")
    got = {(str(r.day), r.account): r.copies for r in stored.select(F.col("day").cast("string"), "account", "copies").collect()}
    assert got == {("1970-01-02", "A"): 2, ("1970-01-01", "A"): 2, ("1970-01-01", "A "): 1, ("2100-01-01", "a"): 1,
                   ("+294247-01-10", "A"): 1}
    # New lines of one day replace that day alone.
    history.store_history(_lines(spark, ("x", "B", 7, 1, 1)), f"{scratch}/table", f"{scratch}/rejects")
    days = history.read_history(spark, f"{scratch}/table").groupBy(F.col("day").cast("string")).agg(F.max("account"))
    assert dict(map(tuple, days.collect())) == {"1970-01-01": "B", "1970-01-02": "A", "2100-01-01": "a", "+294247-01-10": "A"}


def test_the_stored_history_is_read_without_moving_it(spark, scratch):
    history.store_history(_lines(spark, ("x", "A", 5, 1, 1), ("y", "A", 90000, 1, 1)), f"{scratch}/table", f"{scratch}/rejects")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table of any size
    try:
        stored = history.read_history(spark, f"{scratch}/table")
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert stored.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_history_accounts_for_every_reading(spark, sf001):
    stored = history.readings_history(spark, sf001).cache()
    valid = readings.valid_readings(spark, sf001)
    assert stored.agg(F.sum("copies")).first()[0] == valid.count()
    assert stored.count() == valid.select(*H.READING).distinct().count()
    assert stored.where("day <> CAST(ts AS DATE)").count() == 0


def test_reconciliation_explains_the_published_totals(spark, sf001):
    found = history.steps_reconciliation(spark, sf001).collect()
    assert any(r.repeated_readings for r in found) and any(r.missing_readings for r in found)
    published = {(r.account, r.window_start): r.total_steps for r in steps_feed(spark, sf001).collect()}
    stored = {(r.account, r.start): r.steps for r in readings.valid_readings(spark, sf001).dropDuplicates(H.READING)
              .groupBy("account", F.window("ts", "10 minutes").start.alias("start")).agg(F.sum("steps_count").alias("steps")).collect()}
    for r in found:
        key = r.account, r.window_start
        assert r.published_steps == published.pop(key, 0) and r.stored_steps == stored.pop(key)
        assert r.published_steps == r.stored_steps + r.repeated_steps - r.missing_steps
    assert published == stored


def test_gaps_are_the_boundaries_without_vitals(spark, sf001):
    valid = readings.valid_readings(spark, sf001).where("ts < '2026-01-01'").cache()
    covered = collections.defaultdict(set)
    for r in V.account_vitals(valid).select("account", F.unix_seconds("window_end").alias("at")).collect():
        covered[r.account].add(r.at)
    expected = set()
    for account, at in covered.items():
        at = sorted(at)
        expected |= {(account, a + 300, b - 300, (b - a) // 300 - 1) for a, b in zip(at, at[1:]) if b - a > 300}
    found = G.vitals_gaps(valid).cache()
    assert expected and expected == {tuple(r) for r in found.select(
        "account", F.unix_seconds("first_missing"), F.unix_seconds("last_missing"), "missing_rows").collect()}
    assert found.where("last_reading >= first_missing OR next_reading < last_missing").count() == 0


def test_a_reading_of_the_far_future_gives_one_gap(spark):
    rows = [("A", t) for t in (0, 0, 299.5, 1199, 9.2e12)] + [("B", 300.0), ("B", 1499.0), ("C", 300.0), ("C", 1500.0)]
    df = spark.createDataFrame([(a, float(t)) for a, t in rows], "account string, t double").selectExpr(
        "account", "timestamp_seconds(t) AS ts")
    got = G.vitals_gaps(df).selectExpr("account", "unix_seconds(first_missing)", "unix_seconds(last_missing)", "missing_rows")
    last = int(9.2e12) // 300 * 300
    assert sorted(map(tuple, got.collect())) == [("A", 2100, last, (last - 2100) // 300 + 1), ("C", 1500, 1500, 1)]


def test_redelivered_messages_change_nothing(spark, sf001):
    notices = spark.read.parquet(f"{sf001}/notices.parquet")
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    once, twice = (sorted(map(tuple, H.reconcile_steps(lines, N.parse_notifications(n)).collect()))
                   for n in (notices, notices.unionAll(notices)))
    assert once == twice
