"""Windowed aggregates: golden rows, the fused plan and its laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vitalstream.operators import readings as R
from vitalstream.operators import vitals as V
from vitalstream.operators import windows as W

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

# Made-up readings: both sides of a window edge, a real zero, trailing rows and a gap.
GOLDEN = [("A", 0, 10, 100.0), ("A", 299, 20, 110.0), ("A", 300, 5, 150.0),
          ("A", 600, 7, 80.0), ("B", 60, 0, 90.0), ("B", 1500, 40, 120.0)]

EXPECTED_VITALS = {
    ("A", 300): (30, 105.0), ("A", 600): (5, 120.0), ("A", 900): (7, 110.0),
    ("A", 1200): (0, 115.0), ("A", 1500): (0, 80.0),
    ("B", 300): (0, 90.0), ("B", 600): (0, 90.0), ("B", 900): (0, 90.0),
    ("B", 1800): (40, 120.0), ("B", 2100): (0, 120.0), ("B", 2400): (0, 120.0),
}


@pytest.fixture
def golden(spark):
    rows = [(a, i + 1, float(T0 + t), s, g) for i, (a, t, s, g) in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "account string, line_no int, time double, "
                                     "steps_count bigint, glucose_level double")
    return df.withColumn("object_name", F.lit("o")).withColumn("ts", R.event_time(F.col("time")))


def _by_end(df, value_cols):
    out = {}
    for r in df.collect():
        end = int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) - T0
        out[(r.account, end)] = tuple(r[c] for c in value_cols)
    return out


def test_golden_vitals(golden):
    got = _by_end(V.account_vitals(golden), ["total_steps", "avg_glucose"])
    assert got == EXPECTED_VITALS


def test_golden_literal_plan(golden):
    got = _by_end(V.account_vitals_literal(golden), ["total_steps", "avg_glucose"])
    assert got == EXPECTED_VITALS


def test_golden_steps_10min(golden):
    got = _by_end(W.steps_10min(golden), ["total_steps"])
    assert got == {("A", 600): (35,), ("A", 1200): (7,), ("B", 600): (0,), ("B", 1800): (40,)}


@pytest.fixture(scope="module")
def table_readings(spark, sf01):
    return R.parse_readings(spark.read.parquet(f"{sf01}/reading_lines.parquet")).cache()


def test_fused_equals_literal(table_readings):
    fused = V.account_vitals(table_readings)
    literal = V.account_vitals_literal(table_readings)
    a = {(r.account, r.window_end): (r.total_steps, r.avg_glucose) for r in fused.collect()}
    b = {(r.account, r.window_end): (r.total_steps, r.avg_glucose) for r in literal.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        x, y = a[k][1], b[k][1]
        assert (x != x and y != y) or abs(x - y) <= 1e-9 * max(1.0, abs(x))


def test_step_totals_conserve_steps(table_readings):
    total = table_readings.agg(F.sum("steps_count")).first()[0]
    for agg in (W.steps_5min(table_readings), W.steps_10min(table_readings),
                V.account_vitals(table_readings)):
        assert agg.agg(F.sum("total_steps")).first()[0] == total


def test_each_reading_in_three_sliding_windows(table_readings):
    per = W.sliding_windows(table_readings).groupBy("object_name", "line_no").count()
    assert per.where("count != 3").count() == 0
    assert per.count() == table_readings.count()


def test_partitioning_changes_nothing(table_readings):
    a = W.steps_10min(table_readings)
    b = W.steps_10min(table_readings.repartition(37, "line_no"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_combine_per_key_takes_any_aggregate(table_readings):
    a = W.combine_per_key(table_readings, F.sum("steps_count"), 600, name="total_steps")
    assert a.exceptAll(W.steps_10min(table_readings)).count() == 0
    m = W.combine_per_key(table_readings, F.max("steps_count"), 600, name="top")
    assert m.count() == a.count()


def test_tumbling_windows_start_on_boundaries(table_readings):
    tw = W.tumbling_windows(table_readings)
    assert tw.count() == 2 * table_readings.count()
    bad = tw.where((F.unix_seconds("window_start") % F.col("size_seconds") != 0)
                   | (F.unix_seconds("window_end") - F.unix_seconds("window_start")
                      != F.col("size_seconds")))
    assert bad.count() == 0


def test_glucose_excursions(spark):
    from vitalstream.operators import excursions as X
    # Made-up vitals rows: a two-window high episode, a gap, a low window.
    base = dt.datetime(2024, 1, 1)
    rows = [("A", 0, 200.0, 1), ("A", 1, 190.0, 2), ("A", 2, 120.0, 3), ("A", 3, 185.0, 4),
            ("A", 5, 60.0, 5), ("B", 0, float("nan"), 6), ("B", 1, 100.0, 7)]
    df = spark.createDataFrame(
        [(a, base + dt.timedelta(minutes=5 * i), base + dt.timedelta(minutes=5 * i + 5), g, s)
         for a, i, g, s in rows],
        "account string, window_start timestamp, window_end timestamp, avg_glucose double, "
        "total_steps long")
    got = sorted((r.account, r.kind, r.n_windows, r.extreme_glucose, r.total_steps)
                 for r in X.glucose_excursions(df).collect())
    assert got == [("A", "high", 1, 185.0, 4), ("A", "high", 2, 200.0, 3), ("A", "low", 1, 60.0, 5)]


def test_daily_summary_conserves_steps_and_counts(table_readings):
    days = V.daily_summary(table_readings)
    total = table_readings.agg(F.sum("steps_count"), F.count("*")).first()
    got = days.agg(F.sum("total_steps"), F.sum("n_readings")).first()
    assert tuple(got) == tuple(total)
    assert days.where(F.unix_seconds("day_start") % 86400 != 0).count() == 0


def test_golden_daily_summary(golden):
    rows = {r.account: (r.n_readings, r.total_steps, r.avg_glucose)
            for r in V.daily_summary(golden).collect()}
    assert rows == {"A": (4, 42, 110.0), "B": (2, 40, 105.0)}


def test_advice_measures_equal_two_aggregations(table_readings):
    separate = (W.rewindow(W.steps_5min(table_readings), "steps", "total_steps")
                .unionByName(W.rewindow(W.glucose_moving_avg(table_readings), "glucose", "avg_glucose")))

    def values(df):
        return {(r.measure, r.account, r.window_start, r.window_end): r.value for r in df.collect()}

    got, want = values(W.advice_measures(table_readings)), values(separate)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], nan_ok=True) for k in want)


def test_a_plain_function_combines_like_an_aggregate(spark, sf001, monkeypatch):
    import math
    from vitalstream.operators import readings as R
    valid = R.parse_readings(spark.read.parquet(f"{sf001}/reading_lines.parquet")).repartition(7)
    monkeypatch.setattr(W, "_HELD", 50)
    sums = W.combine_with(valid, sum, name="total_steps")
    assert sorted(map(str, sums.collect())) == sorted(map(str, W.steps_10min(valid).collect()))
    divisors = W.combine_with(valid, lambda values: math.gcd(*values)).select("account", "window_start", "value")
    expected = {}
    for r in valid.select("account", F.window("ts", "10 minutes").start.alias("at"), "steps_count").collect():
        expected[r.account, r.at] = math.gcd(expected.get((r.account, r.at), 0), r.steps_count)
    assert {(r.account, r.window_start): r.value for r in divisors.collect()} == expected
    assert W.combine_with(valid.limit(0), sum).count() == 0
