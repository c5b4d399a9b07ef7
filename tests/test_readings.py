"""Line decoding: the Spark rules against a plain-Python statement of them."""

from __future__ import annotations

import math

import brute
from pyspark.sql import functions as F

from vitalstream.operators import readings as R

# Made-up lines for the test, covering each rule and its edges.
ODD_LINES = [
    '{"account": "A1", "time": 1741000000.25, "steps_count": 3, "glucose_level": 101.5}',
    '  {"account": "A1", "time": 1741000000, "steps_count": 0, "glucose_level": 99.0}\r',
    '{"account": 7, "time": 1741000000.5, "steps_count": -2, "glucose_level": NaN}',
    '{"account": "A ", "time": 1e9, "steps_count": 9223372036854775807, "glucose_level": Infinity}',
    '{"account": "A", "time": 1741000000, "steps_count": 9223372036854775808, "glucose_level": 1.0}',
    '{"account": "A", "time": 1741000000, "steps_count": 1.5, "glucose_level": 1.0}',
    '{"account": "A", "time": 1741000000, "steps_count": 7.0, "glucose_level": 1.0}',
    '{"account": "A", "time": 1741000000, "steps_count": 1e3, "glucose_level": 1.0}',
    '{"account": "A", "time": "1741000000", "steps_count": 1, "glucose_level": 1.0}',
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": "NaN"}',
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": null}',
    '{"account": "A", "time": NaN, "steps_count": 1, "glucose_level": 1.0}',
    '{"account": true, "time": 1741000000, "steps_count": 1, "glucose_level": 1.0}',
    '{"account": {"id": 1}, "time": 1741000000, "steps_count": 1, "glucose_level": 1.0}',
    '{"account": "A", "time": 1741000000, "glucose_level": 1.0}',
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": 1.0}x',
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": 1.0}]',
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": 1.0}}',
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": 1.0}, 5',
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": 1.0} {"a": 1}',
    "{'account': 'A', 'time': 1741000000, 'steps_count': 1, 'glucose_level': 1.0}",
    '{"account": "A", "time": 17410',
    '{"account": "\\u00e9t\\u00e9", "time": 1741000000, "steps_count": 1, "glucose_level": 2.0}',
    '{"account": "A", "account": "B", "time": 1741000000, "steps_count": 1, "glucose_level": 2.0}',
    '{"note": {"time": "x"}, "account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0}',
    '{"account": "A", "time": 4102444800.5, "steps_count": 1, "glucose_level": 2.0}',
    '{"account": "A", "time": 1e300, "steps_count": 1, "glucose_level": 2.0}',
    '{"account": "A", "time": 01, "steps_count": 1, "glucose_level": 2.0}',
    '{"m": {"x": [1, {"y": 2}]}, "account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0}',
    '{"m": {"x": 1}, "account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0}}',
    '{"m": {"x": 1}, "account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0}, {"b": 1}',
    '{"m": [1], "account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0}] [',
    '{"note": "}{][", "account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0}',
    '{"note": "a\\"}{", "account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0}',
    '{"account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0,}',
    '{"account": "A", "time": 5, "steps_count": 1, "glucose_level": 2.0} // note',
    "null", "[1, 2]", '"text"', "42", "", "   ", "\t\r", "{}",
    '{"account": "A", "time": 1741000000, "steps_count": 1, "glucose_level": 2.0, "note": "' + "é" * 3000 + '"}',
]


def _compare(rows, got):
    bad = []
    for key, line in rows:
        exp = brute.decode_line(line)
        g = got[key]
        same = (exp[0] == g[0] and exp[1] == g[1] and exp[2] == g[2] and exp[3] == g[3]
                and (exp[4] == g[4] or (exp[4] is not None and g[4] is not None
                                        and math.isnan(exp[4]) and math.isnan(g[4]))))
        if not same:
            bad.append((line, exp, g))
    return bad


def _decode(df):
    return {(r.object_name, r.line_no): (r.reason, r.account, r.time, r.steps_count,
                                         r.glucose_level)
            for r in R.decode_lines(df).collect()}


def test_odd_lines_follow_the_rules(spark):
    df = spark.createDataFrame([("o", i + 1, line) for i, line in enumerate(ODD_LINES)],
                               "object_name string, line_no int, line string")
    got = _decode(df)
    rows = [(("o", i + 1), line) for i, line in enumerate(ODD_LINES)]
    assert _compare(rows, got) == []


def test_table_lines_follow_the_rules(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/reading_lines.parquet")
    got = _decode(lines)
    rows = [((r.object_name, r.line_no), r.line) for r in lines.collect()]
    assert _compare(rows, got) == []


def test_valid_and_rejected_cover_every_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    valid = R.parse_readings(lines)
    rejected = R.reading_rejects(lines)
    assert valid.count() + rejected.count() == lines.count()
    keys = valid.select("object_name", "line_no").union(
        rejected.select("object_name", "line_no"))
    assert keys.distinct().count() == lines.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= set(
        R.REJECT_REASONS)


def test_event_time_keeps_fractions(spark):
    df = spark.createDataFrame([("o", 1, 1741000000.25)], "object_name string, line_no int, time double")
    row = R.reading_event_time(df).select(F.unix_micros("ts").alias("us")).first()
    assert row.us == 1741000000250000


def test_rebalance_keeps_the_bag(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    readings = R.parse_readings(lines)
    spread = R.rebalance(readings, 1000)
    assert spread.rdd.getNumPartitions() == 1000
    assert spread.exceptAll(readings).count() == 0
    assert readings.exceptAll(spread).count() == 0


def test_numeric_accounts_keep_their_spelling(spark):
    spellings = ["7", "7.0", "7.50", "1e3", "-0", "12345678901234567890"]
    lines = [f'{{"x": {{"account": 1.5}}, "account": {s}, "time": 5, "steps_count": 1, "glucose_level": 2.0}}'
             for s in spellings]
    df = spark.createDataFrame([("o", i, line) for i, line in enumerate(lines)], "object_name string, line_no int, line string")
    assert [r.account for r in R.parse_readings(df).orderBy("line_no").collect()] == spellings


def test_number_accounts_keep_their_own_spelling(spark):
    # Made-up lines: members of nested objects and texts that look like members must not be taken.
    rest = '"time": 5, "steps_count": 1, "glucose_level": 2.0}'
    lines = {'{"account": 7, "device": {"account": 7.0}, ' + rest: "7",
             '{"device": {"a": [{"account": 7.0}, "}"]}, "account": 7.00, ' + rest: "7.00",
             '{"account": 7, "note": "{\\"account\\": 7.0}", ' + rest: "7",
             '{"x": "[{", "account": 7e0, "y": "]}", "z": [[[{"account": 7}]]], ' + rest: "7e0",
             '{"account": NaN, ' + rest: "NaN", '{"account": -Infinity, ' + rest: "-Infinity"}
    df = spark.createDataFrame([("o", i, line) for i, line in enumerate(lines)], "object_name string, line_no int, line string")
    assert [r.account for r in R.parse_readings(df).orderBy("line_no").collect()] == list(lines.values())


def test_times_as_far_as_timestamps_reach(spark):
    from vitalstream.operators import vitals, windows
    times = ["9223372036854.775", "-9223372036854.775", "9223372036854.78", "9.21e12", "1e13", "0"]
    lines = [("o", i, f'{{"account": "A", "time": {t}, "steps_count": 4, "glucose_level": 2.0}}') for i, t in enumerate(times)]
    valid = R.parse_readings(spark.createDataFrame(lines, "object_name string, line_no int, line string"))
    assert [r.line_no for r in valid.select("line_no").orderBy("line_no").collect()] == [0, 1, 3, 5]
    assert windows.steps_10min(valid).count() == 2 and vitals.account_vitals(valid).count() == 6


def test_step_totals_beyond_64_bits(spark):
    from vitalstream.operators import vitals, windows
    big = 9 * 10**18
    rows = [("A", 10, big), ("A", 20, big), ("B", 10, big), ("B", 20, big), ("B", 30, -big)]
    df = spark.createDataFrame(rows, "account string, t bigint, steps_count bigint").selectExpr(
        "account", "timestamp_seconds(t) AS ts", "steps_count", "1.0D AS glucose_level")
    for totals in (windows.steps_5min(df), windows.steps_10min(df), vitals.account_vitals(df).where("total_steps IS NULL OR total_steps > 0")):
        assert {r.account: r.total_steps for r in totals.collect()} == {"A": None, "B": big}
