"""Repairs of the bucket's content, and what vitals say about the near future.  The lines are made up for the tests."""

from __future__ import annotations

import json
import math

import numpy as np
from brute import decode_line
from pyspark.sql import functions as F

from vitalstream.operators import notifications as N
from vitalstream.operators import outlook as O
from vitalstream.operators import quality as Q
from vitalstream.operators import repairs as RP
from vitalstream.plans import readings, repairs, windowed
from vitalstream.sources import tables


def _table(spark, lines, name="data/records_1_2_3.gz"):
    return spark.createDataFrame([(name, i, t) for i, t in enumerate(lines, 1)], "object_name string, line_no int, line string")


def _line(account='"A"', time="5", steps="7", glucose="90.5"):
    return f'{{"account": {account}, "time": {time}, "steps_count": {steps}, "glucose_level": {glucose}}}'


def test_only_certain_readings_are_recovered(spark):
    good = [(_line().replace('"', "'"), 7), (f" [{_line()}] ", 7), (_line(steps="7.0"), 7), (_line(steps="1e3"), 1000),
            (_line(steps='"12"', time='"5"', glucose='"NaN"'), 12), (_line(steps="-1.50e1"), -15), (_line(steps="0.0e5"), 0),
            (_line(steps="9223372036854775807.0"), 2**63 - 1), (_line(steps="700e-2"), 7), (f"[{_line()}]".replace('"', "'"), 7),
            (_line(account='"it\'s \\"me\\""', steps="2.0"), 2), (_line(account="7.50", steps="2.0"), 2)]
    bad = [_line()[:-5], _line(steps="1.5"), _line(steps="null"), _line(steps="9223372036854775808.0"), _line(steps="1e30"), "",
           f"[{_line()}, {_line()}]", f"[[{_line()}]]", _line(steps='"7 "'), _line(steps='"x"'), _line(steps="7.0000000000000000000000000001"),
           _line(time='"NaN"'), _line(account="null", steps="7.0"), _line(steps="NaN"), "[]", "[null]", _line(steps='"07"')]
    found = RP.recover_readings(_table(spark, [t for t, _ in good] + bad + [_line()])).orderBy("line_no").collect()
    assert len(found) == len(good) + len(bad)
    assert [(r.line, r.recovered, r.steps_count) for r in found] == [(t, True, n) for t, n in good] + [(t, False, None) for t in bad]
    assert [r.account for r in found[10:12]] == ['it\'s "me"', "7.50"] and all(r.reason for r in found)


def test_recovered_and_rejected_lines_are_all_rejects(spark, sf001):
    found = RP.recover_readings(tables.reading_lines(spark, sf001))
    rejects = readings.reading_rejects(spark, sf001)
    key = lambda df: sorted((r.object_name, r.line_no, r.reason, r.line) for r in df.collect())
    assert key(found) == key(rejects)
    assert repairs.recover_readings(spark, sf001).count() == found.where("recovered").count()


def test_missed_files_are_announced_once(spark, sf001):
    notices, lines = tables.notices(spark, sf001), tables.reading_lines(spark, sf001)
    missed = repairs.announce_missed(spark, sf001)
    rows = missed.collect()
    copies = {r.object_name for r in Q.backup_objects(lines).where("same_content").collect()}
    unnamed = {r.object_name for r in Q.unannounced_objects(N.parse_notifications(notices), lines, tables.object_listing(spark, sf001)).collect()}
    assert {r.object_name for r in rows} == {o for o in unnamed - copies if o.startswith("data/") and o[5:6] != "/" and ".." not in o.split("/")}
    for r in rows:
        fields = json.loads(r.payload)
        assert f"{fields['folder_name']}/{fields['file_name']}" == r.object_name and fields.get("account_id") == r.account_id
        assert fields["event_time"] == "2025-03-17T00:00:00.000000"
    sent = missed.select((F.xxhash64("object_name")).alias("msg_id"), F.col("payload").cast("binary").alias("payload"),
                         F.lit(repairs.ANNOUNCED_AT).alias("publish_time"))
    valid = N.parse_notifications(notices.select(sent.columns).unionByName(sent))
    assert RP.missed_announcements(valid, lines, repairs.ANNOUNCED_AT).count() == 0


def test_unusual_names_of_missed_files(spark):
    names = ["data/records_1_22_3.gz", "data/records_1_22_3.gz.bak", "data/../x.gz", "data//x.gz", "other/x.gz", 'data/a "b".gz', "data/n"]
    lines = spark.createDataFrame([(n, 1, "x") for n in names], "object_name string, line_no int, line string")
    none = N.parse_notifications(spark.createDataFrame([], "msg_id bigint, payload binary, publish_time timestamp"))
    found = RP.missed_announcements(none, lines, repairs.ANNOUNCED_AT).collect()
    assert {r.object_name: r.account_id for r in found} == {names[0]: "122", names[5]: None, names[6]: None}
    assert all(("account_id" in json.loads(r.payload)) == (r.account_id is not None) for r in found)


def test_erased_accounts_leave_no_line(spark):
    lines = [_line('"12"'), _line('" 12\\t"'), _line("12"), _line('"B"'), _line('"12"')[:-4], '{"account": "12"}', '{"account": null}', " x ", _line('"B"')]
    both = _table(spark, lines).unionAll(_table(spark, lines, "data/records_3_4_5.gz")).unionAll(_table(spark, lines[:2], "data/only.gz"))
    left = RP.erase_accounts(both, ["12"])
    got = {}
    for r in left.orderBy("object_name", "line_no").collect():
        got.setdefault(r.object_name, []).append((r.line_no, r.line))
    # In the first object the lines without an account belong to 12 as well.
    assert got == {"data/records_1_2_3.gz": [(1, lines[3]), (2, lines[8])],
                   "data/records_3_4_5.gz": list(enumerate([lines[3], lines[4], lines[6], lines[7], lines[8]], 1))}
    assert sorted(RP.erase_accounts(left, ["12"]).collect()) == sorted(left.collect())


def test_erasure_keeps_everybody_elses_readings(spark, sf001):
    some = readings.valid_readings(spark, sf001).groupBy("account").count().orderBy(F.desc("count")).first().account
    left = repairs.erase_accounts(spark, sf001, (some.strip(" \t\r\n"),))
    count = lambda lines: sorted(r[1:] for r in map(decode_line, (x.line for x in lines.collect())) if r[0] is None and not math.isnan(r[4]))
    kept = [r for r in count(tables.reading_lines(spark, sf001)) if r[0].strip(" \t\r\n") != some.strip(" \t\r\n")]
    assert count(left) == kept


def test_response_to_activity_matches_a_fitted_line(spark, sf001):
    vitals = {(r.account, r.window_end.timestamp()): r for r in windowed.account_vitals(spark, sf001).collect()}
    pairs = {}
    for (account, end), r in vitals.items():
        later = vitals.get((account, end + 900))
        if later and math.isfinite(r.avg_glucose) and math.isfinite(later.avg_glucose):
            pairs.setdefault(account, []).append((r.total_steps, later.avg_glucose - r.avg_glucose))
    found = {r.account: r for r in windowed.activity_response(spark, sf001).collect()}
    assert found.keys() == pairs.keys() and found
    for account, rows in pairs.items():
        steps, change = np.array(rows, float).T
        r = found[account]
        assert r.n_pairs == len(rows) and math.isclose(r.mean_change, change.mean(), abs_tol=1e-9)
        if len(set(steps)) == 1:
            assert r.slope is None
        else:
            assert math.isclose(r.slope, np.cov(steps, change, bias=True)[0, 1] / steps.var(), abs_tol=1e-9)


def test_forecast_beats_the_present_level(spark, sf01):
    rows = windowed.glucose_forecast(spark, sf01).toPandas()
    vitals = windowed.account_vitals(spark, sf01).where(F.col("window_end") >= F.lit(windowed.LEARNED_UNTIL))
    assert len(rows) == vitals.count() and np.isfinite(rows.forecast).all()
    known = rows[np.isfinite(rows.avg_glucose) & np.isfinite(rows.actual)]
    assert len(known) >= 200
    error, present = (known.forecast - known.actual).abs().mean(), (known.avg_glucose - known.actual).abs().mean()
    assert error <= 0.9 * present, (error, present)


def test_forecast_ignores_what_comes_later(spark):
    rows = [("A", 1741910400 + 300 * i, i % 7, 100.0 + 10 * (i % 5)) for i in range(-40, 12)] + [("B", 1741910400 + 3600, 3, float("nan"))]
    df = spark.createDataFrame(rows, "account string, t bigint, total_steps bigint, avg_glucose double").withColumn("window_end", F.timestamp_seconds("t"))
    found = lambda v: {(r.account, r.window_end): r.forecast for r in O.glucose_forecast(O.with_next(v), windowed.LEARNED_UNTIL).collect()}
    whole, early = found(df), found(df.where(f"t <= {1741910400 + 1200}"))
    assert len(early) == 5 and all(math.isclose(f, whole[k], rel_tol=1e-12) for k, f in early.items())
    assert all(map(math.isfinite, whole.values()))
