"""Generated lines and payloads: the Spark rules agree with the plain-Python ones."""

from __future__ import annotations

import json
import math

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalstream.operators import notifications as N
from vitalstream.operators import readings as R

_scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-2**70, max_value=2**70),
    st.floats(allow_nan=True, allow_infinity=True), st.text(max_size=8),
)
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6)


def _reading():
    return st.fixed_dictionaries({}, optional={
        "account": st.one_of(st.text(max_size=6), st.integers(0, 10**9), _values),
        "time": st.one_of(st.floats(1e9, 2e9), st.integers(0, 4 * 10**9), _values),
        "steps_count": st.one_of(st.integers(-10, 2**64), _values),
        "glucose_level": st.one_of(st.floats(allow_nan=True), st.integers(40, 400), _values),
        "extra": _values,
    })


def _mutate(text: str, how: int) -> str:
    # Made-up damage for the test: truncation, trailing text, quote swaps.
    if how == 1:
        return text[: max(0, len(text) - 3)]
    if how == 2:
        return text + ' {"x": 1}'
    if how == 3:
        return text.replace('"', "'")
    if how == 4:
        return "  " + text + "\r"
    if how == 5:
        return text + "}"
    return text


_lines = st.lists(st.tuples(_reading(), st.integers(0, 5)), min_size=20, max_size=60)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(_lines)
def test_generated_lines(spark, rows):
    lines = [_mutate(json.dumps(obj), how) for obj, how in rows]
    df = spark.createDataFrame([("o", i + 1, t) for i, t in enumerate(lines)],
                               "object_name string, line_no int, line string")
    got = {r.line_no: r for r in R.decode_lines(df).collect()}
    for i, line in enumerate(lines, start=1):
        reason, account, time, steps, glucose = brute.decode_line(line)
        g = got[i]
        assert g.reason == reason, line
        if reason is None:
            assert (g.account, g.time, g.steps_count) == (account, time, steps), line
            assert g.glucose_level == glucose or (math.isnan(glucose) and math.isnan(g.glucose_level))


def _payload():
    text = st.text(max_size=10)
    return st.fixed_dictionaries({}, optional={
        "account_id": st.one_of(text, st.integers(0, 10**10), _values),
        "event_time": st.one_of(
            st.datetimes().map(lambda d: d.isoformat()), text, _values,
            st.sampled_from(["2025-03-03T00:00:00Z", "2025-03-03T00:00:00.1234567",
                             "2025-03-03T00:00:00+05:30", "2025-02-29T00:00:00"])),
        "bucket_name": st.one_of(st.just("vitals-landing-demo"), text, _values),
        "folder_name": st.one_of(st.sampled_from(["data", "data/", "../x", "/abs", "a/../b"]),
                                 text, _values),
        "file_name": st.one_of(st.just("records_1_0_1.gz"), text, _values),
    })


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(_payload(), st.integers(0, 5), st.booleans()), min_size=20,
                max_size=60))
def test_generated_payloads(spark, rows):
    payloads = []
    for obj, how, latin in rows:
        text = _mutate(json.dumps(obj, ensure_ascii=False), how)
        payloads.append(text.encode("latin-1", errors="replace") if latin else text.encode())
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)],
                               "msg_id long, payload binary") \
        .withColumn("publish_time", F.current_timestamp())
    got = {r.msg_id: r for r in N.decode_messages(df).collect()}
    for i, p in enumerate(payloads):
        reason, fields = brute.decode_payload(p)
        assert got[i].reason == reason, p
        if reason is None:
            for k in ("event_time", "bucket_name", "folder_name", "file_name", "event_ts"):
                assert got[i][k] == fields[k], (p, k)
