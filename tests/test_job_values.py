"""Jobs that read, deliver and report, compared with plain Python over the same tables."""

from __future__ import annotations

import collections
import math

import pytest
from brute import decode_line, decode_payload

from vitalstream.plans import feeds, readings, windowed
from vitalstream.sources import tables


@pytest.fixture(scope="module")
def messages(spark, sf001):
    """Each distinct message: publish time, payload, reject reason and decoded fields."""
    return {r.msg_id: (r.publish_time, bytes(r.payload), *decode_payload(bytes(r.payload)))
            for r in tables.notices(spark, sf001).collect()}


@pytest.fixture(scope="module")
def lines(spark, sf001):
    """Each line by object and number: reject reason, account, time, steps and glucose."""
    return {(r.object_name, r.line_no): decode_line(r.line) for r in tables.reading_lines(spark, sf001).collect()}


def test_every_message_is_read_once(spark, sf001, messages):
    got = feeds.message_source(spark, sf001).collect()
    assert len(got) == len(messages)
    assert {r.msg_id: (r.publish_time, bytes(r.value)) for r in got} == {i: m[:2] for i, m in messages.items()}


def test_keyed_readings(spark, sf001, lines):
    valid = {k: r for k, r in lines.items() if r[0] is None}
    for measure, at in (("glucose_level", 4), ("steps_count", 3)):
        got = {(r.object_name, r.line_no): r for r in readings.key_by_account(spark, sf001, measure).collect()}
        assert got.keys() == valid.keys()
        for k, r in got.items():
            assert r.account == valid[k][1] and abs(r.ts.timestamp() - valid[k][2]) < 1e-5
            assert r.value == valid[k][at] or math.isnan(r.value) and math.isnan(valid[k][at])


def test_appended_rows_are_the_vitals(spark, sf001):
    number = lambda x: "NaN" if math.isnan(x) else round(x, 9)
    rows = lambda df: sorted((r.account, r.window_end, r.total_steps, str(number(r.avg_glucose))) for r in df.collect())
    got = feeds.parquet_sink(spark, sf001)
    assert rows(got) == rows(windowed.account_vitals(spark, sf001)) and got.where("recommendation <> ''").count() == 0


def _object(fields):
    return f"{fields['folder_name']}/{fields['file_name']}"


def test_rejects_report_counts_each_rule(spark, sf001, messages, lines):
    expected = collections.Counter(("notice", m[2]) for m in messages.values() if m[2])
    expected += collections.Counter(("line", r[0]) for r in lines.values() if r[0])
    objects = {name for name, _ in lines}
    absent = sum(m[2] is None and (m[3]["bucket_name"] != "vitals-landing-demo" or _object(m[3]) not in objects)
                 for m in messages.values())
    expected += collections.Counter({("notice", "missing_object"): absent})
    assert {(r.stage, r.reason): r.n for r in feeds.ingest_rejects_report(spark, sf001).collect()} == dict(expected)


def test_late_readings_follow_publish_times(spark, sf001, messages, lines):
    by_object = collections.defaultdict(list)
    for (name, number), r in lines.items():
        if r[0] is None:
            by_object[name].append((number, r[1], r[2]))
    expected = set()
    for i, (published, _, reason, fields) in messages.items():
        if reason is None and fields["bucket_name"] == "vitals-landing-demo":
            for number, account, time in by_object[_object(fields)]:
                end = time // 600 * 600 + 600
                if end <= published.timestamp():
                    expected.add((i, _object(fields), number, account, end))
    got = feeds.late_readings(spark, sf001).collect()
    assert len(got) == len(expected) > 0
    assert {(r.msg_id, r.object_name, r.line_no, r.account, r.window_end.timestamp()) for r in got} == expected
