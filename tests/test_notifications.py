"""Message decoding, object resolution and delivery."""

from __future__ import annotations

import brute
from pyspark.sql import functions as F

from vitalstream.operators import notifications as N

# Made-up payloads for the test, one per rule and edge.
GOOD = ('{"account_id": "10", "event_time": "2024-01-01T00:00:42.000000", '
        '"bucket_name": "vitals-landing-demo", "folder_name": "data", '
        '"file_name": "records_1_0_1704067200.gz"}')
PAYLOADS = [
    GOOD.encode(),
    GOOD.replace('"10"', "10").encode(),
    GOOD.replace('"account_id": "10", ', "").encode(),
    GOOD.replace(".000000", "+00:00").encode(),
    GOOD.replace(".000000", ".5-05:00").encode(),
    GOOD.replace(".000000", "Z").encode(),
    GOOD.replace(".000000", ".1234567").encode(),
    GOOD.replace("2024-01-01T00:00:42.000000", "tomorrow").encode(),
    GOOD.replace("2024-01-01", "2024-02-30").encode(),
    GOOD.replace('"data"', '"../private"').encode(),
    GOOD.replace('"data"', '"/data"').encode(),
    GOOD.replace('"data"', '"data/"').encode(),
    GOOD.replace('"records_1', '" records_1').encode(),
    GOOD.replace('"data"', "null").encode(),
    GOOD.replace('"vitals-landing-demo"', "7").encode(),
    GOOD.replace('"', "'").encode(),
    GOOD.encode() + b" trailing",
    GOOD.encode()[:-5],
    GOOD.replace("records_1", "records_\xe9").encode("latin-1"),
    b"", b"null", b"[1, 2]", b"keepalive", b"  " + GOOD.encode() + b"\n",
]


def test_payloads_follow_the_rules(spark):
    rows = [(i, b) for i, b in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "msg_id long, payload binary") \
        .withColumn("publish_time", F.current_timestamp())
    got = {r.msg_id: r for r in N.decode_messages(df).collect()}
    for i, payload in rows:
        reason, fields = brute.decode_payload(payload)
        assert got[i].reason == reason, (payload, got[i].reason, reason)
        if reason is None:
            for k in ("event_time", "bucket_name", "folder_name", "file_name",
                      "account_id", "event_ts"):
                assert got[i][k] == fields[k], (payload, k)


def test_table_messages_follow_the_rules(spark, sf01):
    notices = spark.read.parquet(f"{sf01}/notices.parquet")
    got = {r.msg_id: r for r in N.decode_messages(N.distinct_messages(notices)).collect()}
    seen = set()
    for r in notices.collect():
        if r.msg_id in seen:
            continue
        seen.add(r.msg_id)
        reason, fields = brute.decode_payload(bytes(r.payload))
        assert got[r.msg_id].reason == reason
        if reason is None:
            assert got[r.msg_id].event_ts == fields["event_ts"]
            assert got[r.msg_id].account_id == fields["account_id"]


def test_valid_and_rejected_cover_every_message(spark, sf001):
    notices = spark.read.parquet(f"{sf001}/notices.parquet")
    n_distinct = notices.select("msg_id").distinct().count()
    valid = N.parse_notifications(notices)
    rejected = N.notice_rejects(notices)
    assert valid.count() + rejected.count() == n_distinct
    assert valid.join(rejected, "msg_id").count() == 0


def test_object_path_is_not_normalised(spark):
    df = spark.createDataFrame([(1, "b", "data/", " f.gz")],
                               "msg_id long, bucket_name string, folder_name string, file_name string")
    assert N.object_path(df, "file:///mnt/landing").first().path == \
        "file:///mnt/landing/b/data// f.gz"


def test_delivery_counts_each_notice(spark, sf001):
    notices = spark.read.parquet(f"{sf001}/notices.parquet")
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    valid = N.parse_notifications(notices)
    delivered = N.load_referenced_files(valid, lines)
    per_object = lines.groupBy("object_name").count()
    named = N.named_objects(valid).join(per_object, "object_name")
    assert delivered.count() == named.agg(F.sum("count")).first()[0]
    missing = N.missing_objects(valid, lines)
    assert missing.count() + named.count() == valid.count()
