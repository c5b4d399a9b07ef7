"""File-name parsing and the announcer."""

from __future__ import annotations

import datetime as dt
import json

import brute
from pyspark.sql import functions as F

from vitalstream.operators import listing as L

AS_OF = dt.datetime(2024, 1, 1, 0, 0, 42)

# Made-up listing names: boundaries, collisions, suffixes and non-matches.
NAMES = {
    "data/records_1_0_1704067200.gz": "10",
    "data/records_1_11_1704067380.gz": "111",
    "data/records_11_1_1704067260.gz": "111",
    "data/records_1_007_1704067200.gz.bak": "1007",
    "data/records_1_0_1704067140.gz": None,
    "data/records_1_0_1704067440.gz": None,
    "data/records_01_0_1704067200.gz": None,
    "data/records_32_0_1704067200.gz": None,
    "data/": None,
    "data/notes.txt": None,
    "other/records_1_0_1704067200.gz": None,
    "data/RECORDS_1_0_1704067200.gz": None,
    "data/records_1_0x_1704067200.gz": None,
    "data/records_1_0_1704067200_v2.gz": None,
    "data/records_2_０７_1704067200.gz": "2０７",
}


def _listing(spark):
    return spark.createDataFrame([(n, 1, AS_OF) for n in NAMES],
                                 "object_name string, size_bytes long, updated_at timestamp")


def test_announcer_cases(spark):
    as_of = spark.createDataFrame([(AS_OF,)], "as_of timestamp")
    got = {r.object_name: r for r in L.announce_files(_listing(spark), as_of).collect()}
    expected = {n: a for n, a in NAMES.items() if a is not None}
    assert {n: r.account_id for n, r in got.items()} == expected
    row = got["data/records_1_0_1704067200.gz"]
    assert json.loads(row.payload) == {
        "account_id": "10", "event_time": "2024-01-01T00:00:42.000000",
        "bucket_name": "vitals-landing-demo", "folder_name": "data",
        "file_name": "records_1_0_1704067200.gz"}


def test_fresh_files_equal_brute_force(spark, sf001):
    listing = spark.read.parquet(f"{sf001}/object_listing.parquet")
    as_of = L.instants(spark, "2025-03-03 00:00:42", "2025-03-16 23:59:42", 60)
    files = L.shard_files(L.clean_listing(listing))
    got = {(r.as_of, r.object_name) for r in L.filter_fresh_files(files, as_of).collect()}
    rows = files.select("object_name", "epoch").collect()
    minutes = [r.as_of for r in as_of.collect()]
    expected = set()
    for r in rows:
        for m in minutes:
            start = int(m.replace(tzinfo=dt.timezone.utc).timestamp()) // 60 * 60
            if r.epoch is not None and start <= r.epoch <= start + 180:
                expected.add((m, r.object_name))
    assert got == expected


def test_parse_file_name_equals_brute_force(spark, sf01):
    listing = spark.read.parquet(f"{sf01}/object_listing.parquet")
    cleaned = L.clean_listing(listing)
    got = {r.object_name: (r.shard, r.offset, r.epoch)
           for r in L.parse_file_names(cleaned).collect()}
    expected = {}
    for r in cleaned.collect():
        p = brute.parse_file_name(r.name)
        if p is not None:
            expected[r.object_name] = p
    assert got == expected


def test_shards_match_at_most_once(spark, sf01):
    listing = spark.read.parquet(f"{sf01}/object_listing.parquet")
    shards = L.filter_shard_files(L.clean_listing(listing))
    assert shards.groupBy("object_name").count().where("count > 1").count() == 0
    assert shards.where((F.col("shard") < 0) | (F.col("shard") > 31)).count() == 0


def test_collisions(spark):
    files = L.shard_files(L.clean_listing(_listing(spark)))
    got = {(r.account_id, r.shard, r.offset): (r.n_pairs, r.n_objects)
           for r in L.account_id_collisions(files).collect()}
    assert got == {("111", "1", "11"): (2, 1), ("111", "11", "1"): (2, 1)}
