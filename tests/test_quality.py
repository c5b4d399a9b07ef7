"""Data-quality reports against straightforward pandas versions."""

from __future__ import annotations

import brute
from pyspark.sql import functions as F

from vitalstream.operators import quality as Q


def test_repeated_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    pdf = lines.toPandas()
    g = pdf.groupby(["object_name", "line"]).agg(copies=("line_no", "size"),
                                                 first_line_no=("line_no", "min"))
    g = g[g.copies >= 2].reset_index()
    expected = {(r.object_name, r.line): (r.copies, r.first_line_no) for r in g.itertuples()}
    got = {(r.object_name, r.line): (r.copies, r.first_line_no)
           for r in Q.repeated_lines(lines).collect()}
    assert got == expected


def test_backup_objects(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/reading_lines.parquet")
    pdf = lines.toPandas()
    content = {name: dict(zip(g.line_no, g.line)) for name, g in pdf.groupby("object_name")}
    expected = {}
    for name in content:
        i = name.find(".gz")
        if i >= 0 and len(name) > i + 3:
            base = name[:i + 3]
            expected[name] = (base, base in content,
                              base in content and content[base] == content[name])
    got = {r.object_name: (r.base, r.base_exists, r.same_content)
           for r in Q.backup_objects(lines).collect()}
    assert got == expected


def test_object_line_counts_account_for_every_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    counts = Q.object_line_counts(lines)
    assert counts.where(F.col("n_valid") + F.col("n_rejected") != F.col("n_lines")).count() == 0
    expected = {}
    for r in lines.collect():
        reason, _, _, steps, _ = brute.decode_line(r.line)
        n, s = expected.get(r.object_name, (0, 0))
        expected[r.object_name] = (n + (reason is None), s + (steps or 0))
    got = {r.object_name: (r.n_valid, r.n_steps) for r in counts.collect()}
    assert got == expected


def test_clock_outliers(spark):
    df = spark.createDataFrame(
        [("data/records_1_0_1000.gz", 1, "A", 1000.0 + 3601), ("data/records_1_0_1000.gz", 2, "A", 1000.0 + 3600),
         ("data/records_1_0_1000.gz.bak", 3, "A", 99999.0), ("data/notes.txt", 4, "A", 99999.0)],
        "object_name string, line_no int, account string, t double"
    ).withColumn("ts", F.timestamp_seconds("t"))
    got = [(r.object_name, r.line_no, r.file_epoch, r.ahead_seconds)
           for r in Q.clock_outliers(df).orderBy("line_no").collect()]
    assert got == [("data/records_1_0_1000.gz", 1, 1000, 3601.0),
                   ("data/records_1_0_1000.gz.bak", 3, 1000, 98999.0)]


def _valid_notices(spark, data_dir):
    notices = spark.read.parquet(f"{data_dir}/notices.parquet").collect()
    seen, valid = set(), []
    for r in notices:
        if r.msg_id in seen:
            continue
        seen.add(r.msg_id)
        reason, fields = brute.decode_payload(bytes(r.payload))
        if reason is None:
            valid.append((r.msg_id, r.publish_time, fields))
    return valid


def test_object_reports_equal_brute_force(spark, sf001):
    from vitalstream.operators import notifications as N
    notices = spark.read.parquet(f"{sf001}/notices.parquet")
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    listing = spark.read.parquet(f"{sf001}/object_listing.parquet")
    valid = _valid_notices(spark, sf001)
    n_lines = {}
    for r in lines.select("object_name").collect():
        n_lines[r.object_name] = n_lines.get(r.object_name, 0) + 1
    listed = {r.object_name for r in listing.select("object_name").collect()}
    named = {f["folder_name"] + "/" + f["file_name"] for _, _, f in valid
             if f["bucket_name"] == "vitals-landing-demo"}
    parsed = N.parse_notifications(notices)

    got = {(r.object_name, r.n_lines, r.listed)
           for r in Q.unannounced_objects(parsed, lines, listing).collect()}
    assert got == {(o, n, o in listed) for o, n in n_lines.items() if o not in named}

    got = {(r.object_name, r.n_lines, r.announced)
           for r in Q.unlisted_objects(parsed, lines, listing).collect()}
    assert got == {(o, n, o in named) for o, n in n_lines.items() if o not in listed}

    got = {r.msg_id for r in N.missing_objects(parsed, lines).collect()}
    assert got == {m for m, _, f in valid
                   if f["bucket_name"] != "vitals-landing-demo"
                   or f["folder_name"] + "/" + f["file_name"] not in n_lines}


def test_repeated_announcements_equal_brute_force(spark, sf001):
    from vitalstream.plans import notices as P
    valid = _valid_notices(spark, sf001)
    groups = {}
    for m, t, f in valid:
        groups.setdefault((f["bucket_name"], f["folder_name"] + "/" + f["file_name"]), []).append(t)
    expected = {(b, o, len(ts), min(ts), max(ts)) for (b, o), ts in groups.items() if len(ts) >= 2}
    got = {(r.bucket_name, r.object_name, r.n_notices, r.first_publish, r.last_publish)
           for r in P.repeated_announcements(spark, sf001).collect()}
    assert got == expected
