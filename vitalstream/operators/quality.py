"""Data-quality views: what the feeds would count twice, lose or never see.

Every view is a grouping or a key join; none pairs rows within a group, and
each large input is aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import names as N
from ..functions.totals import exact_sum
from . import notifications as NT
from . import readings as R
from .windows import with_windows


def line_counts(lines: DataFrame) -> DataFrame:
    """object_name and its number of lines."""
    return lines.groupBy("object_name").agg(F.count("*").alias("n_lines"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts that an object holds on two or more rows.

    Most lines are unique, so grouping by the full text would shuffle every
    line.  Lines are first grouped by a 64-bit hash of their text, which
    moves a few bytes per line; only lines whose (object, hash) repeats are
    then grouped exactly by text, so a hash collision cannot merge two
    different lines.
    """
    hashed = lines.select("object_name", "line_no", "line",
                          F.xxhash64("line").alias("_h"))
    candidates = (hashed.groupBy("object_name", "_h").count()
                  .where(F.col("count") >= 2).select("object_name", "_h"))
    return (hashed.join(candidates, ["object_name", "_h"], "left_semi")
            .groupBy("object_name", "line")
            .agg(F.count("*").alias("copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("copies") >= 2)
            .select("object_name", "line", "copies", "first_line_no"))


def backup_objects(lines: DataFrame) -> DataFrame:
    """Objects named like ``<base>.gz<suffix>`` and whether they copy their base.

    One pass over the lines sums up each object: its number of lines and two
    64-bit hashes of every line with its number.  Only these sums meet those
    of the base.
    """
    name, base = F.col("object_name"), F.col("base")
    content = F.struct(F.count("*"), *(F.sum(F.xxhash64(*c).cast("decimal(38,0)"))
                                       for c in (("line_no", "line"), ("line", "line_no"))))
    objects = (lines.where(name.contains(".gz")).groupBy("object_name").agg(content.alias("content"))
               .withColumn("base", F.concat(F.substring_index(name, ".gz", 1), F.lit(".gz"))))
    of_base = F.max(F.when(name == base, F.col("content"))).over(Window.partitionBy("base"))
    return (objects.withColumn("base_content", of_base).where(name.rlike(r"(?s)\.gz."))
            .select("object_name", "base", F.col("base_content").isNotNull().alias("base_exists"),
                    F.coalesce(F.col("content") == F.col("base_content"), F.lit(False)).alias("same_content")))


def object_line_counts(lines: DataFrame) -> DataFrame:
    """Per object: lines, valid readings, rejected lines and the valid step total."""
    decoded = R.decode_lines(lines)
    valid = F.col("reason").isNull()
    return (decoded.groupBy("object_name")
            .agg(F.count("*").alias("n_lines"),
                 F.count(F.when(valid, 1)).alias("n_valid"),
                 F.count(F.when(~valid, 1)).alias("n_rejected"),
                 exact_sum(F.when(valid, F.col("steps_count"))).alias("n_steps")))


def clock_outliers(readings: DataFrame,
                   ahead_seconds: int = config.CLOCK_OUTLIER_SECONDS) -> DataFrame:
    """Valid readings stamped more than ``ahead_seconds`` after their file epoch."""
    with_epoch = (readings.select("object_name", "line_no", "account", "ts",
                                  N.file_epoch(F.col("object_name")).alias("file_epoch"))
                  .where(F.col("file_epoch").isNotNull()))
    # Decimals, as an epoch may have more digits than a bigint of microseconds holds.
    ahead = (F.unix_micros("ts").cast("decimal(20,0)")
             - F.col("file_epoch").cast("decimal(20,0)") * F.lit(1_000_000)).cast("double") / F.lit(1e6)
    return (with_epoch.withColumn("ahead_seconds", ahead)
            .where(F.col("ahead_seconds") > F.lit(float(ahead_seconds))))


def unannounced_objects(notifications: DataFrame, lines: DataFrame, listing: DataFrame,
                        bucket: str = config.BUCKET) -> DataFrame:
    """Stored objects that no valid notice names, with whether the listing has them."""
    named = NT.named_objects(notifications, bucket).select("object_name").distinct()
    listed = listing.select("object_name", F.lit(True).alias("_listed"))
    return (line_counts(lines).join(named, "object_name", "left_anti")
            .join(listed, "object_name", "left")
            .select("object_name", "n_lines",
                    F.coalesce("_listed", F.lit(False)).alias("listed")))


def unlisted_objects(notifications: DataFrame, lines: DataFrame, listing: DataFrame,
                     bucket: str = config.BUCKET) -> DataFrame:
    """Stored objects missing from the listing, with whether a notice names them."""
    named = (NT.named_objects(notifications, bucket).select("object_name").distinct()
             .withColumn("_announced", F.lit(True)))
    return (line_counts(lines).join(listing.select("object_name"), "object_name", "left_anti")
            .join(named, "object_name", "left")
            .select("object_name", "n_lines",
                    F.coalesce("_announced", F.lit(False)).alias("announced")))


def late_readings(delivered: DataFrame,
                  size_seconds: int = config.STEPS_FEED_SECONDS) -> DataFrame:
    """Delivered readings whose step window ended at or before their publish time.

    ``delivered`` holds msg_id, object_name, line_no, account, ts and the
    delivering message's publish_time.  With zero allowed lateness and a
    watermark that follows publish time, the steps feed would drop them.
    """
    w = F.window("ts", f"{int(size_seconds)} seconds")
    return (with_windows(delivered).withColumn("window_end", w.getField("end"))
            .where(F.col("window_end") <= F.col("publish_time"))
            .select("msg_id", "object_name", "line_no", "account", "ts", "window_end",
                    "publish_time"))


def rejects_report(notice_decoded: DataFrame, missing: DataFrame,
                   line_decoded: DataFrame) -> DataFrame:
    """(stage, reason, n) for every rule that rejects at least one row."""
    notices = (notice_decoded.where(F.col("reason").isNotNull())
               .groupBy(F.lit("notice").alias("stage"), "reason").agg(F.count("*").alias("n")))
    absent = missing.agg(F.count("*").alias("n")).select(
        F.lit("notice").alias("stage"), F.lit("missing_object").alias("reason"), "n")
    lines = (line_decoded.where(F.col("reason").isNotNull())
             .groupBy(F.lit("line").alias("stage"), "reason").agg(F.count("*").alias("n")))
    return notices.unionByName(absent).unionByName(lines).where(F.col("n") > 0)


def feed_lag(delivered: DataFrame) -> DataFrame:
    """Per feed, account and window: when the last message with one of its readings came.

    ``delivered`` holds account, ts and publish_time of each delivered
    reading.  A reading belongs to one window of the steps feed and to three
    of the advice feed, whose glucose mean reaches back 15 minutes.
    """
    seconds, steps, step = F.unix_seconds("ts"), config.STEPS_FEED_SECONDS, config.ADVICE_SECONDS

    def window(feed: str, size: int, later: int) -> Column:
        end = seconds - F.pmod(seconds, F.lit(size)) + size * (1 + later)
        return F.struct(F.lit(feed).alias("feed"), F.timestamp_seconds(end - size).alias("window_start"),
                        F.timestamp_seconds(end).alias("window_end"))

    windows = [window("steps", steps, 0)] + [
        window("advice", step, i) for i in range(config.GLUCOSE_WINDOW_SECONDS // step)]
    rows = with_windows(delivered).select("account", "publish_time", F.explode(F.array(*windows)).alias("w"))
    last = F.max("publish_time")
    return (rows.groupBy("w.feed", "account", "w.window_start", "w.window_end")
            .agg(last.alias("last_publish"), F.count("*").alias("n_readings"),
                 F.count(F.when(F.col("publish_time") >= F.col("w.window_end"), 1)).alias("n_late"))
            .select("feed", "account", "window_start", "window_end", "last_publish",
                    ((F.unix_micros("last_publish") - F.unix_micros("window_end")) / F.lit(1e6)).alias("lag_seconds"),
                    "n_readings", "n_late"))
