"""From the bucket listing to announcements of fresh data files.

The announcer keeps names that match one of its shards' file pattern and
whose epoch lies between the current minute and three minutes after it,
then publishes a five-field notification for each.  Here the instants are a
DataFrame, so one job announces for any number of instants at once.  The
freshness test is an equi-join on the minute: each file can be fresh for at
most four minutes, so it is expanded to those minutes and joined with the
instants, never paired with every instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import names as N
from ..functions import timefmt


def clean_listing(listing: DataFrame, folder: str = config.DATA_FOLDER) -> DataFrame:
    """Drop folder markers and strip one leading ``folder/`` from names."""
    name = F.col("object_name")
    return (listing.where(~name.endswith("/"))
            .select("object_name", N.strip_folder(name, folder).alias("name")))


def parse_file_names(cleaned: DataFrame) -> DataFrame:
    """object_name, shard, offset, epoch for names that match the file pattern."""
    parsed = cleaned.select("object_name", "name", N.parse_file_name(F.col("name")).alias("p"))
    return (parsed.where(F.col("p").isNotNull())
            .select("object_name", "name", "p.shard", "p.offset", "p.epoch"))


def derive_account_ids(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("account_id", N.derive_account_id(F.col("shard"),
                                                               F.col("offset")))


def filter_shard_files(cleaned: DataFrame, n_shards: int = config.N_SHARDS) -> DataFrame:
    """Names assigned to announcer shard ``0 .. n_shards-1``; at most one each."""
    parsed = parse_file_names(cleaned)
    return (parsed.where(N.is_announcer_shard(F.col("shard"), n_shards))
            .select("object_name", "name", F.col("shard").try_cast("int").alias("shard")))


def shard_files(cleaned: DataFrame, n_shards: int = config.N_SHARDS) -> DataFrame:
    """Parsed names of the announcer's shards, with their account ids."""
    parsed = parse_file_names(cleaned)
    return derive_account_ids(parsed.where(N.is_announcer_shard(F.col("shard"), n_shards)))


def instants(spark, start: str, end: str, step_seconds: int = 60,
             offset_seconds: int = 0) -> DataFrame:
    """One ``as_of`` every ``step_seconds`` from ``start`` to ``end`` (UTC text)."""
    first = timefmt.utc_instant(F.lit(start)) + F.expr(f"INTERVAL {int(offset_seconds)} SECONDS")
    return spark.range(1).select(F.explode(F.sequence(
        first, timefmt.utc_instant(F.lit(end)),
        F.expr(f"INTERVAL {int(step_seconds)} SECONDS"))).alias("as_of"))


def filter_fresh_files(files: DataFrame, as_of: DataFrame,
                       horizon_seconds: int = config.FRESH_SECONDS) -> DataFrame:
    """Files with ``m <= epoch <= m + horizon`` where ``m`` is as_of's minute.

    ``files`` needs an ``epoch`` column; ``as_of`` a timestamp column
    ``as_of``.  Output: as_of plus every column of ``files``.
    """
    first = F.ceil((F.col("epoch") - F.lit(horizon_seconds)) / F.lit(60)).cast("bigint") * 60
    last = F.floor(F.col("epoch") / F.lit(60)).cast("bigint") * 60
    candidates = (files.where(F.col("epoch").isNotNull())
                  .withColumn("_minute", F.explode(F.sequence(first, last, F.lit(60).cast("bigint")))))
    moments = as_of.select("as_of", timefmt.minute_floor_seconds(F.col("as_of")).alias("_minute"))
    return candidates.join(moments, "_minute").drop("_minute")


def build_notifications(fresh: DataFrame, bucket: str = config.BUCKET,
                        folder: str = config.DATA_FOLDER) -> DataFrame:
    """The five-field notification for each (as_of, fresh file)."""
    return fresh.select(
        "as_of", "object_name", F.col("name").alias("file_name"), "account_id",
        timefmt.utc_text(F.col("as_of")).alias("event_time"),
        F.lit(bucket).alias("bucket_name"), F.lit(folder).alias("folder_name"))


def notification_payload(notifications: DataFrame) -> DataFrame:
    """Adds ``payload``: the JSON text of the five announced fields."""
    return notifications.withColumn("payload", F.to_json(F.struct(
        "account_id", "event_time", "bucket_name", "folder_name", "file_name")))


def announce_files(listing: DataFrame, as_of: DataFrame, bucket: str = config.BUCKET,
                   folder: str = config.DATA_FOLDER, n_shards: int = config.N_SHARDS,
                   horizon_seconds: int = config.FRESH_SECONDS) -> DataFrame:
    """Notification rows with payloads for every instant and fresh shard file."""
    files = shard_files(clean_listing(listing, folder), n_shards)
    fresh = filter_fresh_files(files, as_of, horizon_seconds)
    return notification_payload(build_notifications(fresh, bucket, folder)).select(
        "as_of", "object_name", "file_name", "account_id", "event_time",
        "bucket_name", "folder_name", "payload")


def account_id_collisions(files: DataFrame) -> DataFrame:
    """Account ids formed by two or more distinct (shard, offset) pairs."""
    pairs = files.groupBy("account_id", "shard", "offset").agg(
        F.count("*").alias("n_objects"))
    per_account = Window.partitionBy("account_id")
    return (pairs.withColumn("n_pairs", F.count("*").over(per_account))
            .where(F.col("n_pairs") >= 2)
            .select("account_id", "shard", "offset", "n_pairs", "n_objects"))
