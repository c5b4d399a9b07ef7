"""Jobs over the bucket listing: name parsing and the file announcer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import listing as L
from ..session import new_run_folder
from ..streaming import sinks as SK
from ..sources import tables

#: The announcement instants: 42 s past every minute of the two weeks of data.
AS_OF_START = "2025-03-03 00:00:42"
AS_OF_END = "2025-03-16 23:59:42"


def as_of_instants(spark: SparkSession) -> DataFrame:
    return L.instants(spark, AS_OF_START, AS_OF_END, 60)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_listing(tables.object_listing(spark, data_dir))


def clean_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir)


def parse_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_file_names(_cleaned(spark, data_dir)).drop("name")


def derive_account_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.derive_account_ids(L.parse_file_names(_cleaned(spark, data_dir))) \
        .select("object_name", "shard", "offset", "account_id")


def filter_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.filter_shard_files(_cleaned(spark, data_dir), config.N_SHARDS)


def filter_fresh_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = L.shard_files(_cleaned(spark, data_dir))
    return L.filter_fresh_files(files, as_of_instants(spark)).select(
        "as_of", "object_name", "shard", "offset", "epoch")


def build_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    files = L.shard_files(_cleaned(spark, data_dir))
    return L.build_notifications(L.filter_fresh_files(files, as_of_instants(spark)))


def announce_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announce the fresh files at every instant and publish their messages.

    The notification rows are written once to an outbox table; the
    notification sink receives each payload from it through a
    checkpointed stream, and the rows are returned from the outbox.
    """
    root = new_run_folder(spark, "announce")
    rows = L.announce_files(tables.object_listing(spark, data_dir), as_of_instants(spark))
    rows.write.mode("append").parquet(f"{root}/outbox")
    outbox = spark.read.parquet(f"{root}/outbox")
    SK.deliver_outbox(spark, f"{root}/outbox", outbox.schema, "payload",
                      f"{root}/sink", f"{root}/checkpoint")
    return outbox


def account_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.account_id_collisions(L.shard_files(_cleaned(spark, data_dir)))


#: DuckDB statement of clean_listing over a view named ``object_listing``.
CLEAN_LISTING_SQL = """
SELECT object_name,
       CASE WHEN starts_with(object_name, 'data/') THEN substr(object_name, 6)
            ELSE object_name END AS name
FROM object_listing WHERE NOT ends_with(object_name, '/')
"""

#: DuckDB statement of filter_shard_files over a view named ``object_listing``.
FILTER_SHARD_FILES_SQL = r"""
WITH cleaned AS (
  SELECT object_name,
         CASE WHEN starts_with(object_name, 'data/') THEN substr(object_name, 6)
              ELSE object_name END AS name
  FROM object_listing WHERE NOT ends_with(object_name, '/')
), matched AS (
  SELECT object_name, name,
         TRY_CAST(regexp_extract(name, '^records_(0|[1-9][0-9]*)_\p{Nd}+_\p{Nd}+\.gz', 1)
                  AS BIGINT) AS shard
  FROM cleaned
  WHERE regexp_matches(name, '^records_(0|[1-9][0-9]*)_\p{Nd}+_\p{Nd}+\.gz')
)
SELECT object_name, name, CAST(shard AS INTEGER) AS shard FROM matched WHERE shard < 32
"""

#: DuckDB statement of derive_account_id over a view named ``object_listing``.
DERIVE_ACCOUNT_ID_SQL = r"""
WITH cleaned AS (
  SELECT object_name,
         CASE WHEN starts_with(object_name, 'data/') THEN substr(object_name, 6)
              ELSE object_name END AS name
  FROM object_listing WHERE NOT ends_with(object_name, '/')
)
SELECT object_name,
       regexp_extract(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz', 1) AS shard,
       regexp_extract(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz', 2) AS "offset",
       regexp_extract(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz', 1)
         || regexp_extract(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz', 2) AS account_id
FROM cleaned WHERE regexp_matches(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz')
"""

#: DuckDB statement of account_id_collisions over a view named ``object_listing``.
ACCOUNT_ID_COLLISIONS_SQL = r"""
WITH cleaned AS (
  SELECT object_name,
         CASE WHEN starts_with(object_name, 'data/') THEN substr(object_name, 6)
              ELSE object_name END AS name
  FROM object_listing WHERE NOT ends_with(object_name, '/')
), files AS (
  SELECT regexp_extract(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz', 1) AS shard,
         regexp_extract(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz', 2) AS "offset"
  FROM cleaned WHERE regexp_matches(name, '^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz')
), shards AS (
  SELECT shard, "offset", shard || "offset" AS account_id FROM files
  WHERE regexp_matches(shard, '^(0|[1-9][0-9]{0,8})$') AND TRY_CAST(shard AS INTEGER) < 32
), pairs AS (
  SELECT account_id, shard, "offset", count(*) AS n_objects FROM shards GROUP BY 1, 2, 3
)
SELECT account_id, shard, "offset", count(*) OVER (PARTITION BY account_id) AS n_pairs, n_objects
FROM pairs QUALIFY count(*) OVER (PARTITION BY account_id) >= 2
"""
