"""Jobs over the announcement messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import notifications as N
from ..sources import tables

#: Root URI of the landing buckets used when resolving notification paths.
DEFAULT_ROOT = "file:///mnt/landing"


def valid_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.parse_notifications(tables.notices(spark, data_dir))


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_notifications(spark, data_dir)


def notice_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.notice_rejects(tables.notices(spark, data_dir))


def notification_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.notification_event_time(valid_notifications(spark, data_dir))


def object_path(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    return N.object_path(valid_notifications(spark, data_dir), root)


def load_referenced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.load_referenced_files(valid_notifications(spark, data_dir),
                                   tables.reading_lines(spark, data_dir))


def missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.missing_objects(valid_notifications(spark, data_dir),
                             tables.reading_lines(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that occur on more than one row of the topic's table."""
    return (tables.notices(spark, data_dir).groupBy("msg_id")
            .agg(F.count("*").alias("copies")).where(F.col("copies") > 1))


def repeated_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects named by two or more distinct valid messages."""
    notes = valid_notifications(spark, data_dir)
    return (notes.select("msg_id", "bucket_name", N.object_name(notes).alias("object_name"),
                         "publish_time")
            .groupBy("bucket_name", "object_name")
            .agg(F.count("*").alias("n_notices"),
                 F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish"))
            .where(F.col("n_notices") >= 2))


#: DuckDB statement of redelivered_messages over a view named ``notices``.
REDELIVERED_MESSAGES_SQL = """
SELECT msg_id, count(*) AS copies FROM notices GROUP BY msg_id HAVING count(*) > 1
"""
