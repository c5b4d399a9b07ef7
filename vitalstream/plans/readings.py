"""Jobs over the data-file lines: decoding, rejects and per-reading views.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..operators import readings as R
from ..sources import tables


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every valid line, repeats and backup copies included."""
    return R.parse_readings(tables.reading_lines(spark, data_dir))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(spark, data_dir)


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reading_rejects(tables.reading_lines(spark, data_dir))


def reading_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reading_event_time(valid_readings(spark, data_dir))


def key_by_account(spark: SparkSession, data_dir: str,
                   measure: str = "glucose_level") -> DataFrame:
    return R.key_by_account(valid_readings(spark, data_dir), measure)


def rebalance(spark: SparkSession, data_dir: str,
              buckets: int = config.REBALANCE_BUCKETS) -> DataFrame:
    return R.rebalance(valid_readings(spark, data_dir), buckets)
