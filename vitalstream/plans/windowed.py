"""Windowed aggregates of the valid readings of the data-file lines."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..functions.totals import exact_sum
from ..operators import cogroup as C
from ..operators import excursions as X
from ..operators import outlook as O
from ..operators import vitals as V
from ..operators import windows as W
from ..session import new_run_folder
from .readings import valid_readings

#: The forecast learns from readings before this instant.
LEARNED_UNTIL = datetime(2025, 3, 14, tzinfo=timezone.utc)


def steps_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.steps_5min(valid_readings(spark, data_dir))


def steps_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.steps_10min(valid_readings(spark, data_dir))


def glucose_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.glucose_moving_avg(valid_readings(spark, data_dir))


def combine_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute step totals through the generic combining aggregation."""
    return W.combine_per_key(valid_readings(spark, data_dir), exact_sum("steps_count"),
                             config.STEPS_FEED_SECONDS, name="total_steps")


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.tumbling_windows(valid_readings(spark, data_dir))


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.sliding_windows(valid_readings(spark, data_dir))


def rewindow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step totals and mean glucose, both in the 5-minute windows of the advice feed."""
    return W.advice_measures(valid_readings(spark, data_dir))


def cogroup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cogroup_windows(rewindow(spark, data_dir))


def reduce_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reduce_cogroup(cogroup_windows(spark, data_dir))


def account_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.account_vitals(valid_readings(spark, data_dir))


def glucose_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of out-of-range mean glucose per account."""
    return X.glucose_excursions(account_vitals(spark, data_dir))


def vitals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day: readings, step total and mean glucose."""
    return V.daily_summary(valid_readings(spark, data_dir))


def activity_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how glucose changes after walking."""
    return O.activity_response(account_vitals(spark, data_dir))


def glucose_forecast(spark: SparkSession, data_dir: str, cut: datetime = LEARNED_UNTIL) -> DataFrame:
    """Each account's expected mean glucose for the next 15 minutes, beside what came."""
    path = f"{new_run_folder(spark, 'forecast')}/pairs"
    O.with_next(account_vitals(spark, data_dir)).write.parquet(path)
    return O.glucose_forecast(spark.read.parquet(path), cut)
