"""Spans in which an account has no vitals, because it sent nothing for too long.

A reading gives vitals at the next few boundaries, so readings are reduced to
the steps of time that hold any.  A gap lies between two such steps that are
further apart than a reading reaches.  It is one row however long it is; no
boundary inside it is ever listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config


def vitals_gaps(readings: DataFrame, step_seconds: int = config.ADVICE_SECONDS,
                reach_seconds: int = config.GLUCOSE_WINDOW_SECONDS) -> DataFrame:
    """account, first_missing, last_missing, missing_rows, last_reading, next_reading.

    A boundary is a multiple of ``step_seconds``; it is covered by a reading
    of the ``reach_seconds`` before it.  The time before an account's first
    reading and after its last one is no gap.
    """
    if reach_seconds % step_seconds:
        raise ValueError("the reach must be a multiple of the step")
    step, covered = F.lit(step_seconds).cast("bigint"), reach_seconds // step_seconds
    steps = (readings.groupBy("account", F.floor(F.unix_seconds("ts") / step).alias("at"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    # One row per account and step of time with readings, however many readings there are.
    order = Window.partitionBy("account").orderBy("at")
    return (steps.withColumn("before", F.lag(F.struct("at", "last")).over(order))
            .where(F.col("at") > F.col("before.at") + covered)
            .select("account", F.timestamp_seconds((F.col("before.at") + covered + 1) * step).alias("first_missing"),
                    F.timestamp_seconds(F.col("at") * step).alias("last_missing"),
                    (F.col("at") - F.col("before.at") - covered).alias("missing_rows"),
                    F.col("before.last").alias("last_reading"), F.col("first").alias("next_reading")))
