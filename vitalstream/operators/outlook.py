"""What an account's vitals say about the next quarter of an hour, and how walking changes them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config

#: Glucose levels that a meter can show, in mg/dL; others teach the forecast nothing.
METER_RANGE = (20.0, 600.0)
#: An account's mean counts as much as this many rows of all accounts' mean.
PRIOR_ROWS = 20


def _finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))  # NaN is greater than every number


def with_next(vitals: DataFrame, ahead_seconds: int = config.GLUCOSE_WINDOW_SECONDS) -> DataFrame:
    """Each vitals row with ``actual``, the mean glucose that its account had ``ahead_seconds`` later.

    Every row is also handed to the row before it, and both meet by account
    and time.  Vitals are worked out once, and no account is gathered in one
    task.
    """
    ahead = F.expr(f"INTERVAL {int(ahead_seconds)} SECONDS")
    none = lambda kind: F.lit(None).cast(kind)
    roles = F.array(
        F.struct(F.col("window_end").alias("at"), F.lit(True).alias("own"), F.col("total_steps").alias("steps"),
                 F.col("avg_glucose").alias("before"), none("double").alias("after")),
        F.struct((F.col("window_end") - ahead).alias("at"), F.lit(False).alias("own"), none("bigint").alias("steps"),
                 none("double").alias("before"), F.col("avg_glucose").alias("after")))
    return (vitals.select("account", F.inline(roles)).groupBy("account", "at")
            .agg(F.max("own").alias("own"), *(F.max(c).alias(c) for c in ("steps", "before", "after"))).where("own")
            .select("account", F.col("at").alias("window_end"), F.col("steps").alias("total_steps"),
                    F.col("before").alias("avg_glucose"), F.col("after").alias("actual")))


def activity_response(vitals: DataFrame) -> DataFrame:
    """Per account, how mean glucose changes over the 15 minutes after a boundary, and with the steps before it.

    ``slope`` is that of the least-squares line of the change on the steps,
    null if all steps are equal.
    """
    change, steps = F.col("actual") - F.col("avg_glucose"), F.col("total_steps")
    slope = F.when(F.min(steps) < F.max(steps), F.regr_slope(change, steps.cast("double")))
    return (with_next(vitals).where(_finite(F.col("avg_glucose")) & _finite(F.col("actual")))
            .groupBy("account").agg(F.count("*").alias("n_pairs"), F.avg(change).alias("mean_change"), slope.alias("slope")))


def glucose_forecast(pairs: DataFrame, cut: datetime) -> DataFrame:
    """For each boundary from ``cut`` on, the expected mean glucose of the next 15 minutes.

    ``pairs`` are rows of ``with_next``; they are read several times.  Levels
    return to an account's usual mean; how fast is learned from all accounts'
    rows before ``cut``.  An account first seen later has the mean of all
    accounts, and so has a row whose own mean is no number.  Returns
    ``account, window_end, avg_glucose, forecast, actual``.
    """
    now, actual, cut_at = F.col("avg_glucose"), F.col("actual"), F.lit(cut)
    past = pairs.where((F.col("window_end") <= cut_at) & now.between(*METER_RANGE))
    overall = past.agg(F.avg(now)).first()[0] or sum(METER_RANGE) / 4
    means = past.groupBy("account").agg(
        ((F.sum(now) + PRIOR_ROWS * overall) / (F.count("*") + PRIOR_ROWS)).alias("usual"))
    # what came is known for the rows that end early enough before the cut
    known = F.col("window_end") <= F.lit(cut - timedelta(seconds=config.GLUCOSE_WINDOW_SECONDS))
    pull = past.where(known & actual.between(*METER_RANGE)).join(means, "account").agg(
        F.regr_slope(actual - F.col("usual"), now - F.col("usual"))).first()[0]
    usual = F.coalesce("usual", F.lit(overall))
    level = F.when(_finite(now), F.greatest(F.lit(METER_RANGE[0]), F.least(F.lit(METER_RANGE[1]), now))).otherwise(usual)
    return (pairs.where(F.col("window_end") >= cut_at).join(means, "account", "left")
            .select("account", "window_end", "avg_glucose",
                    (usual + (1.0 if pull is None else pull) * (level - usual)).alias("forecast"), "actual"))
