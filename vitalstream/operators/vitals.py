"""Per-account vitals on 5-minute boundaries: recent steps and mean glucose.

For an account and an instant ``E`` on a 300-second boundary, a vitals row
holds the step total over ``[E-300 s, E)`` and the mean glucose over
``[E-900 s, E)``.  A row exists whenever the 15-minute range holds a
reading, so a burst of readings is followed by two rows with zero steps.

Two plans compute the same rows:

* ``account_vitals`` (the default) is one sliding aggregation.  The step
  window is the last third of the glucose window, so a conditional sum over
  the 15-minute window gives the 5-minute total.  One scan, one exchange,
  no join.
* ``account_vitals_literal`` aggregates steps and glucose separately, moves
  both into aligned 5-minute windows, co-groups them as a full outer join
  and reduces the lists.  It is kept for inputs where the windows do not
  nest and as an independent check of the fused plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.totals import exact_sum
from . import cogroup, windows


def account_vitals(readings: DataFrame,
                   step_seconds: int = config.ADVICE_SECONDS,
                   glucose_seconds: int = config.GLUCOSE_WINDOW_SECONDS) -> DataFrame:
    """account, window_start, window_end, total_steps, avg_glucose."""
    if glucose_seconds % step_seconds:
        raise ValueError("the glucose window must be a multiple of the step window")
    step = F.expr(f"INTERVAL {int(step_seconds)} SECONDS")
    w = F.window("ts", f"{int(glucose_seconds)} seconds", f"{int(step_seconds)} seconds")
    recent = F.col("ts") >= F.col("w.end") - step
    return (windows.with_windows(readings)
            .select("account", "ts", "steps_count", "glucose_level", w.alias("w"))
            .groupBy("account", "w")
            .agg(exact_sum(F.when(recent, F.col("steps_count"))).alias("total_steps"),
                 F.avg("glucose_level").alias("avg_glucose"))
            .select("account",
                    (F.col("w.end") - step).alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    "total_steps", "avg_glucose"))


def account_vitals_literal(readings: DataFrame) -> DataFrame:
    """The same rows through separate aggregates, rewindowing and a co-group."""
    steps = windows.rewindow(windows.steps_5min(readings), "steps", "total_steps")
    glucose = windows.rewindow(windows.glucose_moving_avg(readings), "glucose",
                               "avg_glucose")
    return cogroup.reduce_cogroup(cogroup.cogroup_windows(steps.unionByName(glucose)))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per account and UTC day: readings, step total and mean glucose.

    Days are epoch-aligned 24-hour windows, so they are UTC days in any
    session zone.  One partial aggregate per task and day precedes the
    shuffle, however many readings a hot account has.
    """
    day = F.window("ts", "1 day")
    return (windows.with_windows(readings).groupBy("account", day.alias("d"))
            .agg(F.count("*").alias("n_readings"),
                 exact_sum("steps_count").alias("total_steps"),
                 F.avg("glucose_level").alias("avg_glucose"))
            .select("account", F.col("d.start").alias("day_start"),
                    F.col("d.end").alias("day_end"), "n_readings", "total_steps",
                    "avg_glucose"))
