"""Glucose excursions: runs of 5-minute windows whose mean is out of range.

A window is low when its 15-minute mean glucose is below ``low`` mg/dL and
high when it is above ``high`` (70 and 180 by default, the usual target
range).  Consecutive windows of one account with the same kind, each
starting where the previous one ended, form one episode.  Episodes are
found with a running count over each account's windows ordered by time; an
account holds one row per 5-minute window of its own data, so no group
grows with the number of accounts or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.totals import exact_sum


def glucose_excursions(vitals: DataFrame, low: float = 70.0, high: float = 180.0
                       ) -> DataFrame:
    """account, kind, episode_start, episode_end, n_windows, extreme_glucose, total_steps."""
    g = F.col("avg_glucose")
    # Spark orders NaN above every number, so a NaN mean is set aside first.
    kind = (F.when(F.isnan(g), F.lit(None).cast("string"))
            .when(g < F.lit(low), F.lit("low"))
            .when(g > F.lit(high), F.lit("high")))
    flagged = vitals.select("account", "window_start", "window_end", "avg_glucose",
                            "total_steps", kind.alias("kind")).where(F.col("kind").isNotNull())
    order = Window.partitionBy("account", "kind").orderBy("window_start")
    starts = flagged.withColumn(
        "_new", F.when(F.lag("window_end").over(order) == F.col("window_start"), 0).otherwise(1))
    numbered = starts.withColumn("_episode", F.sum("_new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("account", "kind", "_episode")
            .agg(F.min("window_start").alias("episode_start"),
                 F.max("window_end").alias("episode_end"),
                 F.count("*").alias("n_windows"),
                 F.min("avg_glucose").alias("_min"), F.max("avg_glucose").alias("_max"),
                 exact_sum("total_steps").alias("total_steps"))
            .select("account", "kind", "episode_start", "episode_end", "n_windows",
                    F.when(F.col("kind") == "low", F.col("_min")).otherwise(F.col("_max"))
                    .alias("extreme_glucose"), "total_steps"))
