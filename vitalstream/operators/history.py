"""Each reading once, however many lines and objects hold it; and what the steps feed made of it.

Devices send lines again and backups repeat whole objects, so the same
reading is stored, and delivered, several times.  Readings are told apart by
value: account, time, steps and glucose.  Grouping treats NaN as equal to
itself, and combines copies in each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.totals import whole
from . import notifications as NT
from . import readings as R
from .windows import with_windows

READING = ("account", "time", "steps_count", "glucose_level")


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """day, the reading, ts, and ``copies``: the number of lines that hold it.

    ``ts`` follows from the reading's time, so it is not shuffled.
    """
    return (readings.groupBy(*READING).agg(F.count("*").alias("copies"))
            .withColumn("ts", R.event_time(F.col("time")))
            .select(utc_day(F.col("ts")).alias("day"), "account", "time", "ts", "steps_count", "glucose_level", "copies"))


def reconcile_steps(lines: DataFrame, notifications: DataFrame, bucket: str = config.BUCKET,
                    size_seconds: int = config.STEPS_FEED_SECONDS) -> DataFrame:
    """The windows whose published step totals count readings repeatedly or miss stored ones.

    A line is delivered once per notice that names its object.  The notices
    are counted per object first, so an object announced very often costs no
    more than any other.  Totals beyond 64 bits are null.
    """
    announced = NT.named_objects(notifications, bucket).groupBy("object_name").agg(F.count("*").alias("notices"))
    valid = with_windows(R.parse_readings(lines))
    stored = (valid.join(announced, "object_name", "left").groupBy(*READING)
              .agg(F.min("ts").alias("ts"), F.coalesce(F.sum("notices"), F.lit(0)).alias("deliveries")))
    repeats = F.greatest(F.col("deliveries") - 1, F.lit(0))
    missing = (F.col("deliveries") == 0).cast("int")

    def steps(times: Column) -> Column:
        return F.sum(F.col("steps_count").cast("decimal(19,0)") * times.cast("decimal(18,0)"))

    return (stored.groupBy("account", F.window("ts", f"{int(size_seconds)} seconds").alias("w")).agg(
        whole(steps(F.col("deliveries"))).alias("published_steps"), whole(steps(F.lit(1))).alias("stored_steps"),
        F.sum(repeats).alias("repeated_readings"), whole(steps(repeats)).alias("repeated_steps"),
        F.sum(missing).alias("missing_readings"), whole(steps(missing)).alias("missing_steps"))
        .where("repeated_readings > 0 OR missing_readings > 0")
        .select("account", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "published_steps",
                "stored_steps", "repeated_readings", "repeated_steps", "missing_readings", "missing_steps"))
