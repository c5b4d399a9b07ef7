"""Event-time windows and per-account windowed aggregates.

Windows are epoch-aligned and half-open, ``[start, end)``; a reading exactly
on a boundary starts a window.  Every function takes and returns a DataFrame
and works unchanged on a streaming DataFrame (add a watermark upstream).
All aggregates are built-in Spark aggregates, so Spark plans a partial
(map-side) aggregate before the shuffle and a hot account is combined
locally before it reaches the exchange.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.totals import exact_sum
from ..session import ship_by_value

ship_by_value(sys.modules[__name__])

#: Groups that a task combining with a plain function holds before it hands finished ones on.
_HELD = 100_000


def with_windows(readings: DataFrame) -> DataFrame:
    """The readings whose windows a timestamp can hold: all but those of its first and last day."""
    end = int(config.MAX_EPOCH_SECONDS - 86_400) * 1_000_000
    return readings.where(F.unix_micros("ts").between(-end, end))


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def tumbling_window(ts: Column, size_seconds: int) -> Column:
    """The epoch-aligned window ``[start, start + size)`` holding ``ts``."""
    return F.window(ts, _seconds(size_seconds))


def tumbling_windows(readings: DataFrame,
                     sizes: tuple[int, ...] = (config.ADVICE_SECONDS,
                                               config.STEPS_FEED_SECONDS)
                     ) -> DataFrame:
    """One row per reading and window size, with that size's window bounds."""
    micros = F.unix_micros("ts")
    starts = [F.struct(F.lit(int(s)).alias("size_seconds"),
                       (micros - F.pmod(micros, F.lit(int(s) * 1_000_000))).alias("start")) for s in sizes]
    return (with_windows(readings).select("object_name", "line_no", F.inline(F.array(*starts)))
            .select("object_name", "line_no", "size_seconds", F.timestamp_micros("start").alias("window_start"),
                    F.timestamp_micros(F.col("start") + F.col("size_seconds") * F.lit(1_000_000).cast("bigint"))
                    .alias("window_end")))


def sliding_windows(readings: DataFrame,
                    size_seconds: int = config.GLUCOSE_WINDOW_SECONDS,
                    slide_seconds: int = config.GLUCOSE_SLIDE_SECONDS) -> DataFrame:
    """One row per reading and each overlapping window that holds it."""
    w = F.window("ts", _seconds(size_seconds), _seconds(slide_seconds))
    return (with_windows(readings).select("object_name", "line_no", w.alias("w"))
            .select("object_name", "line_no",
                    F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end")))


def combine_per_key(readings: DataFrame, aggregate: Column,
                    size_seconds: int = config.STEPS_FEED_SECONDS,
                    slide_seconds: int | None = None,
                    key: str = "account", name: str = "value") -> DataFrame:
    """Windowed per-key aggregation through a caller-supplied aggregate.

    ``aggregate`` is any Spark aggregate ``Column`` (for example
    ``F.sum("steps_count")``).  Built-in aggregates are split into partial
    and final steps by Spark, so the result cannot depend on how rows are
    grouped into partitions.
    """
    if slide_seconds is None or slide_seconds == size_seconds:
        w = F.window("ts", _seconds(size_seconds))
    else:
        w = F.window("ts", _seconds(size_seconds), _seconds(slide_seconds))
    return (with_windows(readings).groupBy(key, w.alias("w"))
            .agg(aggregate.alias(name))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), name))


def combine_with(readings: DataFrame, combine: Callable[[list], object], value: str = "steps_count",
                 size_seconds: int = config.STEPS_FEED_SECONDS, key: str = "account", name: str = "value") -> DataFrame:
    """Windowed per-key aggregation through a plain function, for what no Spark aggregate computes.

    ``combine`` turns a list of values into one value of the same kind.  It
    must be associative and ignore order, like a sum or the greatest common
    divisor: it is applied in each task before the shuffle and once more
    after it, so a hot key moves one value per task.  Null values are left out.
    """
    seconds, keys = F.unix_seconds("ts"), [key, "at"]
    rows = with_windows(readings).where(F.col(value).isNotNull()).select(
        key, (seconds - F.pmod(seconds, F.lit(size_seconds))).alias("at"), F.col(value).alias(name))

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, object] = {}
        for batch in batches:
            groups: dict[tuple, list] = {}
            for *group, one in zip(*(batch.column(c).to_pylist() for c in (*keys, name))):
                groups.setdefault(tuple(group), []).append(one)
            if len(held) > _HELD:
                # The rows are sorted, so only groups of the last batch can go on.
                done = {g: v for g, v in held.items() if g not in groups}
                yield from _records(done, batch.schema)
                held = {g: v for g, v in held.items() if g in groups}
            for group, values in groups.items():
                held[group] = combine([held[group], *values] if group in held else values)
            schema = batch.schema
        if held:
            yield from _records(held, schema)

    once = rows.mapInArrow(combined, rows.schema)
    twice = once.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(combined, rows.schema)
    return twice.select(key, F.timestamp_seconds("at").alias("window_start"),
                        F.timestamp_seconds(F.col("at") + size_seconds).alias("window_end"), name)


def _records(groups: dict[tuple, object], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    columns = zip(*((*group, value) for group, value in groups.items()))
    arrays = [pa.array(c, f.type) for c, f in zip(columns, schema)]
    if arrays:
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def steps_total(readings: DataFrame, size_seconds: int) -> DataFrame:
    """Step total per account per tumbling window of ``size_seconds``; null if it lies beyond 64 bits."""
    return combine_per_key(readings, exact_sum("steps_count"), size_seconds,
                           name="total_steps")


def steps_5min(readings: DataFrame) -> DataFrame:
    return steps_total(readings, config.ADVICE_SECONDS)


def steps_10min(readings: DataFrame) -> DataFrame:
    return steps_total(readings, config.STEPS_FEED_SECONDS)


def glucose_moving_avg(readings: DataFrame,
                       size_seconds: int = config.GLUCOSE_WINDOW_SECONDS,
                       slide_seconds: int = config.GLUCOSE_SLIDE_SECONDS) -> DataFrame:
    """Mean glucose per account over sliding windows; NaN if any reading is NaN."""
    return combine_per_key(readings, F.avg("glucose_level"), size_seconds,
                           slide_seconds, name="avg_glucose")


def rewindow(aggregates: DataFrame, measure: str, value_col: str,
             size_seconds: int = config.ADVICE_SECONDS) -> DataFrame:
    """Move each aggregate into the window of ``size_seconds`` holding its last instant.

    The window end stays; the start becomes ``end - size``.  Output:
    measure, account, window_start, window_end, value (double).
    """
    end = F.col("window_end")
    return aggregates.select(
        F.lit(measure).alias("measure"), "account",
        (end - F.expr(f"INTERVAL {int(size_seconds)} SECONDS")).alias("window_start"),
        end.alias("window_end"),
        F.col(value_col).cast("double").alias("value"))


def advice_measures(readings: DataFrame) -> DataFrame:
    """Both measures of the advice feed, moved into its windows: the rows that ``rewindow`` gives for either.

    The readings are summed once per account and 5 minutes.  A sum of steps
    stays in its window; one of glucose also counts in the later windows
    whose mean reaches back to it.
    """
    size = config.ADVICE_SECONDS
    sums = (with_windows(readings).groupBy("account", tumbling_window(F.col("ts"), size).alias("w"))
            .agg(exact_sum("steps_count").cast("double").alias("steps"),
                 F.sum("glucose_level").alias("glucose"), F.count("glucose_level").alias("n")))

    def part(measure: str, later: int, total: str, n: Column) -> Column:
        return F.struct(F.lit(measure).alias("measure"),
                        (F.col("w.end") + F.expr(f"INTERVAL {later * size} SECONDS")).alias("window_end"),
                        F.col(total).alias("total"), n.cast("bigint").alias("n"))

    parts = [part("steps", 0, "steps", F.lit(1))] + [
        part("glucose", i, "glucose", F.col("n")) for i in range(config.GLUCOSE_WINDOW_SECONDS // size)]
    return (sums.select("account", F.inline(F.array(*parts)))
            .groupBy("measure", "account", "window_end")
            .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("value"))
            .select("measure", "account",
                    (F.col("window_end") - F.expr(f"INTERVAL {size} SECONDS")).alias("window_start"),
                    "window_end", "value"))
