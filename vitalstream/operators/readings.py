"""Decode data-file lines into typed readings.

A line is a valid reading when, without surrounding white space, it is one
strict JSON object whose ``account`` is a string or number, ``time`` a
finite number, ``steps_count`` an integer literal inside 64 bits and
``glucose_level`` a number (NaN and Infinity included).  Extra members are
ignored.  Every other line is rejected with the first rule it fails, so
valid readings and rejects together account for every input line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import json_fields as jf

#: Reject reasons, in the order they are tested.
REJECT_REASONS = ("blank", "not_json", "not_object", "bad_field")


_MEMBERS = ["account", "time", "steps_count", "glucose_level"]


def _classified(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the typed fields of each line and its reject reason (or null).

    Two single-evaluation steps (see ``json_fields.with_parsed``): the parse,
    then the typed fields with a validity flag.  Conditions and outputs then
    refer to those columns, so no line is parsed or typed twice, and the
    reason is worked out in detail only for lines that fail.
    """
    line = F.col(line_col)
    parsed = jf.with_parsed(lines, jf.single_object_members(line, _MEMBERS), "_p")
    ok = F.coalesce(F.col("_p.ok"), F.lit(False))
    acc, tim, stp, glu = (F.col(f"_p.m.{m}") for m in _MEMBERS)

    account = jf.text_of_string_or_number(acc, line, "account")
    time = F.when(jf.is_numeric_kind(jf.variant_kind(tim)), jf.as_double(tim))
    time_ok = F.abs(time) <= config.MAX_EPOCH_SECONDS
    steps = F.when(jf.is_integer_kind(jf.variant_kind(stp)), jf.as_bigint(stp))
    glucose = F.when(jf.is_numeric_kind(jf.variant_kind(glu)), jf.as_double(glu))
    typed = jf.with_parsed(parsed, F.struct(
        account.alias("account"), time.alias("time"), steps.alias("steps_count"),
        glucose.alias("glucose_level"),
        (ok & F.coalesce(time_ok, F.lit(False))).alias("ok")), "_t")

    valid = (F.col("_t.ok") & F.col("_t.account").isNotNull()
             & F.col("_t.steps_count").isNotNull() & F.col("_t.glucose_level").isNotNull())
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(jf.strip_json_ws(line) == "", F.lit("blank"))
              .when(~jf.is_json_value(line), F.lit("not_json"))
              .when(~jf.is_object_text(line), F.lit("not_object"))
              .otherwise(F.lit("bad_field")))
    return typed.select(
        *lines.columns,
        reason.alias("_reason"),
        *[F.when(valid, F.col(f"_t.{c}")).alias(c)
          for c in ("account", "time", "steps_count", "glucose_level")],
    )


def event_time(time: Column) -> Column:
    """Instant ``time`` seconds after the epoch, to the microsecond."""
    return F.timestamp_seconds(time)


def decode_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input row with its reading fields and a ``reason`` column.

    ``reason`` is null for valid readings.  Callers that need both outputs
    should persist this frame once and split it, so each line is parsed a
    single time.
    """
    out = _classified(lines, line_col)
    return (out.withColumn("ts", F.when(F.col("_reason").isNull(),
                                        event_time(F.col("time"))))
            .withColumnRenamed("_reason", "reason"))


def parse_readings(lines: DataFrame, keep: tuple[str, ...] = ("object_name", "line_no")
                   ) -> DataFrame:
    """Valid readings: ``keep`` columns, account, time, ts, steps_count, glucose_level."""
    decoded = decode_lines(lines)
    return (decoded.where(F.col("reason").isNull())
            .select(*keep, "account", "time", "ts", "steps_count", "glucose_level"))


def reading_rejects(lines: DataFrame, keep: tuple[str, ...] = ("object_name", "line_no")
                    ) -> DataFrame:
    """Rejected lines with the first rule they fail."""
    decoded = decode_lines(lines)
    return (decoded.where(F.col("reason").isNotNull())
            .select(*keep, "reason", "line"))


def reading_event_time(readings: DataFrame) -> DataFrame:
    """Each reading with its epoch-seconds ``time`` and the instant ``ts``."""
    return readings.select("object_name", "line_no", "time",
                           event_time(F.col("time")).alias("ts"))


def key_by_account(readings: DataFrame, measure: str = "glucose_level") -> DataFrame:
    """Project each reading to account, event time and one measure as a double."""
    if measure not in ("steps_count", "glucose_level"):
        raise ValueError(f"unknown measure: {measure!r}")
    return readings.select("object_name", "line_no", "account", "ts",
                           F.col(measure).cast("double").alias("value"))


def rebalance(df: DataFrame, buckets: int = config.REBALANCE_BUCKETS) -> DataFrame:
    """Spread rows over ``buckets`` partitions chosen at random; rows are unchanged.

    Round-robin repartitioning assigns rows to buckets without a key, so a
    hot account cannot pile up in one partition.
    """
    return df.repartition(buckets)
