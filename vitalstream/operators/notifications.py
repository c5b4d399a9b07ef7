"""Decode announcement messages and resolve the objects they name.

A message is valid when its payload is UTF-8 and one strict JSON object in
which ``event_time``, ``bucket_name``, ``folder_name`` and ``file_name``
are strings, ``event_time`` is an ISO-8601 date-time (fraction of up to six
digits, optional ``Z`` or ``+hh:mm`` offset, UTC without one) and neither
path part has a ``..`` segment or starts with ``/``.  ``account_id`` may be
absent, a string, or a number kept as its JSON text.  Every other message is
rejected with the first rule it fails.

Copies of one message (same ``msg_id``) are the same message, so every
output here is per distinct ``msg_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import json_fields as jf

REJECT_REASONS = ("not_utf8", "not_json", "not_object", "bad_field", "bad_time",
                  "bad_path")

_MEMBERS = ["account_id", "event_time", "bucket_name", "folder_name", "file_name"]

# ISO-8601 date-time as announced: seconds always present, up to six
# fraction digits, an optional Z or +hh:mm / -hh:mm offset.
_EVENT_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_DOTDOT_SEGMENT = r"(^|/)\.\.(/|\z)"


def distinct_messages(notices: DataFrame) -> DataFrame:
    """One row per ``msg_id``; redelivered copies are identical rows."""
    return notices.dropDuplicates(["msg_id"])


def event_instant(event_time: Column) -> Column:
    """The instant of an announced ISO date-time; UTC when it has no offset.

    Null when the text is not of the announced form or not a real date.
    """
    zoned = F.when(event_time.rlike(_HAS_OFFSET), event_time) \
        .otherwise(F.concat(event_time, F.lit("Z")))
    return F.when(event_time.rlike(_EVENT_TIME), zoned.try_cast("timestamp"))


def bad_path(part: Column) -> Column:
    """Whether a folder or file name starts with a slash or climbs up."""
    return part.startswith("/") | part.rlike(_DOTDOT_SEGMENT)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Each message with its decoded fields and a ``reason`` (null when valid).

    Input columns: msg_id, publish_time and ``payload`` (binary).
    """
    text = F.col("payload").cast("string")
    parsed = jf.with_parsed(messages.withColumn("_utf8", F.is_valid_utf8(text)),
                            jf.single_object_members(text, _MEMBERS), "_p")
    columns = messages.columns
    ok = F.coalesce(F.col("_p.ok"), F.lit(False))
    acc, etime, bucket, folder, fname = (F.col(f"_p.m.{m}") for m in _MEMBERS)

    def text_member(v: Column) -> Column:
        return F.when(jf.is_string_kind(jf.variant_kind(v)), jf.as_string(v))

    acc_kind = jf.variant_kind(acc)
    account_id = (F.when(jf.is_string_kind(acc_kind), jf.as_string(acc))
                  .when(jf.is_numeric_kind(acc_kind), jf.number_text(acc, text, "account_id"))
                  .when(acc.isNotNull() & (acc_kind != "VOID"), F.to_json(acc)))
    event_time, bucket_name = text_member(etime), text_member(bucket)
    folder_name, file_name = text_member(folder), text_member(fname)
    fields_ok = (event_time.isNotNull() & bucket_name.isNotNull()
                 & folder_name.isNotNull() & file_name.isNotNull())
    event_ts = event_instant(event_time)
    path_ok = ~bad_path(folder_name) & ~bad_path(file_name)
    valid = F.col("_utf8") & ok & fields_ok & event_ts.isNotNull() & path_ok

    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(~F.col("_utf8"), F.lit("not_utf8"))
              .when(~jf.is_json_value(text), F.lit("not_json"))
              .when(~jf.is_object_text(text), F.lit("not_object"))
              .when(~F.coalesce(ok & fields_ok, F.lit(False)), F.lit("bad_field"))
              .when(event_ts.isNull(), F.lit("bad_time"))
              .otherwise(F.lit("bad_path")))
    return parsed.select(
        *columns,
        reason.alias("reason"),
        F.when(valid, account_id).alias("account_id"),
        F.when(valid, event_time).alias("event_time"),
        F.when(valid, event_ts).alias("event_ts"),
        F.when(valid, bucket_name).alias("bucket_name"),
        F.when(valid, folder_name).alias("folder_name"),
        F.when(valid, file_name).alias("file_name"),
    )


NOTIFICATION_COLUMNS = ("msg_id", "publish_time", "account_id", "event_time",
                        "event_ts", "bucket_name", "folder_name", "file_name")


def decode_distinct(notices: DataFrame) -> DataFrame:
    """Decoded messages, one row per ``msg_id``.

    Copies of a message are identical rows, so each row is decoded where it
    is read and only then deduplicated: the shuffle carries the decoded
    fields, and a payload only for rejected messages, instead of every raw
    payload with all its extra fields.
    """
    decoded = decode_messages(notices)
    slim = decoded.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    return slim.dropDuplicates(["msg_id"])


def parse_notifications(notices: DataFrame) -> DataFrame:
    """Valid notifications, one per distinct message."""
    decoded = decode_distinct(notices)
    return decoded.where(F.col("reason").isNull()).select(*NOTIFICATION_COLUMNS)


def notice_rejects(notices: DataFrame) -> DataFrame:
    """Rejected messages, one per distinct ``msg_id``, with the first failed rule."""
    decoded = decode_distinct(notices)
    return decoded.where(F.col("reason").isNotNull()).select("msg_id", "reason",
                                                             "payload")


def notification_event_time(notifications: DataFrame) -> DataFrame:
    return notifications.select("msg_id", "event_time", "event_ts")


def object_name(notifications: DataFrame) -> Column:
    """The object a notification names: folder + '/' + file, taken exactly."""
    return F.concat(F.col("folder_name"), F.lit("/"), F.col("file_name"))


def object_path(notifications: DataFrame, root: str) -> DataFrame:
    """Location of each named file under ``root``, with no normalisation."""
    return notifications.select(
        "msg_id",
        F.concat(F.lit(root), F.lit("/"), F.col("bucket_name"), F.lit("/"),
                 F.col("folder_name"), F.lit("/"), F.col("file_name")).alias("path"))


def named_objects(notifications: DataFrame, bucket: str = config.BUCKET) -> DataFrame:
    """msg_id, publish_time and object_name of notices in ``bucket``."""
    return (notifications.where(F.col("bucket_name") == F.lit(bucket))
            .select("msg_id", "publish_time", object_name(notifications).alias("object_name")))


def load_referenced_files(notifications: DataFrame, lines: DataFrame,
                          bucket: str = config.BUCKET) -> DataFrame:
    """Every line of every named object, once per announcing message.

    ``lines`` stands for the bucket's content, keyed by object_name.  An
    equi-join on the object name delivers each file once per notice, so a
    file announced twice is delivered twice.  Spark picks the join strategy
    from measured sizes; adaptive execution splits an oversized object.
    """
    named = named_objects(notifications, bucket).select("msg_id", "object_name")
    return named.join(lines.select("object_name", "line_no", "line"), "object_name") \
        .select("msg_id", "object_name", "line_no", "line")


def object_names(lines: DataFrame) -> DataFrame:
    """Distinct object names of the bucket's content."""
    return lines.select("object_name").distinct()


def missing_objects(notifications: DataFrame, lines: DataFrame,
                    bucket: str = config.BUCKET) -> DataFrame:
    """Valid notices whose named object is not in ``bucket``'s content."""
    named = notifications.select(
        "msg_id", "bucket_name", object_name(notifications).alias("object_name"),
        "publish_time")
    present = object_names(lines).withColumn("_present", F.lit(True))
    return (named.join(present, "object_name", "left")
            .where((F.col("bucket_name") != F.lit(bucket)) | F.col("_present").isNull())
            .select("msg_id", "bucket_name", "object_name", "publish_time"))
