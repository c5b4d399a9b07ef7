"""Repairs of what lies in the bucket: files nobody announced, readings in quarantine, people who withdrew."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import json_fields as jf
from ..functions import names as N
from ..functions import timefmt
from . import notifications as NT
from . import quality as Q
from . import readings as R
from .listing import notification_payload

#: Lines of an object that are numbered together.
_NUMBERED = 100_000

# A number as JSON writes it, or one of the three values that it lacks.
_NUMBER = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN|-?Infinity)\z"


def _file_account(name: Column) -> Column:
    """The account id that a data file's name stands for; null for other names."""
    parts = N.parse_file_name(name)
    return N.derive_account_id(parts.getField("shard"), parts.getField("offset"))


def missed_announcements(notifications: DataFrame, lines: DataFrame, as_of: datetime, bucket: str = config.BUCKET,
                         folder: str = config.DATA_FOLDER) -> DataFrame:
    """A notification for each stored object that no valid notice in ``notifications`` names.

    Left out are backups with the content of their base, which would count
    readings again, and objects that no valid notice for ``folder`` can name:
    those outside it and those whose path climbs up or starts with a slash.
    """
    named = NT.named_objects(notifications, bucket).select("object_name").distinct()
    copies = Q.backup_objects(lines).where("same_content").select("object_name")
    file_name = N.strip_folder(F.col("object_name"), folder)
    missed = (NT.object_names(lines).join(named, "object_name", "left_anti").join(copies, "object_name", "left_anti")
              .where(F.col("object_name").startswith(f"{folder}/") & ~NT.bad_path(file_name)))
    return notification_payload(missed.select(
        "object_name", _file_account(file_name).alias("account_id"),
        timefmt.utc_text(F.lit(as_of).cast("timestamp")).alias("event_time"), F.lit(bucket).alias("bucket_name"),
        F.lit(folder).alias("folder_name"), file_name.alias("file_name")))


def whole_number(literal: Column) -> Column:
    """The integer text of a JSON number whose exact value is whole, such as ``7.0`` or ``1e3``; else null.

    The digits are moved as text, as a double would round long numbers.
    """
    digits = F.concat(F.regexp_extract(literal, r"^-?([0-9]+)", 1), F.regexp_extract(literal, r"\.([0-9]+)", 1))
    exponent = F.coalesce(F.regexp_extract(literal, r"[eE]\+?(-?[0-9]+)\z", 1).try_cast("int"), F.lit(0))
    huge = literal.rlike(r"[eE][-+]?0*[1-9][0-9]{8}")
    behind = F.length(F.regexp_extract(literal, r"\.([0-9]+)", 1)) - exponent
    padded = F.concat(digits, F.repeat(F.lit("0"), F.least(F.greatest(-behind, F.lit(0)), F.lit(400))))
    kept = F.length(padded) - F.greatest(behind, F.lit(0))
    front = F.when(kept > 0, F.substring(padded, F.lit(1), kept)).otherwise("0")
    rest = F.when(kept > 0, F.substring(padded, kept + 1, F.length(padded))).otherwise(padded)
    number = F.regexp_replace(front, r"^0+(?=[0-9])", "")
    return (F.when(~literal.rlike(r"^-?[0-9]"), F.lit(None).cast("string"))
            .when(digits.rlike(r"^0+\z"), F.lit("0"))
            .when(~huge & rest.rlike(r"^0*\z"), F.concat(F.when(literal.startswith("-"), "-").otherwise(""), number)))


def _mended(line: Column, reason: Column) -> Column:
    """The line with double quotes, and without an array around its only element."""
    text = jf.strip_json_ws(F.when(reason == "not_json", F.replace(line, F.lit("'"), F.lit('"'))).otherwise(line))
    alone = text.startswith("[") & jf.is_json_value(text) & (jf.array_size(text) == 1)
    return F.when(alone, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)


def recover_readings(lines: DataFrame) -> DataFrame:
    """The rejected lines, each with the reading that it beyond doubt stands for, if any.

    Repaired are, in this order: single quotes in lines that are not JSON, an
    array around a single element, numbers written as strings, and step
    counts whose exact value is whole.  Nothing is guessed, so truncated
    lines and absent members stay rejected.  Returns ``object_name, line_no,
    reason, line`` and the columns of a reading, null where ``recovered`` is
    false.
    """
    rejects = R.reading_rejects(lines)
    mended = jf.with_parsed(rejects, _mended(F.col("line"), F.col("reason")), "_text")
    members = ["account", "time", "steps_count", "glucose_level"]
    parsed = jf.with_parsed(mended, jf.single_object_members(F.col("_text"), members), "_m")

    def number(member: str) -> Column:
        value = F.col(f"_m.m.{member}")
        text = jf.text_of_string_or_number(value, F.col("_text"), member)
        return F.when(~jf.is_string_kind(jf.variant_kind(value)) | text.rlike(_NUMBER), text)

    account = jf.text_of_string_or_number(F.col("_m.m.account"), F.col("_text"), "account")
    rebuilt = F.when(F.col("_m.ok"), F.concat(
        F.lit('{"time": '), number("time"), F.lit(', "steps_count": '), whole_number(number("steps_count")),
        F.lit(', "glucose_level": '), number("glucose_level"), F.lit(', "account": '),
        F.regexp_replace(F.to_json(F.struct(account.alias("a"))), r'^\{"a":|\}\z', ""), F.lit("}")))
    texts = jf.with_parsed(parsed, F.coalesce(rebuilt, F.lit("")), "_rebuilt").select(
        "object_name", "line_no", F.col("reason").alias("was"), "line", "_rebuilt")
    return R.decode_lines(texts, "_rebuilt").select(
        "object_name", "line_no", F.col("was").alias("reason"), "line", "account", "time", "ts", "steps_count",
        "glucose_level", F.col("reason").isNull().alias("recovered"))


def erase_accounts(lines: DataFrame, accounts: list[str], folder: str = config.DATA_FOLDER) -> DataFrame:
    """The lines that belong to nobody in ``accounts``, numbered anew from 1 within each object.

    A line belongs to its account member, a number by its JSON text, even if
    it is no valid reading.  A line without one, such as a truncated line,
    belongs to the account that its object's name stands for.  White space
    around an account does not count.
    """
    parsed = jf.with_parsed(lines.select("object_name", "line_no", "line"),
                            jf.single_object_members(F.col("line"), ["account"]), "_p")
    own = F.when(F.col("_p.ok"), jf.text_of_string_or_number(F.col("_p.m.account"), F.col("line"), "account"))
    owner = jf.strip_json_ws(F.coalesce(own, _file_account(N.strip_folder(F.col("object_name"), folder))))
    left = parsed.where(~F.coalesce(owner.isin(accounts), F.lit(False))).select(
        "object_name", "line_no", "line", F.floor(F.col("line_no") / _NUMBERED).alias("part"))
    # A large object is numbered in parts, each starting after the lines of those before it.
    per_object = Window.partitionBy("object_name").orderBy("part")
    before = left.groupBy("object_name", "part").count().select(
        "object_name", "part", (F.sum("count").over(per_object) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("object_name", "part").orderBy("line_no"))
    return (left.withColumn("place", place).join(before, ["object_name", "part"])
            .select("object_name", (F.col("before") + F.col("place")).cast("int").alias("line_no"), "line"))
