"""Data-file names: ``records_<shard>_<offset>_<epoch>.gz`` and friends.

A digit in a file name is any Unicode decimal digit (general category Nd),
so offsets written in full-width or other scripts still match; the epoch is
read by digit values.  All helpers return native Spark columns.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A name that begins with the data-file pattern; anything may follow.
FILE_PATTERN = r"^records_(\p{Nd}+)_(\p{Nd}+)_(\p{Nd}+)\.gz"


def _non_ascii_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit and its ASCII value, from the Unicode tables."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _non_ascii_digits()


def ascii_digits(text: Column) -> Column:
    """The text with every decimal digit replaced by its ASCII form."""
    return F.translate(text, _DIGITS_FROM, _DIGITS_TO)


def digits_value(text: Column) -> Column:
    """Integer value of a run of decimal digits; null beyond 64 bits."""
    return ascii_digits(text).try_cast("bigint")


def parse_file_name(name: Column) -> Column:
    """struct<shard, offset, epoch>: shard and offset as written, epoch as a number.

    Null when the name does not begin with the data-file pattern.
    """
    matches = name.rlike(FILE_PATTERN)
    shard = F.regexp_extract(name, FILE_PATTERN, 1)
    offset = F.regexp_extract(name, FILE_PATTERN, 2)
    epoch = digits_value(F.regexp_extract(name, FILE_PATTERN, 3))
    return F.when(matches, F.struct(shard.alias("shard"), offset.alias("offset"),
                                    epoch.alias("epoch")))


def derive_account_id(shard: Column, offset: Column) -> Column:
    """Shard text immediately followed by offset text; zeros and digit forms kept."""
    return F.concat(shard, offset)


def is_announcer_shard(shard: Column, n_shards: int) -> Column:
    """ASCII decimal without leading zeros and below ``n_shards``."""
    return shard.rlike(r"^(0|[1-9][0-9]{0,8})\z") & (shard.try_cast("int") < F.lit(n_shards))


def strip_folder(name: Column, folder: str) -> Column:
    """Remove one leading ``folder + '/'``; other names are kept whole."""
    prefix = folder + "/"
    return F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)) \
        .otherwise(name)


def file_epoch(object_name: Column) -> Column:
    """Epoch of an object: the integer after the last '_' before the first '.gz'."""
    stem = F.substring_index(object_name, ".gz", 1)
    tail = F.substring_index(stem, "_", -1)
    has = object_name.contains(".gz") & stem.contains("_") & tail.rlike(r"^\p{Nd}+\z")
    return F.when(has, digits_value(tail))
