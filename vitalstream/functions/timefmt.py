"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text form of announced instants: microseconds, no offset, UTC.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


# Instants are counted from here: a detour through local time is an hour off when summer time ends.
def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def utc_text(ts: Column, pattern: str = ISO_MICROS) -> Column:
    """Format an instant as its UTC wall-clock time."""
    since = F.make_dt_interval(secs=F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000))
    return F.date_format(_epoch() + since, pattern)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, floored."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def minute_floor_seconds(ts: Column) -> Column:
    """Epoch seconds of the minute that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("bigint") * 60


def utc_instant(wall_clock: Column) -> Column:
    """The instant of a zone-less wall-clock time (text or TIMESTAMP_NTZ) read as UTC."""
    since = wall_clock.cast("timestamp_ntz") - _epoch()
    days, hours, minutes, seconds = (F.extract(F.lit(u), since) for u in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return F.timestamp_seconds(days.cast("bigint") * 86400 + hours * 3600 + minutes * 60 + seconds)
