"""Jobs that repair the bucket's content and its announcements."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..operators import notifications as NT
from ..operators import repairs as RP
from ..session import new_run_folder
from ..sources import tables
from ..streaming import sinks as SK

#: The instant at which missed files are announced, just after the two weeks of data.
ANNOUNCED_AT = datetime(2025, 3, 17, tzinfo=timezone.utc)
#: The accounts whose owners withdrew their consent.
WITHDRAWN = ("7000",)


def announce_missed(spark: SparkSession, data_dir: str, as_of: datetime = ANNOUNCED_AT) -> DataFrame:
    """Announce the stored files that no valid notice named, and publish their messages."""
    root = new_run_folder(spark, "announce-missed")
    RP.missed_announcements(NT.parse_notifications(tables.notices(spark, data_dir)),
                            tables.reading_lines(spark, data_dir), as_of).write.parquet(f"{root}/outbox")
    outbox = spark.read.parquet(f"{root}/outbox")
    SK.deliver_outbox(spark, f"{root}/outbox", outbox.schema, "payload", f"{root}/sink", f"{root}/checkpoint")
    return outbox


def recover_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings recovered from quarantine; the other rejected lines stay there with their reason."""
    path = f"{new_run_folder(spark, 'recovered')}/lines"
    RP.recover_readings(tables.reading_lines(spark, data_dir)).write.partitionBy("recovered").parquet(path)
    return spark.read.parquet(path).where("recovered = 'true'").select(
        "object_name", "line_no", "account", "time", "ts", "steps_count", "glucose_level")


def erase_accounts(spark: SparkSession, data_dir: str, accounts: tuple[str, ...] = WITHDRAWN) -> DataFrame:
    """The bucket's lines without those of some accounts, written as a new copy of the table of lines.

    The copy has no row of an object that lost all its lines.  The old table
    is left for its owner to delete.
    """
    path = f"{new_run_folder(spark, 'erased')}/reading_lines"
    RP.erase_accounts(tables.reading_lines(spark, data_dir), list(accounts)).write.parquet(path)
    return spark.read.parquet(path)
