"""Jobs over the history of readings: compaction, reconciliation with the steps feed, and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gaps as G
from ..operators import history as H
from ..operators import notifications as NT
from ..operators import readings as R
from ..session import new_run_folder
from ..sources import tables
from ..sources.versions import add_version, newest_version
from .readings import valid_readings

HISTORY = ("day date, account string, time double, ts timestamp, steps_count bigint, glucose_level double, "
           "copies bigint")
_DECODED = ("object_name string, line_no int, reason string, line string, account string, time double, "
            "steps_count bigint, glucose_level double")


def store_history(lines: DataFrame, table: str, rejects: str) -> None:
    """Compact data-file lines into the history at ``table``, and rejected lines into ``rejects``.

    The lines must hold all readings of their days, as these days are
    replaced in the table; others stay.  Rejects are replaced per reason.
    Each line is decoded once; of a valid one only the reading is kept, of a
    rejected one where it stands.
    """
    spark, decoded = lines.sparkSession, new_run_folder(lines.sparkSession, "decoded")
    rejected = F.col("reason").isNotNull()
    R.decode_lines(lines).select(
        *(F.when(rejected, F.col(c)).alias(c) for c in ("object_name", "line_no", "reason", "line")),
        *H.READING, rejected.alias("rejected")).write.partitionBy("rejected").parquet(decoded)
    rows = spark.read.schema(f"{_DECODED}, rejected boolean").parquet(decoded)
    add_version(H.distinct_readings(rows.where("NOT rejected")), table, "day")
    add_version(rows.where("rejected").select("object_name", "line_no", "reason", "line").hint("rebalance", "reason"),
                rejects, "reason")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored history: each reading once, with the number of lines that hold it."""
    return newest_version(spark, table, HISTORY, "day").select(*(c.split()[0] for c in HISTORY.split(", ")))


def readings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after two full runs over all lines; the second leaves the same rows."""
    root = new_run_folder(spark, "readings-history")
    for _ in range(2):
        store_history(tables.reading_lines(spark, data_dir), f"{root}/table", f"{root}/rejects")
    return read_history(spark, f"{root}/table")


def steps_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published 10-minute totals that count readings repeatedly or miss stored ones."""
    return H.reconcile_steps(tables.reading_lines(spark, data_dir), NT.parse_notifications(tables.notices(spark, data_dir)))


def vitals_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans in which an account sent nothing for so long that its vitals stopped."""
    return G.vitals_gaps(valid_readings(spark, data_dir))
