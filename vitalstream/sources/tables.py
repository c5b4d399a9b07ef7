"""Read the raw tables as batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 schema: StructType, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Streaming read of ``<data_dir>/<name>.parquet``, one Parquet file or a folder of them.

    A plain path must be a folder to the file source; one with a pattern may
    be either.  The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notices")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_listing")


def stream_notices(spark: SparkSession, data_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "notices", schemas.NOTICES,
                        max_files_per_trigger)
