"""Streaming jobs replayed over the tables: ingest, feeds, sinks and the advice store.

Each job streams the announcement table with a declared schema into folders
below the session's work root (``spark.checkpoint.dir``), one fresh folder
per run, and returns what it published, read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import messages as M
from ..operators import enrich as EN
from ..operators import notifications as NT
from ..operators import quality as Q
from ..operators import readings as R
from ..session import new_run_folder
from ..sources import tables
from ..streaming import feeds as FD
from ..streaming import ingest as IG
from ..streaming import sinks as SK
from ..streaming.runner import run_available
from .windowed import account_vitals, steps_10min


def _ingest(spark: SparkSession, data_dir: str, name: str) -> tuple[IG.IngestPaths, FD.FeedPaths]:
    root = new_run_folder(spark, name)
    ingest, feeds = IG.IngestPaths(f"{root}/ingest"), FD.FeedPaths(f"{root}/feeds")
    IG.run_ingest(spark, data_dir, ingest)
    return ingest, feeds


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    ingest, _ = _ingest(spark, data_dir, "ingest")
    return IG.landed_readings(spark, ingest)


def steps_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ingest, feeds = _ingest(spark, data_dir, "steps-feed")
    FD.run_feeds(spark, ingest, feeds, which=("steps",))
    return FD.published(spark, feeds, "steps").select(
        "account", "window_start", "window_end", "total_steps", "payload")


def advice_feed(spark: SparkSession, data_dir: str,
                client_factory: EN.ClientFactory = EN.DigestClient) -> DataFrame:
    ingest, feeds = _ingest(spark, data_dir, "advice-feed")
    FD.run_feeds(spark, ingest, feeds, which=("advice",), client_factory=client_factory)
    return FD.published(spark, feeds, "advice").select(
        "account", "window_start", "window_end", "total_steps", "avg_glucose",
        "recommendation", "payload")


def fan_out_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds from one ingest, tagged by feed."""
    ingest, feeds = _ingest(spark, data_dir, "fan-out")
    FD.run_feeds(spark, ingest, feeds, which=("steps", "advice"))
    steps = FD.published(spark, feeds, "steps").select(
        F.lit("steps").alias("feed"), "account", "window_start", "window_end",
        "total_steps", F.lit(None).cast("double").alias("avg_glucose"))
    advice = FD.published(spark, feeds, "advice").select(
        F.lit("advice").alias("feed"), "account", "window_start", "window_end",
        "total_steps", "avg_glucose")
    return steps.unionByName(advice)


def advice_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advice table after two full runs of the advice job into one store."""
    store = f"{new_run_folder(spark, 'advice-store')}/table"
    for _ in range(2):
        ingest, feeds = _ingest(spark, data_dir, "advice-store-run")
        SK.run_advice_store(spark, ingest, feeds, store)
    return SK.read_store(spark, store)


def _landed_with_time(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Valid delivered readings with the publish time of their message."""
    ingest, _ = _ingest(spark, data_dir, name)
    return IG.landed(spark, ingest).where("stage = 'line' AND reason IS NULL")


def feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published window, how long after its end its last reading's message came."""
    return Q.feed_lag(_landed_with_time(spark, data_dir, "feed-lag"))


def steps_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10-minute total that a 10-minute publication touches again, late readings included."""
    ingest, feeds = _ingest(spark, data_dir, "steps-updates")
    FD.run_feeds(spark, ingest, feeds, which=("updates",))
    return FD.published(spark, feeds, "updates").select(
        "publish_at", "account", "window_start", "window_end", "new_readings", "total_steps", "payload")


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered readings that a publish-time watermark would find too late.

    The delivery is the ingest's own decoding, run as a batch over the tables.
    """
    valid = NT.parse_notifications(tables.notices(spark, data_dir))
    delivered = IG.deliver(valid, tables.reading_lines(spark, data_dir))
    return Q.late_readings(delivered.where(F.col("reason").isNull()))


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream, one row per distinct message."""
    root = new_run_folder(spark, "message-source")
    stream = tables.stream_notices(spark, data_dir)
    rows = IG.distinct_stream(stream).select("msg_id", "publish_time",
                                             F.col("payload").alias("value"))
    run_available(rows.writeStream.format("parquet").option("path", f"{root}/out")
                  .option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.schema("msg_id bigint, publish_time timestamp, value binary").parquet(f"{root}/out")


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute step messages published to a text sink and read back."""
    root = new_run_folder(spark, "message-sink")
    messages = steps_10min(spark, data_dir).select(M.steps_message().alias("value"))
    SK.publish_messages(spark, messages, f"{root}/sink", f"{root}/checkpoint",
                        f"{root}/outbox")
    return SK.read_messages(spark, f"{root}/sink")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals rows appended to a Parquet folder and read back with the declared schema."""
    root = new_run_folder(spark, "parquet-sink")
    advice = account_vitals(spark, data_dir).withColumn("recommendation", F.lit(""))
    SK.append_parquet(advice.select(*schemas.ADVICE.fieldNames()), f"{root}/advice")
    return spark.read.schema(schemas.ADVICE).parquet(f"{root}/advice")


def ingest_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per rule over the whole tables, plus valid notices naming no object."""
    notices = tables.notices(spark, data_dir)
    lines = tables.reading_lines(spark, data_dir)
    decoded = NT.decode_distinct(notices)
    valid = decoded.where(F.col("reason").isNull()).select(*NT.NOTIFICATION_COLUMNS)
    return Q.rejects_report(decoded, NT.missing_objects(valid, lines), R.decode_lines(lines))
