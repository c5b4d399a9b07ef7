"""Prompts, model enrichment and message encoding over the vitals rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import messages as M
from ..operators import enrich as EN
from .windowed import account_vitals, steps_10min


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    v = account_vitals(spark, data_dir)
    return v.select("account", "window_end", "avg_glucose", "total_steps",
                    EN.render_prompt(F.col("avg_glucose"), F.col("total_steps")).alias("prompt"))


def model_enrich(spark: SparkSession, data_dir: str,
                 client_factory: EN.ClientFactory = EN.DigestClient) -> DataFrame:
    """Vitals with the answer of ``client_factory``'s client (a digest stand-in by default)."""
    return EN.model_enrich(account_vitals(spark, data_dir), client_factory)


def unenriched_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals rows as advice rows with an empty recommendation (no client)."""
    return account_vitals(spark, data_dir).withColumn("recommendation", F.lit(""))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    advice = unenriched_advice(spark, data_dir)
    return advice.select("account", "window_end",
                         M.utf8(M.advice_message()).alias("payload"))


def encode_steps_message(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = steps_10min(spark, data_dir).withColumn("payload", M.steps_message())
    return steps.select("account", "window_start", "payload",
                        M.as_json_string(F.col("payload")).alias("payload_double"))
