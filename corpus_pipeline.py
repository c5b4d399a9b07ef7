"""Prepare a corpus for training: from raw documents to packed token windows.

Each stage takes the documents that the one before it kept; its output is
written as Parquet and read again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm import decontamination, language, ngram_join, packing, secret_scan
from vitalstream.llm.queries import word_tokenizer
from vitalstream.llm.tables import written
from vitalstream.sources.tables import read_table


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a hash of id and text, and that column's name; ids may be missing or repeated."""
    name = "key".rjust(1 + max(map(len, docs.columns)), "_")
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told: those with a text that has letters."""
    found = language.language("text", language.train(docs), spark)
    return docs.where(found["lang_pred"] != language.UNDETERMINED)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that repeat id and text."""
    docs, key = keyed(docs)
    kept = ngram_join.similar_documents(docs, id_col=key).where(f"{key} = component_id").select(key)
    return docs.dropDuplicates([key]).join(kept, key, "left_semi").drop(key)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    docs, key = keyed(docs)
    leaked = decontamination.leaked_items(docs, read_table(spark, sf_dir, "benchmark"), id_col=key)
    leaked = written(leaked.select(F.col("doc_id").alias(key)).distinct(), "leaked")
    return docs.join(leaked, key, "left_anti").drop(key)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the credentials in the texts by a placeholder; every document stays."""
    docs, key = keyed(docs)
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = written(secret_scan.find_secrets(docs, model, id_col=key), "secrets")
    return secret_scan.redact(docs, found, id_col=key).drop(key)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into windows of 4,096 tokens."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_test_items),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table of documents to packed windows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
