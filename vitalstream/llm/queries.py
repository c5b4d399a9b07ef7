"""Each operator applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontamination, language, licenses, ngram_join, packing, ranked_search, secret_scan, sharding,
               token_matrix, toxicity, vector_dedup)


def word_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles reach a Jaccard similarity of 0.75."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def license_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in the documents."""
    return licenses.license_passages(read_table(spark, data_dir, "documents"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity grade of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.severity(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of at least 0.93."""
    return vector_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 4,096 tokens, with its ids' checksum."""
    return packing.piece_checksums(packing.pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer()))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials found in the documents."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"), model)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in 40 shards of near-equal bytes."""
    return sharding.kd_shards(read_table(spark, data_dir, "documents"), 40).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as a matrix of token ids, with segment ends and position resets."""
    return token_matrix.token_matrix(read_table(spark, data_dir, "documents"), word_tokenizer())


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; each fifth is held out from learning, by its id's CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    found = language.language("text", language.train(docs.where(~held_out)), spark)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
