"""Intermediate tables in the shared folder, broadcasts, and connected components over links."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a fresh shared folder and read them back.

    This cuts the lineage: a lost executor costs a reread, not a rerun.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lean(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same Arrow function, which gives freed memory back to the system when its task ends.

    Python workers live on for later stages and would keep it.
    """
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return task


def shipped(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of this library, pickled by value; tasks ``pickle.loads`` it."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``id, component``.

    ``links`` has two bigint columns ``a, b``.  Alternates two steps until
    every component is a star around its smallest id: each id hands its
    larger neighbours, then its smaller ones, to the smallest id it knows.
    The number of steps grows with the logarithm of the longest chain, and
    each step only groups and joins by id, so no component is ever gathered
    in one place.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array("a", "b")).alias("a")
        edges = written(larger.join(least, "a").select(ends, F.col("m").alias("b"))
                        .where("a <> b").distinct(), "links")
        roles = edges.selectExpr("stack(2, a, 1, b, 0) AS (id, leaf)").groupBy("id").agg(
            F.sum("leaf").alias("links"), F.min("leaf").alias("leaf"))
        if roles.where("links > 1 OR links = 1 AND leaf = 0").isEmpty():
            break
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("id"), "component").distinct())
