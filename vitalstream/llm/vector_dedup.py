"""Link near-identical vectors with an inverted file of product-quantised residuals.

A coarse quantiser assigns each vector to an inverted list; the residual is
stored as one code per subspace.  A query goes to the nearest lists, except
those whose vectors are all too far, as the bisector between two centroids
tells.  There a table of subspace distances bounds the distance to each code
from below; what passes is compared by the exact cosine in double precision.
The number of lists grows with the input, so a query meets about as many
entries at any size.

Lists are cut into blocks of bounded size, and every pair of blocks is a
task of its own, so one crowded list does not end in one task.  Equal
vectors are one entry with a count.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import components, shipped, written

#: Entries of one block, and queries compared with it at once.
BLOCK = 2048


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (centres ** 2).sum(axis=1)
    return np.concatenate([(squares - 2 * points[lo:lo + BLOCK] @ centres.T).argmin(axis=1)
                           for lo in range(0, max(1, len(points)), BLOCK)])


def _k_means(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``count`` clusters; starts from spread-out rows."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        for d in range(points.shape[1]):
            sums = np.bincount(own, weights=points[:, d], minlength=len(centres))
            centres[sizes > 0, d] = sums[sizes > 0] / sizes[sizes > 0]
    return centres


@dataclass
class Quantiser:
    """Coarse centroids, and for each subspace the centres of residuals."""

    centroids: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, lists: int, subspaces: int, codes: int = 256) -> Quantiser:
        centroids = _k_means(vectors, lists)
        residuals = vectors - centroids[_nearest(vectors, centroids)]
        return cls(centroids, [_k_means(part, codes) for part in np.array_split(residuals, subspaces, axis=1)])

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        parts = np.array_split(vectors - self.centroids[lists], len(self.books), axis=1)
        return np.stack([_nearest(part, book) for part, book in zip(parts, self.books)], axis=1).astype(np.uint8)

    def errors(self, vectors: np.ndarray, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """How far each vector lies from what its code stands for."""
        stored = np.concatenate([book[codes[:, m]] for m, book in enumerate(self.books)], axis=1)
        return np.linalg.norm(vectors - self.centroids[lists] - stored, axis=1)

    @cached_property
    def apart(self) -> np.ndarray:
        """The distance between every two centroids."""
        squares = (self.centroids ** 2).sum(axis=1)
        return np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * self.centroids @ self.centroids.T))

    def probes(self, vectors: np.ndarray, reach: float, most: int) -> np.ndarray:
        """The ``most`` nearest lists of each vector, if they can hold one within ``reach``."""
        squares = ((self.centroids ** 2).sum(axis=1) - 2 * vectors @ self.centroids.T
                   + (vectors ** 2).sum(axis=1)[:, None])
        own = squares.argmin(axis=1)
        last = min(most, squares.shape[1]) - 1
        near = squares <= np.partition(squares, last, axis=1)[:, [last]]
        return near & (squares - squares[np.arange(len(own)), own][:, None] <= 2 * (reach + 1e-6) * self.apart[own])

    def distances(self, queries: np.ndarray, centroid: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances from queries to codes, summed from one table per subspace."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for m, (part, book) in enumerate(zip(np.array_split(queries - centroid, len(self.books), axis=1), self.books)):
            table = ((part[:, None] - book[None]) ** 2).sum(axis=2).astype(np.float32)
            total += table[:, codes[:, m]]
        return total


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in column.to_pylist()), np.float64).reshape(-1, width)


def _unit(batches):
    """Unit vectors in double precision; unusable ones are left out."""
    for batch in batches:
        ids, rows, labels = [], [], []
        for i, v, label in zip(*(c.to_pylist() for c in batch.columns)):
            if v and label is not None and None not in v:
                v = np.array(v, np.float64)
                with np.errstate(all="ignore"):
                    top = np.abs(v).max()
                    v = v / top
                    v = v / np.sqrt(v @ v)
                if np.isfinite(v).all() and np.isfinite(top) and top > 0:
                    ids.append(i), rows.append(v.tobytes()), labels.append(label)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(rows, pa.binary())],
                              names=["id", "label", "unit"])


def _assign(model, reach: float, probes: int):
    """Add the list that stores each vector, and the lists in which its partners are looked up."""
    def run(batches):
        own = pickle.loads(model.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                vectors = _matrix(part.column("unit"), own.centroids.shape[1])
                stored = _nearest(vectors, own.centroids).astype(np.int32)
                asked = own.probes(vectors, reach, probes)
                asked[np.arange(len(vectors)), stored] = True
                ends = np.concatenate([[0], np.cumsum(asked.sum(axis=1))]).astype(np.int32)
                asked = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(asked)[1].astype(np.int32)))
                yield pa.record_batch([*part.columns, pa.array(stored), asked],
                                      names=[*part.schema.names, "list", "asks"])
    return run


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of the links ``a, b``, and the smallest id that each reaches through them."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(at, 2)
    top = np.arange(len(ids))
    while (top[a] != top[b]).any():
        least = np.minimum(top[a], top[b])
        np.minimum.at(top, top[a], least)
        np.minimum.at(top, top[b], least)
        while (top[top] != top).any():
            top = top[top]
    return ids, ids[top]


def _compare(model, cosine: float, reach: float):
    """Link the queries of one block with the entries of another.

    A link counts for the query.  It counts for the entry too where the entry
    never asks in the query's list, so that both ends count it once.
    """
    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        own = pickle.loads(model.value)
        out = []
        if entries.num_rows and queries.num_rows:
            width, lists = own.centroids.shape[1], entries["list"].to_numpy()
            stored, ids, counts = _matrix(entries["unit"], width), entries["id"].to_numpy(), entries["n"].to_numpy()
            codes = own.encode(stored, lists)
            limits = reach + own.errors(stored, lists, codes) + 1e-4
            asks = entries["asks"].combine_chunks()
            pairs = np.repeat(np.arange(len(ids)), pc.list_value_length(asks).to_numpy(zero_copy_only=False))
            asks = pairs * len(own.centroids) + pc.list_flatten(asks).to_numpy(zero_copy_only=False)
            asked, asking, asked_counts = _matrix(queries["unit"], width), queries["id"].to_numpy(), queries["n"].to_numpy()
            home = queries["home"].to_numpy()
            kind, asked_kind = (np.stack([t["label"].to_numpy(), pc.binary_length(t["unit"]).to_numpy()], axis=1)
                                for t in (entries, queries))
            for lo in range(0, len(asked), 256):
                some = asked[lo:lo + 256]
                q, e = np.nonzero(own.distances(some, own.centroids[lists[0]], codes) <= (limits ** 2).astype(np.float32))
                same = (asked_kind[lo + q] == kind[e]).all(axis=1)
                q, e = q[same], e[same]
                close = (np.einsum("ij,ij->i", some[q], stored[e]) >= cosine) & (asking[lo + q] != ids[e])
                q, e = q[close], e[close]
                if len(q):
                    near, least = _joined(asking[lo + q], ids[e])
                    n = np.zeros(len(near), np.int64)
                    np.add.at(n, np.searchsorted(near, asking[lo + q]), counts[e])
                    alone = ~np.isin(e * len(own.centroids) + home[lo + q], asks)
                    np.add.at(n, np.searchsorted(near, ids[e[alone]]), asked_counts[lo + q[alone]])
                    out.append((near, least, n))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip("abn", columns)))
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = 0.93, probes: int = 12, subspaces: int = 16,
                    sample: int = 40_000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns ``id_col, n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether the
    row is its component's first), one row per input row.  The quantiser is
    fitted on about ``sample`` vectors; all are indexed, in a list for each
    hundred vectors, up to one for each 20 of the sample.  Vectors that are
    null, empty, zero or hold null or non-finite numbers, and rows without
    label, link with nothing; vectors of different lengths never link.

    Each vector looks for partners in the ``probes`` lists nearest to it, and
    a link is found if either end finds the other.  With as many probes as
    lists the search is exact.  ``subspaces`` is the number of codes that
    stand for a vector.
    """
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("v"),
                          F.col(label_col).cast("bigint").alias("label"))
    usable = written(rows.where("id IS NOT NULL").mapInArrow(_unit, "id bigint, label bigint, unit binary"), "vectors")
    same = written(usable.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("n"))
                   .select("id", "label", "unit", "n"), "vectors")
    total, width = same.agg(F.count("*"), F.max(F.octet_length("unit")) / 8).first()
    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    chosen = same.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / total)).select("unit")
    points = _matrix(pa.array([r.unit for r in chosen.collect()] or [same.first().unit]), int(width))
    model = shipped(spark, Quantiser.fit(points, 1 + min(total // 100, len(points) // 20), subspaces))

    entries = written(same.mapInArrow(_assign(model, reach, probes), "id bigint, label bigint, unit binary, n bigint, "
                                      "list int, asks array<int>"), "vector-places")
    # aliased, for both frames stem from one table and are cogrouped below
    queries = entries.select(*(F.col(c).alias(c) for c in ("id", "label", "unit", "n")), F.col("list").alias("home"),
                             F.explode("asks").alias("list"))
    sizes = (entries.groupBy("list").count().withColumnRenamed("count", "entries")
             .join(queries.groupBy("list").count().withColumnRenamed("count", "queries"), "list")
             .select("list", F.ceil(F.col("entries") / BLOCK).alias("e"), F.ceil(F.col("queries") / (4 * BLOCK)).alias("q")))
    sizes = written(sizes, "vector-lists")
    block = F.pmod(F.xxhash64("id"), F.col("e")).alias("eb"), F.pmod(F.xxhash64("id"), F.col("q")).alias("qb")
    entries = entries.join(sizes, "list").select("id", "label", "unit", "n", "list", "asks", block[0],
                                              F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("qb"))
    queries = queries.join(sizes, "list").select("id", "label", "unit", "n", "home", "list", block[1],
                                              F.explode(F.sequence(F.lit(0), F.col("e") - 1)).alias("eb"))
    by = ["list", "eb", "qb"]
    found = written(entries.groupBy(*by).cogroup(queries.groupBy(*by)).applyInArrow(
        _compare(model, cosine, reach), "a bigint, b bigint, n bigint"), "vector-links")
    groups = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("n").alias("links"))
    classes = (same.join(links, same.id == links.a, "left").join(groups.withColumnRenamed("id", "g"), F.col("g") == same.id, "left")
               .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                       F.coalesce("component", same.id).alias("component")))
    placed = usable.join(classes, ["label", "unit"]).select(F.col("id").alias("i"), "links", "component")
    component = F.coalesce("component", "id")
    return rows.join(placed, F.col("id") == F.col("i"), "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
