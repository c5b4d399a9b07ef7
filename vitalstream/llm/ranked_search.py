"""Rank all documents for each of a set of queries, by the best position algorithm.

A block of documents has an impact list for each query term: its documents,
greatest impact first.  A search reads the lists of its terms side by side
and works out the full score of each document that it meets, by direct access
to the other lists.  That also marks the document's place in every list.  The
best position of a list is the end of the marked places without a gap; no
document still unseen lies before it.  So the impacts at the best positions
bound all unseen scores, and more tightly than those at the last places read.
The search stops once that bound is strictly below the k-th score found, so
documents of equal score are all seen and the lower id goes first.

The k-th score of earlier blocks carries over, and where the first impacts
already add up to less, a block isn't searched at all.  Each task hands on its
k best documents per query; the best of those are the result.  The counts that
term weights need are added up over all documents beforehand, so results do
not depend on how documents are dealt over blocks and tasks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import lean, shipped, written
from .words import Words, slices, text_bytes

#: Queries searched in one pass over the documents; more take further passes with the same results.
QUERIES = 20_000
#: Cells of a block's table of impacts, terms by documents.
_CELLS = 1 << 23
_FIRST_READ = 16


class Queries:
    """The terms of the queries, numbered, with how often each query holds them."""

    def __init__(self, texts: list[str]) -> None:
        terms, ends = Words(letters_only=True)(*text_bytes(pa.array(texts, pa.string())))
        self.terms, code = np.unique(terms, return_inverse=True)
        own = np.repeat(np.arange(len(texts)), np.diff(ends))
        pair, self.times = np.unique(own * len(self.terms) + code, return_counts=True)
        self.term = pair % max(len(self.terms), 1)
        self.ends = np.searchsorted(pair, np.arange(len(texts) + 1) * len(self.terms))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms >> np.uint64(44)] = True

    def counts(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences, for each query term that a text holds."""
        look = np.flatnonzero(self.maybe[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.terms, words[look]), len(self.terms) - 1)
        hit = self.terms[at] == words[look]
        text = np.searchsorted(ends, look[hit], "right") - 1
        pair, times = np.unique(text * len(self.terms) + at[hit], return_counts=True)
        return pair // len(self.terms), pair % len(self.terms), times


class Best:
    """The k best documents so far of each query."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = np.zeros((queries, k), np.int64)
        self.docs = np.zeros((queries, k), np.int64)

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        better = scores >= max(self.scores[query, -1], 1)
        scores = np.concatenate([self.scores[query], scores[better]])
        docs = np.concatenate([self.docs[query], docs[better]])
        first = np.lexsort((docs, -scores))[:self.k]
        self.scores[query], self.docs[query] = scores[first], docs[first]


def search_block(impact: np.ndarray, ids: np.ndarray, queries: Queries, weights: np.ndarray, best: Best) -> None:
    """Search the documents ``ids`` for every query; ``impact`` has a row per term and a column per document."""
    term, doc = np.nonzero(impact)
    order = np.lexsort((-impact[term, doc], term))
    listed = doc[order]
    ends = np.searchsorted(term, np.arange(len(impact) + 1))
    greatest = impact.max(axis=1, initial=0)
    factor = weights[queries.term] * queries.times
    bounds = np.concatenate([[0], np.cumsum(factor * greatest[queries.term])])
    bounds = bounds[queries.ends[1:]] - bounds[queries.ends[:-1]]
    for q in np.flatnonzero((bounds > 0) & (bounds >= best.scores[:, -1])).tolist():
        own = slice(queries.ends[q], queries.ends[q + 1])
        used = (factor[own] > 0) & (greatest[queries.term[own]] > 0)
        terms, factors = queries.term[own][used], factor[own][used]
        place, end = ends[terms], ends[terms + 1]
        seen, read = np.zeros(len(ids), bool), _FIRST_READ
        while True:
            # Read on from the best positions, and score what is new in all lists at once.
            at = place[:, None] + np.arange(read)
            new = np.unique(listed[at[at < end[:, None]]])
            new = new[~seen[new]]
            seen[new] = True
            best.add(q, factors @ impact[np.ix_(terms, new)], ids[new])
            # Each best position moves to the first place whose document is unseen.
            moving = np.arange(len(terms))
            while len(moving):
                at = place[moving, None] + np.arange(read + 1)
                gap = (at >= end[moving, None]) | ~seen[listed[np.minimum(at, len(listed) - 1)]]
                place[moving] += np.where(gap.any(axis=1), gap.argmax(axis=1), read + 1)
                moving = moving[~gap.any(axis=1)]
            left = place < end
            bound = factors[left] @ impact[terms[left], listed[place[left]]]
            if not left.any() or bound < best.scores[q, -1]:
                break
            read *= 2


def _texts(batches, queries: Queries) -> Iterator[tuple]:
    """Ids, lengths in words and counts of query terms, a few megabytes of text at a time."""
    words = Words(letters_only=True)
    for batch in batches:
        data, at = text_bytes(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, hi in slices(at):
            hashes, ends = words(data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo])
            yield ids[lo:hi], np.diff(ends), queries.counts(hashes, ends)


def _count(shared):
    def run(batches):
        queries = pickle.loads(shared.value)
        found = np.zeros(len(queries.terms), np.int64)
        texts = words = 0
        for _, lengths, (_, term, _) in _texts(batches, queries):
            found += np.bincount(term, minlength=len(found))
            texts, words = texts + int((lengths > 0).sum()), words + int(lengths.sum())
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(held, [-1, -2])), pa.array(np.append(found[held], [texts, words]))],
                              names=["term", "n"])
    return lean(run)


def _search(shared, weights: np.ndarray, texts: int, words: int, k: int):
    def run(batches):
        queries = pickle.loads(shared.value)
        best, size = Best(len(queries.ends) - 1, k), max(64, _CELLS // max(len(queries.terms), 1))
        for ids, lengths, (text, term, times) in _texts(batches, queries):
            longer = 75 + 25 * lengths * texts // words
            impacts = 1_000_000_000 * times // (1000 * times + 12 * longer[text])
            for lo in range(0, len(ids), size):
                own = slice(*np.searchsorted(text, [lo, lo + size]))
                impact = np.zeros((len(queries.terms), min(size, len(ids) - lo)), np.int64)
                impact[term[own], text[own] - lo] = impacts[own]
                search_block(impact, ids[lo:lo + size], queries, weights, best)
        query, place = np.nonzero(best.scores)
        yield pa.record_batch([pa.array(query), pa.array(best.docs[query, place]), pa.array(best.scores[query, place])],
                              names=["query", "doc_id", "score"])
    return lean(run)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``query_col, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of all other non-ASCII
    characters, A-Z read as a-z.  With N documents that have terms, a term in
    df of them weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``.  A
    document of n terms, a of them on average, has ``m = 75 + 25 n / a``, and
    scores ``w * 10^9 tf / (1000 tf + 12 m)`` for each term of the query, in
    whole numbers.  Only scores above 0 count; of equal ones the lower id
    comes first.  Null and empty texts match nothing.  A document without an
    id is counted but never returned, repeated ids are ranked each for itself.
    Repeated rows of ``queries`` count once; of several texts under one id the
    least in order is searched.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id IS NOT NULL")
    wanted = written(queries.groupBy(F.col(query_col).alias("item")).agg(F.min(query_text_col).alias("text"))
                     .where("text IS NOT NULL"), "queries")
    parts, found = -(-wanted.count() // QUERIES), []
    for part in range(parts):
        items = wanted.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toPandas()
        asked = Queries(items["text"].tolist())
        if not len(asked.terms):
            continue
        shared = shipped(spark, asked)
        counts = {r.term: r.n for r in texts.mapInArrow(_count(shared), "term bigint, n bigint")
                  .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n, words = counts.get(-1, 0), counts.get(-2, 0)
        if not n:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1)))
                            for t in range(len(asked.terms))], np.int64)
        best = known.mapInArrow(_search(shared, weights, n, words, k), "query bigint, doc_id bigint, score bigint")
        names = spark.createDataFrame(list(enumerate(items["item"].tolist())),
                                      f"query bigint, item {wanted.schema['item'].dataType.simpleString()}")
        found.append(best.join(F.broadcast(names), "query").select("item", "doc_id", "score"))
    rows = found[0] if found else wanted.limit(0).selectExpr("item", "0L AS doc_id", "0L AS score")
    for more in found[1:]:
        rows = rows.unionAll(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(query_col), "rank", "doc_id", "score"))


#: DuckDB statement of ``ranked_documents`` over views named ``documents`` and ``benchmark``.
RANKED_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+')) AS term
  FROM documents
), item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+')) AS term
  FROM benchmark
), lengths AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
times AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM times, totals GROUP BY term, docs
), scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))))::BIGINT AS score
  FROM item_terms JOIN weights USING (term) JOIN times USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id
), ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
  FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 20
"""
