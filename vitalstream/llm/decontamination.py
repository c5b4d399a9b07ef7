"""Find test items of a benchmark in documents by BM25 and check what they share.

The test items form the index; every passage of every document is a query.
A term's impact on an item is its BM25 weight divided by the score that the
item's own text reaches, so one threshold serves all items.  As in
block-max WAND, each term has its largest impact per block of items; the
items of a block are scored only for passages whose bounds sum up to the
threshold.  An item retrieved counts as leaked when the passage also holds
most word trigrams of its question and of its answer.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import lean, shipped
from .words import Words, shingle_sets, slices, text_bytes

#: Items of one index; a larger benchmark is searched one index after another.
INDEXED = 1000
#: Items of a block.
BLOCK = 8
K1, B = 1.2, 0.75


class ItemIndex:
    """BM25 impacts of terms on test items, with their maxima per block."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = Words(letters_only=True)
        items = sorted(items, key=lambda i: (len(i[1]), i[0]))
        texts = [text_bytes(pa.array([part for _, text in items for part in split_item(text)]))]
        terms, at = words(*texts[0])
        whole = at[::2]
        lengths = np.diff(whole)
        self.longest = int(lengths.max())
        self.ids = [i for i, _ in items]
        self.parts = []
        for k in range(2 * len(items)):
            own = terms[at[k]:at[k + 1]]
            self.parts.append(shingle_sets(own, np.array([0, len(own)]), 3)[0])
        item = np.repeat(np.arange(len(items)), lengths)
        self.terms, code = np.unique(terms, return_inverse=True)
        counts = np.zeros((len(self.terms), len(items)), np.float32)
        np.add.at(counts, (code, item), 1)
        found = (counts > 0).sum(axis=1)
        rarity = np.log(1 + (len(items) - found + 0.5) / (found + 0.5))
        impact = rarity[:, None] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / lengths.mean()))
        impact /= impact.sum(axis=0)
        blocks = -(-len(items) // BLOCK)
        self.impact = np.zeros((len(self.terms) + 1, blocks * BLOCK), np.float32)
        self.impact[:-1, :len(items)] = impact
        self.bounds = self.impact.reshape(-1, blocks, BLOCK).max(axis=2)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Term numbers; words that no item holds get the last one, without impact."""
        maybe = np.zeros(1 << 20, bool)
        maybe[self.terms >> np.uint64(44)] = True
        out = np.full(len(words), len(self.terms), np.int32)
        look = np.flatnonzero(maybe[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.terms, words[look]), len(self.terms) - 1)
        hit = self.terms[at] == words[look]
        out[look[hit]] = at[hit]
        return out


def split_item(text: str) -> tuple[str, str]:
    """A test item's question and answer: all but the last sentence, and that; of one sentence, its last quarter."""
    body = text.rstrip(" \t\r\n.?!")
    cut = max(body.rfind(mark) for mark in (". ", "? ", "! ", ".\n", "?\n", "!\n", "\n")) + 1
    if len(body[cut:].split()) < 3 or len(body[:cut].split()) < 3:
        words = body.split(" ")
        cut = len(" ".join(words[:len(words) - max(1, len(words) // 4)]))
    return text[:cut] + " ", text[cut:]


def _search(shared, threshold: float, overlap: float):
    def run(batches):
        index, words = pickle.loads(shared.value), Words(letters_only=True)
        step = index.longest
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            rows = []
            for lo, hi in slices(at):
                hashes, ends = words(data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo])
                if not len(hashes):
                    continue
                codes = index.codes(hashes)
                n = np.diff(ends)
                chunks = -(-n // step)
                doc = np.repeat(np.arange(hi - lo), chunks)
                first = np.concatenate([[0], np.cumsum(chunks)])
                starts = ends[doc] + (np.arange(len(doc)) - first[doc]) * step
                bound = np.empty((len(starts), index.bounds.shape[1]), np.float32)
                for a in range(0, len(starts), 2048):
                    b = min(a + 2048, len(starts))
                    end = starts[b] if b < len(starts) else len(codes)
                    np.add.reduceat(index.bounds[codes[starts[a]:end]], starts[a:b] - starts[a], axis=0,
                                    out=bound[a:b])
                follows = np.append(doc[1:] == doc[:-1], False)
                bound[:-1][follows[:-1]] += bound[1:][follows[:-1]]
                best: dict[tuple[int, int], tuple] = {}
                chunk, block = np.nonzero(bound >= threshold)
                edge = np.flatnonzero(np.concatenate([[True], chunk[1:] != chunk[:-1], [True]]))
                for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                    c = chunk[a]
                    end = min(starts[c] + 2 * step, ends[doc[c] + 1])
                    own = np.unique(codes[starts[c]:end])
                    items = (block[a:b, None] * BLOCK + np.arange(BLOCK)).ravel()
                    scores = index.impact[np.ix_(own, items)].sum(axis=0)
                    for i in np.flatnonzero(scores >= threshold).tolist():
                        grams = shingle_sets(hashes[starts[c]:end], np.array([0, end - starts[c]]), 3)[0]
                        question, answer = (
                            float(np.isin(part, grams).mean()) if len(part) else 1.0
                            for part in index.parts[2 * items[i]:2 * items[i] + 2])
                        if min(question, answer) >= overlap:
                            found = (float(scores[i]), question, answer, int(starts[c] - ends[doc[c]]))
                            key = (lo + int(doc[c]), index.ids[items[i]])
                            best[key] = max(best.get(key, found), found)
                rows += [(d, item, *found) for (d, item), found in best.items()]
            if rows:
                d, *rest = zip(*rows)
                yield pa.record_batch([batch.column(0).take(pa.array(d)), *map(pa.array, rest)],
                                      names=["doc_id", "item_id", "score", "question", "answer", "word"])
    return lean(run)


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.6,
                 overlap: float = 0.6) -> DataFrame:
    """Every test item that a document contains: one row per document and item.

    Returns ``doc_id, item_id, score`` (BM25 relative to the item's own
    text), the shares of the question's and the answer's word trigrams that
    the passage holds, and the word at which the passage begins.  Passages
    are twice as long as the longest item and overlap by half, so each item
    lies whole in one.  Punctuation and the case of A-Z are ignored.  Null
    and empty texts and items match nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    items = benchmark.select(F.col(item_col).cast("bigint").alias("i"), F.col(item_text_col).alias("t")).where(
        r"i IS NOT NULL AND t RLIKE '[\\p{L}\\p{N}]'")
    schema = "doc_id bigint, item_id bigint, score double, question double, answer double, word bigint"
    found = spark.createDataFrame([], schema)
    parts = -(-items.count() // INDEXED)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("i"), F.lit(parts)) == part).collect()
        if own:
            index = shipped(spark, ItemIndex([(r.i, r.t) for r in own]))
            found = found.unionAll(texts.mapInArrow(_search(index, threshold, overlap), schema))
    return found
