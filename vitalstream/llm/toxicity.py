"""Grade how toxic documents are by cumulative-link ordinal regression.

The grades are ordered, so one set of word weights serves all of them and
only the thresholds between grades differ: the chance of a grade above k is
logistic in the weighted words less the k-th threshold.  Only words that
toxic and clean documents hold unequally often get a weight.  The result is
the expected grade.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import shipped
from .words import Words, slices, text_bytes


#: Besides whole words, their beginnings of so many bytes are features, so other endings count too.
_STEMS = (4, 5, 6, 7)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Word hashes in order, their weights, and the rising thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, raw: np.ndarray) -> np.ndarray:
        """For each document the chances of a grade above 0, above 1 and so on."""
        return _sigmoid(raw[:, None] - self.thresholds)


def _words_per_text(batches, make):
    hasher = Words(letters_only=True, prefixes=_STEMS)
    for batch in batches:
        data, at = text_bytes(batch.column(1))
        for lo, hi in slices(at):
            yield make(batch.slice(lo, hi - lo), *hasher(data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]))


def _distinct(batches):
    def make(rows, words, ends):
        sets = [np.unique(words[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return pa.record_batch([rows.column(0), pa.array(sets, pa.binary()), rows.column(2)],
                               names=["id", "words", "label"])
    return _words_per_text(batches, make)


def grades(words: list[np.ndarray], toxic: np.ndarray, count: int = 3) -> np.ndarray:
    """Severity grades from a yes-or-no label.

    Clean rows get 0.  Toxic rows get 1 to ``count`` by how many words they
    hold that are far more common in toxic rows than in clean ones.
    """
    vocabulary, code = np.unique(np.concatenate(words), return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    inside = np.bincount(code, weights=toxic[row], minlength=len(vocabulary))
    outside = np.bincount(code, weights=1 - toxic[row], minlength=len(vocabulary))
    marked = (inside >= 5) & ((inside + 0.5) / (toxic.sum() + 1) > 20 * (outside + 0.5) / (len(words) - toxic.sum() + 1))
    hits = np.bincount(row, weights=marked[code], minlength=len(words))
    edges = np.quantile(hits[toxic == 1], np.arange(1, count) / count)
    return np.where(toxic == 1, 1 + (hits[:, None] > edges).sum(axis=1), 0)


def fit(words: list[np.ndarray], grade: np.ndarray, rate: float, l2: float = 1e-3, steps: int = 400
        ) -> SeverityModel:
    """Fit weights and thresholds by accelerated gradient steps.

    Only words whose share differs between clean and toxic rows by over five
    standard errors get weights.  ``rate`` is the share of toxic rows in all
    labelled ones; the thresholds are moved from the sample's share to it.
    """
    vocabulary, code = np.unique(np.concatenate(words), return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    toxic = grade > 0
    inside = np.bincount(code, weights=toxic[row], minlength=len(vocabulary))
    found = np.bincount(code, minlength=len(vocabulary))
    share, expected = found / len(words), found * toxic.mean()
    marked = np.abs(inside - expected) > 5 * np.sqrt(expected * (1 - toxic.mean()) * (1 - share) + 0.2)
    number = np.cumsum(marked) - 1
    matrix = np.zeros((len(words), int(marked.sum())))
    matrix[row[marked[code]], number[code[marked[code]]]] = 1
    levels = np.arange(int(grade.max()))
    higher = (grade[:, None] > levels).astype(float)
    thresholds = before_t = np.log(1 / np.clip(higher.mean(axis=0), 1e-6, 1 - 1e-6) - 1)
    weights = before_w = np.zeros(matrix.shape[1])
    step = 4 / (len(levels) * (1 + (matrix ** 2).sum(axis=1).mean()))
    for k in range(steps):
        pace = k / (k + 3)
        w, t = weights + pace * (weights - before_w), thresholds + pace * (thresholds - before_t)
        error = (_sigmoid((matrix @ w)[:, None] - t) - higher) / len(words)
        before_w, before_t = weights, thresholds
        weights = w - step * (matrix.T @ error.sum(axis=1) + l2 * w)
        thresholds = np.maximum.accumulate(t + step * error.sum(axis=0))
    odds = toxic.mean() / (1 - toxic.mean()) * (1 - rate) / rate
    return SeverityModel(vocabulary[marked], weights, thresholds + np.log(odds))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample: int = 4000) -> SeverityModel:
    """Learn from about ``sample`` labelled documents, half of them toxic if there are enough.

    Rows without a label or text teach nothing.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, sample / 2 / max(1, sizes.get(1, 0))).otherwise(sample / 2 / max(1, sizes.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    rows = (texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
            .mapInArrow(_distinct, "id bigint, words binary, label int").toPandas())
    if rows.label.nunique() < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(3, 40.0))
    words = [np.frombuffer(w, np.uint64) for w in rows.words]
    toxic = rows.label.to_numpy()
    return fit(words, grades(words, toxic), sizes[1] / (sizes[0] + sizes[1]))


def severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's expected grade: ``id_col, severity, p_toxic, toxic``.

    ``p_toxic`` is the chance of any grade above 0 and ``toxic`` whether it
    is at least one half.  Null and empty texts are not toxic.
    """
    shared = shipped(docs.sparkSession, model)

    def run(batches):
        own = pickle.loads(shared.value)
        maybe = np.zeros(1 << 20, bool)
        maybe[own.words >> np.uint64(44)] = True

        def make(rows, words, ends):
            look = np.flatnonzero(maybe[words >> np.uint64(44)])
            row = np.searchsorted(ends, look, "right") - 1
            at = np.searchsorted(own.words, words[look])
            hit = own.words[np.minimum(at, len(own.words) - 1)] == words[look] if len(look) else np.zeros(0, bool)
            pairs = np.unique(np.stack([row[hit], at[hit]], 1), axis=0)
            raw = np.bincount(pairs[:, 0], weights=own.weights[pairs[:, 1]], minlength=rows.num_rows)
            above = own.above(raw)
            above[np.diff(ends) == 0] = 0
            return pa.record_batch([rows.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, 0]),
                                    pa.array(above[:, 0] >= 0.5)], names=[id_col, "severity", "p_toxic", "toxic"])
        return _words_per_text(batches, make)
    return docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` bigint, severity double, p_toxic double, toxic boolean")
