"""Identify the language of texts from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed
character n-grams, trained with follow-the-regularised-leader under L1 and
L2 penalties; a temperature fitted on held-back rows makes its scores
probabilities.  Document frequencies are counted over all labelled rows; the
weights are fitted on a bounded sample of them.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import lean, shipped, written

UNDETERMINED = "und"
#: Hashed n-gram features.
FEATURES = 1 << 15


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three characters, with their counts."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    code = np.zeros(len(chars), np.uint32)
    for n in range(min(3, len(chars))):
        code = code[:len(chars) - n] * np.uint32(0x01000193) + chars[n:] + np.uint32(1)
        mixed = code * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(17), minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at, counts[at]


@dataclass
class LanguageModel:
    """Weights per n-gram and language, and the temperature of the scores."""

    labels: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of unit length."""
        values = np.log1p(counts) * self.rarity[at]
        return values / max(1e-12, float(np.sqrt(values @ values)))

    def scores(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The probability of each language."""
        raw = (values @ self.weights[at]) / self.temperature
        raw = np.exp(raw - raw.max())
        return raw / raw.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        at, counts = ngram_counts(text)
        p = self.scores(at, self.features(at, counts))
        best = int(p.argmax())
        return self.labels[best], float(p[best])


def _gather(batches):
    """Document frequencies of n-grams, and the n-grams of sampled rows."""
    seen = np.zeros(FEATURES, np.int64)
    names = ["label", "at", "counts"]
    for batch in batches:
        for text, label, sampled in zip(*(batch.column(i) for i in range(3))):
            at, counts = ngram_counts(text.as_py())
            seen[at] += 1
            if sampled.as_py():
                yield pa.record_batch([pa.array([label.as_py()]), pa.array([at.astype(np.int32).tolist()], pa.list_(pa.int32())),
                                       pa.array([counts.astype(np.int32).tolist()], pa.list_(pa.int32()))], names=names)
    at = np.flatnonzero(seen)
    yield pa.record_batch([pa.array([None], pa.string()), pa.array([at.astype(np.int32).tolist()], pa.list_(pa.int32())),
                           pa.array([seen[at].astype(np.int32).tolist()], pa.list_(pa.int32()))], names=names)


def _follow_leader(model: LanguageModel, rows: list, l1: float, l2: float, rate: float, passes: int) -> None:
    """Fit the weights row by row; a weight stays zero until its gradients outweigh ``l1``."""
    shape = model.weights.shape
    z, squares = np.zeros(shape), np.zeros(shape)
    for _ in range(passes):
        for label, at, values in rows:
            error = model.scores(at, values)
            error[label] -= 1
            gradient = np.outer(values, error)
            before = squares[at]
            squares[at] = before + gradient ** 2
            root = np.sqrt(squares[at])
            z[at] += gradient - (root - np.sqrt(before)) / rate * model.weights[at]
            model.weights[at] = np.where(np.abs(z[at]) <= l1, 0,
                                         (np.sign(z[at]) * l1 - z[at]) / ((1 + root) / rate + l2))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          sample: int = 3000, l1: float = 0.02, l2: float = 0.1, rate: float = 1.0, passes: int = 3
          ) -> LanguageModel:
    """Learn from rows with a text and a label.

    About ``sample`` rows in all, equally many of each label where there are
    enough, fit the weights; every fifth of them fits the temperature
    instead.  Rows without text or label teach nothing.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r.label: r["count"] for r in rows.groupBy(F.col(label_col).alias("label")).count().collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.ones(FEATURES), np.zeros((FEATURES, 1)))
    shares = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / len(sizes) / n))))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < shares[F.col(label_col)] * (1 << 20)
    found = written(rows.select(text_col, label_col, chosen.alias("sampled")).mapInArrow(
        lean(_gather), "label string, at array<int>, counts array<int>"), "language-counts")
    labels = sorted(sizes)
    seen = np.zeros(FEATURES, np.int64)
    for r in (found.where("label IS NULL").selectExpr("inline(arrays_zip(at, counts))").groupBy("at")
              .agg(F.sum("counts").alias("n")).collect()):
        seen[r["at"]] = r.n
    found = found.where("label IS NOT NULL").toPandas()
    rarity = np.log((1 + sum(sizes.values())) / (1 + seen)) + 1
    model = LanguageModel(labels, rarity, np.zeros((FEATURES, len(labels))))
    examples = [(labels.index(y), np.asarray(at), model.features(np.asarray(at), np.asarray(c)))
                for y, at, c in found.itertuples(index=False) if len(at)]
    np.random.RandomState(1).shuffle(examples)
    held, fitted = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    _follow_leader(model, fitted or held, l1, l2, rate, passes)
    losses = {}
    for t in np.geomspace(0.05, 5, 40):
        model.temperature = float(t)
        losses[float(t)] = -sum(np.log(max(1e-12, model.scores(at, v)[y])) for y, at, v in held)
    model.temperature = min(losses, key=losses.get, default=1.0)
    return model


def language(text: str | Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A column of ``lang_pred`` and ``score`` for a text column.

    A text that is null or has no letter gets ``und`` and the score 0.
    """
    shared = shipped(spark, model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = pickle.loads(shared.value)
        for texts in batches:
            found = [own.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())],
                names=["lang_pred", "score"])
    return predict(text)
