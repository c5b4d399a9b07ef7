"""Find stretches of words that repeat with a period, and cut them to one period.

A run is a stretch whose words repeat every ``period`` words and that no
neighbouring word extends.  Runs are maximal pairs: two places from which the
same words follow, while the words before and after differ.  The tree of LCP
intervals over the suffix array holds, for each sequence of words, all places
where it occurs.  Joining the places of a node's children from the leaves up
gives every pair once, with the exact length of what the places share.  Two
places no further apart than half that length lie in a run from the first to
the end of the second, so nothing has to be extended.

Where a sequence overlaps itself that closely, its places follow each other
in steps of one period, and all but the first have the same word before them.
So of the places within reach only the outermost can be of another left-word
class, and each node keeps its classes in one list ordered by place: a join
looks up two places instead of trying all pairs of classes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import lean
from .words import Words, mix, slices, text_bytes

SCHEMA = ("runs array<struct<start: bigint, length: bigint, period: bigint>>, "
          "strongest struct<start: bigint, length: bigint, period: bigint>, collapsed string")
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ordered by the words that follow, and each place's rank; by doubling the words compared."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        key = (rank + 1) * (len(words) + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        width *= 2
        if new[-1] == len(words) - 1 or width >= len(words):
            return order, rank


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in order."""
    shared, n, size = [0] * (len(words) + 1), 0, len(words)
    for i, r in enumerate(rank):
        if not r:
            n = 0
            continue
        j = order[r - 1]
        end = size - max(i, j)
        while n < end and words[i + n] == words[j + n]:
            n += 1
        shared[r] = n
        n = max(n - 1, 0)
    return shared


def maximal_pairs(words: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """``(i, j, n)``: the same n words, at least ``shortest``, start at i and j, and j - i <= n / 2.

    Neither the word before nor the one after them is the same at i and j.
    """
    order, rank = (a.tolist() for a in suffix_array(words))
    before = words.tolist()
    shared = common_prefixes(before, order, rank)
    before.append(None)
    found: list[tuple[int, int, int]] = []

    def joined(a: list[int], b: list[int], n: int) -> list[int]:
        """The places of two children of a node in one list; notes the maximal pairs between them."""
        if len(a) < len(b):
            a, b = b, a
        reach = n // 2
        for x in b:
            at = bisect_left(a, x - reach)
            if at < len(a) and a[at] < x and before[a[at] - 1] != before[x - 1]:
                found.append((a[at], x, n))
            at = bisect_right(a, x + reach) - 1
            if at >= 0 and a[at] > x and before[a[at] - 1] != before[x - 1]:
                found.append((x, a[at], n))
        for x in b:
            insort(a, x)
        return a

    open_nodes: list[list] = []
    for i, place in enumerate(order):
        places, n = [place], shared[i + 1]
        while open_nodes and open_nodes[-1][0] > n:
            depth, others = open_nodes.pop()
            places = joined(others, places, depth)
        if n < shortest:
            yield from found
            found.clear()
        elif open_nodes and open_nodes[-1][0] == n:
            open_nodes[-1][1] = joined(open_nodes[-1][1], places, n)
        else:
            open_nodes.append([n, places])


def runs_of(words: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order; ``words`` holds a number per word."""
    runs: dict[tuple[int, int], int] = {}
    for i, j, n in maximal_pairs(words, shared_words(min_words, min_periods)):
        period, length = j - i, n + j - i
        if length >= min_words and length >= min_periods * period:
            runs[i, length] = min(period, runs.get((i, length), period))
    return sorted((start, length, period) for (start, length), period in runs.items())


def shared_words(min_words: int, min_periods: int) -> int:
    """The fewest words that the two places of a run share: all but one period."""
    return min_words - min_words // min_periods


def _repeats(words: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Which texts hold a sequence of ``width`` words twice."""
    own = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    grams, size = words + mix(own.astype(np.uint64)), 1
    while size < width:
        step = min(size, width - size)
        grams, size = mix(grams[:-step] * np.uint64(3) + grams[step:]), size + step
    order = np.argsort(grams)
    out = np.zeros(len(ends) - 1, bool)
    out[own[order[1:][grams[order[1:]] == grams[order[:-1]]]]] = True
    return out


def _search(min_words: int, min_periods: int):
    def run(batches):
        hashes, width = Words(any_case=False), shared_words(min_words, min_periods)
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            for lo, hi in slices(at):
                words, ends = hashes(data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo])
                repeats = _repeats(words, ends, width)
                runs, strongest, texts = [], [], []
                for d in range(hi - lo):
                    text = data[at[lo + d]:at[lo + d + 1]].tobytes().split()
                    own = runs_of(words[ends[d]:ends[d + 1]], min_words, min_periods) if repeats[d] else []
                    if own:
                        keep = np.ones(len(text), bool)
                        for start, length, period in own:
                            keep[start + period:start + length] = False
                        text = [text[i] for i in np.flatnonzero(keep)]
                    own = [dict(zip(("start", "length", "period"), r)) for r in own]
                    runs.append(own)
                    strongest.append(max(own, key=lambda r: (
                        Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
                    texts.append(b" ".join(text))
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(runs, pa.list_(_RUN)),
                                       pa.array(strongest, _RUN), pa.array(texts, pa.binary()).cast(pa.string())],
                                      names=["id", "runs", "strongest", "collapsed"])
    return lean(run)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """The runs of every text of at least ``min_words`` words and ``min_periods`` (3 or more) periods.

    Returns per input row ``id_col``; ``runs``, ordered by start, then
    length; ``strongest``, the run with the most periods (of equal ones the
    first), or null; and ``collapsed``, the text's words joined by single
    spaces, without those that any run holds after its first period.  Words
    are runs without ASCII white space, their numbers start at 0.  A null or
    empty text has no runs and collapses to an empty one; missing and
    repeated ids are kept as they are.
    """
    if min_periods < 3:
        raise ValueError("a run has at least three periods")
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _search(min_words, min_periods), f"id {id_type}, {SCHEMA}")
    return found.withColumnRenamed("id", id_col)
