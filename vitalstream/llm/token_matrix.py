"""Pack documents best-fit decreasing and write token-id matrices.

A task cuts its input into chunks of a few million tokens.  Within a chunk
the pieces, longest first, go into the window whose free space fits them
most tightly; a segment tree over the free space finds it in a dozen steps.
A document longer than a window fills whole windows, and its rest is packed
like any other piece, so nothing is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import lean
from .tokens import encoded, tokenizer_text

SCHEMA = ("window_id bigint, ids binary, segment_ends array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, doc_starts array<bigint>")


class FreeSpace:
    """A segment tree over free space: how many open windows have so much left."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The smallest free space of at least ``size`` that some window has."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1 and (node & 1 or not self.count[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of item numbers; the sizes lie between 1 and ``capacity``."""
    tree, by_free, windows = FreeSpace(capacity), {}, []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free = tree.tightest(sizes[item])
        if free is None:
            free, window = capacity, len(windows)
            windows.append([])
        else:
            tree.add(free, -1)
            window = by_free[free].pop()
        windows[window].append(item)
        if free > sizes[item]:
            tree.add(free - sizes[item], 1)
            by_free.setdefault(free - sizes[item], []).append(window)
    return windows


def _matrices(definition: str, end_id: int, capacity: int, chunk_tokens: int, width: str, pad_id: int):
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def run(batches):
        window_id = TaskContext.get().partitionId() << 32
        pieces, held = [], 0

        def packed():
            nonlocal window_id
            windows = best_fit_decreasing([len(p[2]) for p in pieces], capacity)
            for lo in range(0, len(windows), 256):
                some = windows[lo:lo + 256]
                matrix = np.full((len(some), capacity), pad_id, width)
                ends = []
                for row, window in zip(matrix, some):
                    ends.append(np.cumsum([0] + [len(pieces[i][2]) for i in window]).tolist())
                    row[:ends[-1][-1]] = np.concatenate([pieces[i][2] for i in window])
                yield pa.record_batch([
                    pa.array(range(window_id, window_id + len(some)), pa.int64()),
                    pa.array([row.tobytes() for row in matrix], pa.binary()),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
                    pa.array([[pieces[i][0] for i in w] for w in some], pa.list_(pa.int64())),
                    pa.array([[pieces[i][1] for i in w] for w in some], pa.list_(pa.int64()))],
                    names=names)
                window_id += len(some)

        for doc, ids in encoded(batches, definition, end_id):
            ids = ids.astype(width)
            pieces += [(doc, at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
            held += len(ids)
            if held >= chunk_tokens:
                yield from packed()
                pieces, held = [], 0
        yield from packed()
    return lean(run)


def token_matrix(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, end_id: int = 2, pad_id: int = 0, bytes_per_id: int = 2,
                 chunk_tokens: int = 4_000_000) -> DataFrame:
    """One row per window of ``capacity`` token ids, padded with ``pad_id``.

    ``ids`` holds the window as little-endian unsigned integers of
    ``bytes_per_id`` bytes; the rows of a file stacked are its id matrix.
    ``segment_ends`` are the cumulative segment lengths, from 0 to the last
    token before the padding; ``position_resets`` the places where position
    ids start again from 0.  ``doc_ids`` and ``doc_starts`` name, for each
    segment, its document and the tokens of that document before it.  A null
    or empty text is a document of the closing token alone.
    """
    definition = tokenizer_text(tokenizer_path)
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        _matrices(definition, end_id, capacity, chunk_tokens, f"<u{bytes_per_id}", pad_id), SCHEMA)


def write_token_matrix(matrix: DataFrame, path: str) -> None:
    """Write the windows as Parquet files below ``path``, which must not exist yet."""
    matrix.write.parquet(path)
