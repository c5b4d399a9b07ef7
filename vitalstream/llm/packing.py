"""Pack documents into token windows online, by the sum-of-squares rule.

Each document goes, as it is read, into the fill level that leaves the sum
of the squared numbers of partially filled windows smallest.  This keeps
windows of every level rare, so that full ones keep forming.  A level array
holds the counts.  A document longer than a window fills whole windows and
only its rest is placed.  When a task's input ends, what its last open
windows hold is cut anew into full windows, so each task pads at most one.

The rule needs no look ahead, so packing is one pass over the input without
a shuffle: a task holds only its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import lean
from .tokens import encoded, tokenizer_text

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class LevelArray:
    """Open windows by fill level; chooses the level for each new piece."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list]] = {}

    def level_for(self, size: int) -> int:
        """The fill level whose use leaves the smallest sum of squares; 0 opens a window."""
        count = self.count[:self.capacity - size + 1]
        after = 2 * (self.count[size:] - count) + 2
        after[-1] = 1 - 2 * count[-1]
        after[count == 0] = np.iinfo(np.int64).max
        after[0] = 2 * self.count[size] + 1 if size < self.capacity else 0
        return len(after) - 1 - int(np.argmin(after[::-1]))

    def place(self, piece: tuple, size: int) -> list | None:
        """Put the piece into a window; returns the window once it is full."""
        level = self.level_for(size)
        window = []
        if level:
            self.count[level] -= 1
            window = self.windows[level].pop()
        window.append(piece)
        level += size
        if level == self.capacity:
            return window
        self.count[level] += 1
        self.windows.setdefault(level, []).append(window)
        return None

    def rest(self) -> Iterator[list]:
        """The pieces of the windows still open, fullest first."""
        for level in sorted(self.windows, reverse=True):
            yield from self.windows[level]


def _pack(definition: str, end_id: int, capacity: int):
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def run(batches):
        levels, rows = LevelArray(capacity), []
        sequence = TaskContext.get().partitionId() << 32

        def close(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def batch():
            out = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                names=names)
            rows.clear()
            return out

        for doc, ids in encoded(batches, definition, end_id):
            whole = len(ids) - len(ids) % capacity
            for at in range(0, whole, capacity):
                close([(doc, at, ids[at:at + capacity], len(ids))])
            if whole < len(ids):
                window = levels.place((doc, whole, ids[whole:], len(ids)), len(ids) - whole)
                if window:
                    close(window)
            if len(rows) > 2000:
                yield batch()
        window, room = [], capacity
        for doc, start, ids, total in (piece for w in levels.rest() for piece in w):
            while len(ids):
                part, ids = ids[:room], ids[room:]
                window.append((doc, start, part, total))
                start, room = start + len(part), room - len(part)
                if not room:
                    close(window)
                    window, room = [], capacity
        if window:
            close(window)
        if rows:
            yield batch()
    return lean(run)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document into windows of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, the ids before the piece
    (``start``), its ``length`` and ``ids`` (little-endian unsigned 32-bit),
    the document's number of tokens, and the window with the piece's offset
    in it.  Every token lies in exactly one piece.  A null or empty text is
    a document of the closing token alone; repeated ids are packed as
    separate documents; an empty table gives no rows.
    """
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        _pack(tokenizer_text(tokenizer_path), end_id, capacity), SCHEMA)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
