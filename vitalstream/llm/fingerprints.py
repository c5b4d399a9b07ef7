"""Short fingerprints of texts that stay alike when a text is edited.

Context-triggered piecewise hashing: a rolling hash over the last few bytes
decides where a chunk ends, so an edit moves no boundary but those beside it.
Each chunk becomes one character, and the characters form the signature.  A
boundary of one level is one of every finer level, so the signatures of the
level that suits the text's length and of the next one come from one pass.
Two fingerprints are compared by the edit distance of their signatures, at a
level that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import mix

#: Chunks that a text of any length is cut into, about; at least half as many unless it is short.
CHUNKS = 64
#: The finest level; chunks of level k are 2^k bytes long on average.
FINEST = 3
#: Bytes that the rolling hash covers, a power of two; in fewer, long texts of few words have no rare ends.
_WINDOW = 16
#: A chunk is one of 4,096 characters from this one on.
_FIRST_CHARACTER = 0x4E00
_BLOCK = 1 << 20
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _chunk_ends(data: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The rolling hash at each end of a chunk, and the sum of all rolling hashes up to there.

    The last end is that of the text; its hash is 0, which ends a chunk at every level.
    """
    marks, sums, total = [], [], np.uint64(0)
    for lo in range(0, len(data), _BLOCK):
        before = min(lo, _WINDOW - 1)
        rolling, width = _CODES[data[lo - before:lo + _BLOCK]], 1
        while width < _WINDOW:
            earlier, rolling = rolling[:-width], rolling * _FACTOR
            rolling[width:] += earlier
            width *= 2
        rolling = mix(rolling[before:])
        running = np.cumsum(rolling) + total
        at = np.flatnonzero(rolling & np.uint64((1 << level) - 1) == 0)
        at = at[at + lo < len(data) - 1]
        marks.append(rolling[at]), sums.append(running[at])
        total = running[-1]
    return np.append(np.concatenate(marks), np.uint64(0)), np.append(np.concatenate(sums), total)


def _signature(marks: np.ndarray, sums: np.ndarray, level: int) -> str:
    """One character per chunk."""
    chunks = mix(np.diff(sums[marks & np.uint64((1 << level) - 1) == 0], prepend=np.uint64(0))) >> np.uint64(52)
    return "".join(map(chr, (chunks.astype(int) + _FIRST_CHARACTER).tolist()))


def fingerprint_of(text: str | None) -> str:
    """``level:signature:signature of the next level``; a null text has that of an empty one.

    The length sets the level.  Where a text repeats itself so that it has
    more than four times the expected chunks, a coarser level is taken.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return f"{FINEST}::"
    level = max(FINEST, ((len(data) - 1) // CHUNKS).bit_length())
    marks, sums = _chunk_ends(data, level)
    while len(fine := _signature(marks, sums, level)) > 4 * CHUNKS:
        level += 1
    return f"{level}:{fine}:{_signature(marks, sums, level + 1)}"


@F.pandas_udf(T.StringType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for some in texts:
        yield some.map(fingerprint_of)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column; equal texts have equal ones."""
    return _fingerprints(text)


def likeness(one: str | Column, other: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    One less the share of chunks that must be inserted, removed or replaced.
    Fingerprints whose levels lie further than one apart have likeness 0, two
    of empty texts 1; a missing one gives null.
    """
    a, b = (F.split(c, ":") for c in (one, other))
    apart = a[0].cast("int") - b[0].cast("int")
    x = F.when(apart < 0, a[2]).otherwise(a[1])
    y = F.when(apart > 0, b[2]).otherwise(b[1])
    longest = F.greatest(F.length(x), F.length(y))
    alike = F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)
    return F.when(F.abs(apart) <= 1, alike).when(apart.isNotNull(), 0.0)
