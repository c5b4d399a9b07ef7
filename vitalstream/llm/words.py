"""Hashes of whole words and word shingles over Arrow string columns, with numpy.

A polynomial hash summed once over the bytes gives the hash of every word as
a difference of two running sums, so no Python object is made per word.
Texts are handled a few megabytes at a time; one very long text is a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F,
                    0xEB44ACCAB455D165, 0x9FB21C651E98DF25], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes; a longer text is a range of its own."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi
        lo = hi


class Words:
    """Hashes of the words of texts, A-Z read as a-z with ``any_case``.

    A word is a run of bytes that are not ASCII white space; with
    ``letters_only`` every other ASCII character that is neither letter nor
    digit separates words too.  With ``prefixes`` each word is followed by
    the hashes of its beginnings of so many bytes; a shorter word repeats.
    """

    def __init__(self, letters_only: bool = False, prefixes: tuple[int, ...] = (), any_case: bool = True) -> None:
        self.prefixes = prefixes
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if any_case:
            self.codes[65:91] = self.codes[97:123]
        self.ink = np.ones(256, bool)
        self.ink[list(BLANKS)] = False
        if letters_only:
            self.ink[[c for c in range(128) if not chr(c).isalnum()]] = False
        self._grow(_BLOCK + 4096)

    def _grow(self, size: int) -> None:
        one = np.ones(1, np.uint64)
        inverse = pow(_BASE, -1, 1 << 64)
        self.up, self.down = (np.concatenate([one, np.cumprod(np.full(size, b, np.uint64))])
                              for b in (_BASE, inverse))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in order and, for each text, where its words start."""
        ink = self.ink[data]
        first, last = ink.copy(), ink.copy()
        first[1:] &= ~ink[:-1]
        last[:-1] &= ~ink[1:]
        full = offsets[:-1] < offsets[1:]
        for flags, at in ((first, offsets[:-1][full]), (last, offsets[1:][full] - 1)):
            flags[at] = ink[at]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        out = np.empty((len(starts), 1 + len(self.prefixes)), np.uint64)
        lo = 0
        while lo < len(starts):
            hi = int(np.searchsorted(starts, starts[lo] + _BLOCK))
            a, b = starts[lo], ends[hi - 1]
            if b - a >= len(self.up):
                self._grow(int(b - a) + 1)
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(self.codes[data[a:b]] * self.up[:b - a], out=sums[1:])
            at = starts[lo:hi] - a
            for k, size in enumerate((b - a, *self.prefixes)):
                out[lo:hi, k] = (sums[np.minimum(ends[lo:hi] - a, at + size)] - sums[at]) * self.down[at]
            lo = hi
        return mix(out.ravel()), np.searchsorted(starts, offsets) * out.shape[1]


def shingle_sets(words: np.ndarray, offsets: np.ndarray, width: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes, with offsets.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    n = np.diff(offsets)
    sums = np.zeros(len(words), np.uint64)
    for j in range(min(width, len(words))):
        sums[:len(words) - j] += words[j:] * _PLACES[j]
    for d in np.flatnonzero((n > 0) & (n < width)):
        own = words[offsets[d]:offsets[d + 1]]
        sums[offsets[d]] = (own * _PLACES[:len(own)]).sum() + np.uint64(n[d])
    kept = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    place = np.arange(len(words)) - np.repeat(offsets[:-1], n)
    hashes = mix(sums[place < np.repeat(kept, n)])
    ends = np.concatenate([[0], np.cumsum(kept)])
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[ends[:-1][kept > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[ends]


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values, wrapping at 64 bits."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
