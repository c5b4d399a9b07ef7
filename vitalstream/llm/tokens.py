"""Token ids of documents from a tokenizer file, one Arrow batch at a time."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa

#: Words whose ids a task remembers at most before it starts anew.
REMEMBERED = 1_000_000
#: ASCII punctuation that tokenizers part from the word before it; the apostrophe may belong to it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_text(path: str) -> str:
    """The tokenizer's definition, to be sent to the tasks; executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts; where the tokenizer treats words on their own, each word only once.

    What the tokenizer does is tried on samples: whether it drops white
    space, parts closing punctuation from words, and ignores case.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        one, two, mark, dots = self._ids(["one", "Two", ",", "..."])
        joined, marked, lower = self._ids(["one Two\none", "one,Two...", "two"])
        self.by_word = joined == one + two + one
        self.parts_marks = marked == one + mark + two + dots
        self.any_case = lower == two
        self.known: dict[str, bytes] = {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        if suffix:
            self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters alone, encoded as one text and cut at the tokens that end a word."""
        ids = self._ids([" ".join(words)])[0]
        ends = (np.flatnonzero(self.closes[np.frombuffer(ids, "<u4")]) + 1) * 4
        if len(ends) != len(words):
            return self._ids(words)
        ends = ends.tolist()
        return [ids[a:b] for a, b in zip([0] + ends, ends)]

    def _ends_in_letter(self, core: str) -> bool:
        """Whether a letter or digit stands last once the tokenizer has normalised the word.

        The lower case of a Turkish capital I with a dot ends in a combining dot, which joins what follows.
        """
        last = core[-1]
        if last.isalnum() and not last.isascii() and self.tokenizer.normalizer:
            last = self.tokenizer.normalizer.normalize_str(last)[-1:]
        return last.isalnum()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, each as its core and its closing punctuation."""
        known, parts, new = self.known, [], set()
        for word in words:
            core = word.rstrip(_MARKS) if self.parts_marks else word
            if not core or not self._ends_in_letter(core):
                core = word
            tail = word[len(core):]
            if self.any_case and core.isascii() and core.isalpha():
                core = core.lower()
            new.add(core)
            new.add(tail)
            parts.append((word, core, tail))
        new = new.difference(known)
        plain = [p for p in new if p.isalpha()]
        known.update(zip(plain, self._word_ids(plain)))
        other = [p for p in new if not p.isalpha()]
        known.update(zip(other, self._ids(other)))
        for word, core, tail in parts:
            known[word] = known[core] + known[tail]

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_word or any(s in text for s in self.special):
            return self._ids([text])[0]
        words = text.replace("\n", " ").split(" ")
        new = set(filterfalse(self.known.__contains__, words))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {"": b""}
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def encoded(batches: Iterator[pa.RecordBatch], definition: str, end_id: int
            ) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, closed by ``end_id``; a null text has only that one."""
    encode, end = Encoder(definition), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield doc, np.frombuffer(encode(text.as_py() or "") + end, "<u4")
