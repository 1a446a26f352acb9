"""Token ids of whole texts, with each distinct word encoded once.

The tokenizers handled here never let a token span white space, so the ids of a
text are the ids of its words, one after another.  A worker finds the distinct
words of a batch by hash, encodes those it has not met before, and gathers the
ids of all texts with numpy.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from weft.llm.arrays import hash_spans, utf8, word_spans

#: Distinct words remembered by one worker before it starts afresh (about 60 bytes each).
MEMORY = 2_000_000
#: Words encoded as one text, and such texts at a time.
RUN, RUNS = 1000, 20

_STOP, _LETTER = np.zeros((2, 256), bool)
_STOP[list(b".,;:!?")] = True
_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``; tasks that follow each other in one worker share its words."""
    return WordTokenizer(path)


def _split_stops(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with a stop after an ASCII letter become two, so that the word is met alone more often."""
    at = np.flatnonzero((ends - starts > 1) & _STOP[data[ends - 1]])
    at = at[_LETTER[data[ends[at] - 2]]]
    return np.insert(starts, at + 1, ends[at] - 1), np.insert(ends, at, ends[at] - 1)


class WordTokenizer:
    """Encodes texts with a tokenizer whose tokens never span white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("AZ") == "az"
        self._forget()

    def _forget(self) -> None:
        """Hashes of the words met, ascending, and for each where its ids start and how many there are."""
        self.known = np.zeros(0, np.uint64)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.spans = np.zeros(0, np.uint32), np.zeros((0, 2), np.uint32)

    def _met(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """``hashes``, ascending, are new."""
        runs = [words[k : k + RUN] for k in range(0, len(words), RUN)]
        ids, spans, counts = [self.ids], [self.spans], []
        for k in range(0, len(runs), RUNS):
            some = runs[k : k + RUNS]
            found = self.tokenizer.encode_batch([" ".join(run) for run in some], add_special_tokens=False)
            for run, tokens in zip(some, found, strict=True):
                ends = np.cumsum(np.fromiter(map(len, run), np.int64, len(run)) + 1)
                chars = np.fromiter(chain.from_iterable(tokens.offsets), np.int64).reshape(-1, 2)
                word = np.searchsorted(ends, chars[:, 0], side="right")
                ids.append(np.array(tokens.ids, np.uint32))
                spans.append((chars - np.append(0, ends)[word][:, None]).astype(np.uint32))
                counts.append(np.bincount(word, minlength=len(run)))
        count = np.concatenate(counts)
        place = np.searchsorted(self.known, hashes)
        self.begin = np.insert(self.begin, place, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, place, count)
        self.known = np.insert(self.known, place, hashes)
        self.ids, self.spans = np.concatenate(ids), np.concatenate(spans)

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of all texts in one array; null texts have none."""
        data, offsets = utf8(texts)
        starts, ends = _split_stops(data, *word_spans(data, offsets)[:2])
        first = np.searchsorted(starts, offsets)
        hashes, at, word = np.unique(
            hash_spans(data, starts, ends, lower=self.lowers), return_index=True, return_inverse=True
        )
        if len(self.known) > MEMORY:
            self._forget()
        new = np.flatnonzero(~self._met(hashes))
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
        return Encoded(self, np.searchsorted(self.known, hashes)[word], data, starts, first)


class Encoded:
    """The ids of a batch of texts, and where each text's ids start."""

    def __init__(self, own: WordTokenizer, words: np.ndarray, data: np.ndarray, starts: np.ndarray, first: np.ndarray):
        self._spans, self._data, self._starts = own.spans, data, starts
        self._count = own.count[words]
        ends = np.cumsum(self._count)
        self._pick = np.arange(ends[-1] if len(ends) else 0) + np.repeat(own.begin[words] - ends + self._count, self._count)
        self.ids = own.ids[self._pick]
        self.first = np.concatenate([[0], ends])[first]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one character of each token, counted from the start of the batch's characters."""
        relative = self._spans[self._pick]
        chars = np.cumsum((self._data & 0xC0) != 0x80)
        start = np.repeat(chars[self._starts] - 1, self._count)
        return start + relative[:, 0], start + relative[:, 1]
