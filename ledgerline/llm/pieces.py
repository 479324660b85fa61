"""Encoding texts word by word: each distinct word goes to the tokenizer once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts

ship_by_value(__name__)

# Words and ids a worker process remembers before it starts afresh: at most about 50 MB.
REMEMBERED = 1_500_000
REMEMBERED_IDS = 5_000_000


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut for encoding: at their start, and before a space after non-white-space.

    Tokenizers that attach spaces to the following word never join such a space to what
    precedes it.
    """
    space = np.nonzero(data == 0x20)[0]
    one, two, three = (data[np.maximum(space - k, 0)] for k in (1, 2, 3))
    # White space of one byte, then that of two and three bytes in UTF-8.
    white = (one == 0x20) | ((one >= 0x09) & (one <= 0x0D)) | ((one >= 0x1C) & (one <= 0x1F))
    white |= (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    white |= (three == 0xE1) & (two == 0x9A) & (one == 0x80)
    white |= (three == 0xE2) & (two == 0x80) & ((one <= 0x8A) | (one == 0xA8) | (one == 0xA9) | (one == 0xAF))
    white |= (three == 0xE2) & (two == 0x81) & (one == 0x9F)
    white |= (three == 0xE3) & (two == 0x80) & (one == 0x80)
    start = np.zeros(data.size, bool)
    start[space[~white]] = True
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.nonzero(start)[0]


def letter_run_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``word_starts`` and the ends of runs of ASCII letters.

    For tokenizers whose split pattern ends a word at the first character that is not a
    letter, so ``word`` is one piece whatever mark follows it. No cut is made before ``|``,
    which may end the name of a special token such as ``<|endoftext|>``.
    """
    letter = np.zeros(256, bool)
    letter[0x41:0x5B] = letter[0x61:0x7B] = True
    start = np.zeros(data.size, bool)
    start[1:] = letter[data[:-1]] & ~letter[data[1:]] & (data[1:] < 0x80) & (data[1:] != 0x7C)
    start[word_starts(data, offsets)] = True
    return np.nonzero(start)[0]


class PieceEncoder:
    """Turns runs of texts into ids through ``encode``, which maps words to their ids.

    Words seen before are looked up in sorted arrays: 20 bytes a word and 4 an id. Beyond
    ``remembered`` words or ``REMEMBERED_IDS`` ids the encoder starts afresh.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        starts: Callable[[np.ndarray, np.ndarray], np.ndarray] = word_starts,
        remembered: int = REMEMBERED,
    ):
        self.encode = encode
        self.starts = starts
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        if self.known.size == 0:
            return np.zeros(hashes.size, bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), self.known.size - 1)] == hashes

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words, given with their sorted hashes."""
        ids, sizes = array("I"), array("i")
        for word in self.encode(words):
            ids.extend(word)
            sizes.append(len(word))
        size = np.array(sizes, np.int32)
        begin = self.ids.size + np.cumsum(size, dtype=np.int64) - size
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begin = np.insert(self.begin, at, begin)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)``: all ids in text order, and how many each text has."""
        if self.known.size > self.remembered or self.ids.size > REMEMBERED_IDS:
            self.forget()
        start = self.starts(data, offsets)
        if start.size == 0:
            return np.zeros(0, np.uint32), np.zeros(offsets.size - 1, np.int64)
        end = np.append(start[1:], data.size)
        hashes, example, word = np.unique(
            texts.range_hash(texts.prefix_sums(data), start, end), return_index=True, return_inverse=True
        )
        new = np.nonzero(~self.knows(hashes))[0]
        if new.size:
            raw = data.tobytes()
            spans = zip(start[example[new]].tolist(), end[example[new]].tolist())
            self.learn(hashes[new], [raw[a:b].decode() for a, b in spans])
        place = np.searchsorted(self.known, hashes)[word]
        begin, size = self.begin[place], self.size[place]
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        source = np.arange(total[-1]) + np.repeat(begin - total[:-1], size)
        return self.ids[source], np.diff(total[np.searchsorted(start, offsets)])
