"""Suffix arrays over integer sequences, built and searched with numpy."""

from __future__ import annotations

import numpy as np

from ledgerline.functions.shipping import ship_by_value

ship_by_value(__name__)


def suffix_array(symbols: np.ndarray, depth: int, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """``(order, group)``: suffixes sorted by their first symbols, and each one's group.

    Larsson-Sadakane refinement: suffixes start grouped by their first symbol; each round
    doubles the compared length by sorting only the groups that still hold several
    suffixes, using the groups of the suffixes further on. ``order`` lists the positions,
    ``group[p]`` is the first place of ``p``'s group in it. Suffixes stay in one group
    exactly if they agree on the first ``h`` symbols, where ``h`` is ``depth`` rounded up
    to a power of two. With ``width`` (a power of two), ``symbols[p]`` already packs that
    many positions from ``p`` on, which saves the first rounds.
    """
    n = symbols.size
    order = np.argsort(symbols, kind="stable")
    group = np.full(n + 1, -1, np.int64)
    slots = np.arange(n)
    keys = symbols[order]
    length = width
    while True:
        fresh = np.ones(slots.size, bool)
        fresh[1:] = keys[1:] != keys[:-1]
        group[order[slots]] = slots[np.maximum.accumulate(np.where(fresh, np.arange(slots.size), 0))]
        alone = fresh & np.append(fresh[1:], True)
        slots = slots[~alone]
        if length >= depth or slots.size == 0:
            return order, group[:n]
        place = order[slots]
        keys = group[place] * (n + 1) + group[np.minimum(place + length, n)] + 1
        arranged = np.argsort(keys, kind="stable")
        order[slots] = place[arranged]
        keys = keys[arranged]
        length *= 2


def search(symbols: np.ndarray, order: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the range of ``order`` whose suffixes start with it.

    ``queries`` has one row per query, padded; row ``i`` counts for ``lengths[i]`` symbols.
    All binary searches advance together, one halving per step.
    """
    n = order.size
    padded = np.concatenate([symbols, np.full(queries.shape[1], -1, symbols.dtype)])

    def bound(after_equal: bool) -> np.ndarray:
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), n, np.int64)
        for _ in range(int(n).bit_length()):
            middle = (low + high) >> 1
            place = order[np.minimum(middle, n - 1)]
            sign = np.zeros(len(queries), np.int8)
            for k in range(queries.shape[1]):
                here = padded[place + k]
                step = np.sign(here - queries[:, k]).astype(np.int8)
                sign = np.where((sign == 0) & (k < lengths), step, sign)
            go_right = (low < high) & ((sign < 0) | (after_equal & (sign == 0)))
            high = np.where((low < high) & ~go_right, middle, high)
            low = np.where(go_right, middle + 1, low)
        return low

    if n == 0 or len(queries) == 0:
        return np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
    return bound(False), bound(True)
