"""An FM-index over a sequence of words: count and locate phrases by backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The places of a sequence in the order of its suffixes, by prefix doubling.

    Only suffixes that still tie are sorted again, by the rank of what follows them.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(count + 1, np.int64)
    slots = np.arange(count)
    keys = symbols[order].astype(np.int64)
    step = 1
    while len(slots):
        places = order[slots]
        new = np.append(True, keys[1:] != keys[:-1])
        heads = np.maximum.accumulate(np.where(new, slots, 0))
        rank[places] = heads + 1
        tied = ~new | ~np.append(new[1:], True)
        slots, places = slots[tied], places[tied]
        keys = rank[places] * (count + 1) + rank[np.minimum(places + step, count)]
        again = np.argsort(keys, kind="stable")
        order[slots], keys = places[again], keys[again]
        step *= 2
    return order


class WaveletRanks:
    """How often each symbol occurs before a place, from one bit vector per bit of the symbols.

    Each level sorts the sequence stably by one more bit, from the highest, and keeps running
    counts of the zeros before every place.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in range(bits - 1, -1, -1):
            zero = (symbols >> bit & 1) == 0
            zeros = np.concatenate([[0], np.cumsum(zero, dtype=np.int32)]).astype(np.int32)
            self._levels.append((bit, zeros))
            symbols = np.concatenate([symbols[zero], symbols[~zero]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before ``place``, for arrays of both."""
        start = np.zeros_like(place)
        for bit, zeros in self._levels:
            one = (symbol >> bit & 1) == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            place = np.where(one, zeros[-1] + place - zeros[place], zeros[place])
        return place - start


class FMIndex:
    """Phrase search over a sequence of symbols of at least 1, with 0 as a break.

    No phrase runs over a break.  Every ``sample``-th place and the start of each stretch
    between breaks keep their suffix positions; others are found by walking back to one.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.int64)
        breaks = np.flatnonzero(symbols == 0)
        distinct = symbols + len(breaks) - 1
        distinct[breaks] = np.arange(len(breaks))
        order = suffix_order(distinct)
        self._last = symbols[order - 1]
        self._ranks = WaveletRanks(self._last, int(symbols.max()).bit_length())
        self._before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=2))])
        kept = (order % sample == 0) | (self._last == 0)
        self._position = np.where(kept, order - 1, -1)

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self._before[symbol] + self._ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of all phrases; row i has phrase i, flush right, in symbols.

        All phrases advance together, last word first; a phrase leaves when its range is empty.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._last))
        known = len(self._before) - 1
        for back in range(1, phrases.shape[1] + 1):
            going = np.flatnonzero((back <= lengths) & (low < high))
            symbol = phrases[going, -back]
            there = (symbol > 0) & (symbol < known)
            low[going[~there]] = high[going[~there]] = 0
            going, symbol = going[there], symbol[there]
            low[going], high[going] = self._step(symbol, low[going]), self._step(symbol, high[going])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range number, place) of every occurrence in the given suffix ranges."""
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        row = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        place = self._position[row]
        walked = 0
        going = np.flatnonzero(place < 0)
        while len(going):
            row[going] = self._step(self._last[row[going]], row[going])
            walked += 1
            found = self._position[row[going]]
            place[going] = np.where(found >= 0, found + walked, -1)
            going = going[found < 0]
        return owner, place
