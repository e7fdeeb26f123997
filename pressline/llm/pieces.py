"""Piece encoding of many words at once by a vectorised best-path search.

The best path over a word's prefixes keeps one state for each prefix: the last piece of its
encoding, which is also the pointer back to the state before.  Vocabularies come in two kinds.

``ScoredPieces`` are those of a unigram model: the best piece is the one that gives the highest
sum of scores.  ``PieceTable`` holds pieces made by merging pairs, and the encoding is the one that
repeats those merges in order.  A piece continues a path there exactly if merging would keep it
apart from the piece before, which depends on these two alone; so the same search, with that
test in place of a sum, finds the library's own encoding.
"""

from __future__ import annotations

import numpy as np

BLANK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_FIRST_BITS = np.uint64(44)
_NEVER = np.iinfo(np.int64).max


def _coded(codes: np.ndarray) -> np.ndarray:
    codes = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    return codes ^ (codes >> np.uint64(31))


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), length)


class KeyedPieces:
    """Pieces found by hash.  Piece number ``unknown`` is any other character."""

    def __init__(self, texts: list[str], ids: list[int]):
        self.unknown = len(texts)
        self.ids = np.array([*ids, -1])
        self.length = np.array([*map(len, texts), 1])
        self.longest = int(self.length.max())
        self._powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest * 2, _BASE)))
        self._hash = np.zeros(len(texts) + 1, np.uint64)
        self._by_length = [np.flatnonzero(self.length[:-1] == size) for size in range(self.longest + 1)]
        for size, rows in enumerate(self._by_length):
            if len(rows):
                self._hash[rows] = self._prefixes(_code_points([texts[k] for k in rows], size))[:, -1]
        self._sorted = np.argsort(self._hash[:-1], kind="stable")
        self._keys = np.append(self._hash[self._sorted], np.uint64(0))
        self._sorted = np.append(self._sorted, -1)
        #: Marks the first bits of all keys: most strings are no piece, and need no search.
        self._marks = np.zeros(1 << 20, bool)
        self._marks[self._keys >> _FIRST_BITS] = True

    def _prefixes(self, codes: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes of equally long words, the empty one first."""
        sums = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for k, column in enumerate(_coded(codes).T):
            sums[:, k + 1] = sums[:, k] * _BASE + column
        return sums

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers, -1 where there is none."""
        found = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self._marks[hashes >> _FIRST_BITS])
        hashes = hashes[maybe]
        at = np.searchsorted(self._keys[:-1], hashes)
        found[maybe] = np.where(self._keys[at] == hashes, self._sorted[at], -1)
        return found

    def _paths(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the last pieces back from the ends of the words: all pieces, and how many each word has."""
        count, length = last.shape[0], last.shape[1] - 1
        path = np.full((count, length), -1)
        rows, end = np.arange(count), np.full(count, length)
        while len(rows):
            piece = last[rows, end]
            path[rows, end - 1] = piece
            end = end - self.length[piece]
            rows, end = rows[end > 0], end[end > 0]
        return path[path >= 0], (path >= 0).sum(axis=1)


class PieceTable(KeyedPieces):
    """Pieces with their merge order."""

    def __init__(self, pieces: list[str], scores: list[float], ids: list[int]):
        """Pieces of two or more characters are merged in order of falling score."""
        order = sorted(range(len(pieces)), key=lambda k: -scores[k])
        texts = [pieces[k] for k in order]
        super().__init__(texts, [ids[k] for k in order])
        self._born = np.where(self.length > 1, np.arange(len(texts) + 1), -1)
        self._left = np.full(len(texts) + 1, self.unknown)
        self._right = self._left.copy()
        for size, rows in enumerate(self._by_length[2:], 2):
            if len(rows):
                self._split(rows, self._prefixes(_code_points([texts[k] for k in rows], size)), size)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When the two pieces would merge: the number of the piece they make, or never."""
        found = self._find(self._hash[left] * self._powers[self.length[right]] + self._hash[right])
        return np.where((found < 0) | (left == self.unknown) | (right == self.unknown), _NEVER, found)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps each left piece apart from the right piece that follows it.

        Takes the merges that made the two pieces back, the latest first, and asks each time
        whether the parts that then met would have merged before.  Of equal merges the
        leftmost comes first.
        """
        return (self._joined(left, right) == _NEVER) & self._apart_before(left, right)

    def _apart_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = np.ones(len(left), bool)
        going = np.arange(len(left))
        while True:
            time_left, time_right = self._born[left], self._born[right]
            time = np.maximum(time_left, time_right)
            more = time >= 0
            if not more.all():
                going, left, right, time_left, time_right, time = (
                    x[more] for x in (going, left, right, time_left, time_right, time)
                )
            if not len(going):
                return result
            undo_right = time_right >= time_left
            left = np.where(undo_right, left, self._right[left])
            right = np.where(undo_right, self._left[right], right)
            merged = self._joined(left, right)
            bad = merged < time + undo_right
            result[going[bad]] = False
            going, left, right = going[~bad], left[~bad], right[~bad]

    def _split(self, rows: np.ndarray, prefixes: np.ndarray, size: int) -> None:
        """Find the two pieces whose merge makes each of the given pieces."""
        for cut in range(1, size):
            left = self._find(prefixes[:, cut])
            right = self._find(prefixes[:, size] - prefixes[:, cut] * self._powers[size - cut])
            at = np.flatnonzero((left >= 0) & (right >= 0) & (self._born[left] < rows) & (self._born[right] < rows))
            at = at[self._apart_before(left[at], right[at])]
            self._left[rows[at]], self._right[rows[at]] = left[at], right[at]

    def encode(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, one after the other, and how many each word has.

        All words advance together, one character at a time.  Longer last pieces are tried
        first; a word drops out of the step when one fits.
        """
        prefixes = self._prefixes(_code_points(words, length))
        last = np.full((len(words), length + 1), self.unknown)
        for end in range(1, length + 1):
            rows = np.arange(len(words))
            for size in range(min(end, self.longest), 0, -1):
                begin = end - size
                piece = self._find(prefixes[rows, end] - prefixes[rows, begin] * self._powers[size])
                fits = np.flatnonzero(piece >= 0)
                if begin:
                    fits = fits[self.apart(last[rows[fits], begin], piece[fits])]
                last[rows[fits], end] = piece[fits]
                rows = np.delete(rows, fits)
        return self._paths(last)


class ScoredPieces(KeyedPieces):
    """Pieces of a unigram model."""

    def __init__(self, pieces: list[str], scores: list[float], ids: list[int]):
        super().__init__(pieces, ids)
        # The library's own score of a character that is no piece; it sums in 32 bits, too.
        self._scores = np.array([*scores, min(scores) - 10], np.float32)

    def encode(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, one after the other, and how many each word has.

        All words advance together, one character at a time.  Of equal sums the one with the
        longer last piece is kept.
        """
        prefixes = self._prefixes(_code_points(words, length))
        best = np.full((len(words), length + 1), -np.inf, np.float32)
        best[:, 0] = 0
        last = np.full((len(words), length + 1), self.unknown)
        for end in range(1, length + 1):
            for size in range(min(end, self.longest), 0, -1):
                begin = end - size
                piece = self._find(prefixes[:, end] - prefixes[:, begin] * self._powers[size])
                rows = np.flatnonzero(piece >= 0) if size > 1 else np.arange(len(words))
                total = best[rows, begin] + self._scores[piece[rows]]
                better = total > best[rows, end]
                rows, total = rows[better], total[better]
                best[rows, end] = total
                last[rows, end] = np.where(piece[rows] < 0, self.unknown, piece[rows])
        return self._paths(last)
