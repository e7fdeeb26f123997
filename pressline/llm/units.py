"""Encode texts by their distinct units: stretches that a tokenizer treats one by one."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class UnitCodes:
    """Codes of text units.  Those met before are kept, up to ``room`` of them."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], room: int = 800_000):
        """``encode`` gives each of a list of units its codes as little-endian 32-bit numbers."""
        self._encode = encode
        self._room = room
        self._known: dict[str, bytes] = {}

    def __call__(self, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the UTF-8 units that begin at ``starts``, in order, and how many each has."""
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        units = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
        distinct, index = units.dictionary.to_pylist(), units.indices.to_numpy()
        new = [unit for unit in distinct if unit not in self._known]
        if len(self._known) + len(new) > self._room:
            self._known, new = {}, distinct
        self._known.update(zip(new, self._encode(new), strict=True))
        codes = [self._known[unit] for unit in distinct]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        places = np.cumsum(sizes) - sizes
        counts = sizes[index]
        ends = np.cumsum(counts)
        flat = np.frombuffer(b"".join(codes), "<u4")
        return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(places[index] - ends + counts, counts)], counts


def text_bytes(texts: list[str | None], before: bytes = b"", after: bytes = b"") -> tuple[bytes, np.ndarray]:
    """All texts in UTF-8, one after the other, and where each begins; empty ones stay empty."""
    parts = [before + text.encode() + after if text else b"" for text in texts]
    return b"".join(parts), np.cumsum([0, *map(len, parts)])


def cuts_with_texts(cuts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit starts with those of the texts that aren't empty, and the number of each text's first unit."""
    begins = np.zeros(bounds[-1], bool)
    begins[cuts] = True
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, bounds)
