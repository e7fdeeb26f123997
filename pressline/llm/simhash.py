"""Near-duplicate documents by SimHash fingerprints and bit-sliced distances.

Fingerprints within a few bits of each other must agree in some of their bit blocks, so only
fingerprints that share blocks meet.  Their distances are computed on bit planes: plane k
holds bit k of every fingerprint side by side, so that one exclusive-or compares the k-th bit
of many pairs, and a carry-save counter of two or three more planes adds it to all their
distances at once.  A run of pairs is abandoned as soon as every distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.common import checkpointed, text_slices
from pressline.llm.components import connected_components

#: Most fingerprints of one group that are compared in one piece.
TILE = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 majority bits over the XXH64 hashes (seed 42) of the text's word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row (id, print) per input row; a text without words has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, 8 << 20):
            prints = [fingerprint(text.as_py(), shingle_words) for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "id long, print long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """(64, words) array: bit i of row k is bit k of fingerprint i; one spare word at the end."""
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8)).reshape(-1, 64).T
    packed = np.packbits(bits, axis=1, bitorder="little")
    room = (len(prints) // 64 + 2) * 8
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, room - packed.shape[1])))).view("<u8")


def _shifted(plane: np.ndarray, step: int) -> np.ndarray:
    """The plane moved down by ``step`` places: bit i of the result is bit i + step."""
    words, bits = divmod(step, 64)
    out = np.zeros_like(plane)
    out[: len(plane) - words] = plane[words:] >> np.uint64(bits)
    if bits:
        out[: len(plane) - words - 1] |= plane[words + 1 :] << np.uint64(64 - bits)
    return out


def pairs_at(planes: np.ndarray, same: np.ndarray, step: int, radius: int) -> np.ndarray:
    """Places i where fingerprints i and i + step differ in at most ``radius`` bits.

    ``same`` marks the pairs to look at.  The counter starts so high that its carry out
    of the top plane comes with difference number ``radius + 1``.
    """
    size = radius.bit_length()
    start = (1 << size) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counter = [np.full(planes.shape[1], full if start >> k & 1 else 0, np.uint64) for k in range(size)]
    alive = np.packbits(np.pad(same, (0, planes.shape[1] * 64 - len(same))), bitorder="little").view("<u8")
    for plane in planes:
        carry = plane ^ _shifted(plane, step)
        for k in range(size):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        alive = alive & ~carry
        if not alive.any():
            return np.empty(0, np.int64)
    return np.flatnonzero(np.unpackbits(alive.view(np.uint8), bitorder="little"))


def links_within(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` in each group.

    ``groups`` is sorted.  Step by step each fingerprint meets the next, the one after it and
    so on, in all groups at once; small groups leave when they are done.  Pairs that are
    already connected give no further link, so a dense group yields few links, not its square.
    """
    order = np.arange(len(groups))
    sizes = np.bincount(np.unique(groups, return_inverse=True)[1]) if len(groups) else order
    size_of = np.repeat(sizes, sizes)
    label = order.copy()
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rows, planes = order, bit_planes(prints)
    for step in range(1, int(sizes.max(initial=0))):
        going = size_of[rows] > step
        if 2 * going.sum() < len(rows):
            rows = rows[going]
            planes = bit_planes(prints[rows])
        left = pairs_at(planes, groups[rows[step:]] == groups[rows[:-step]], step, radius)
        a, b = rows[left], rows[left + step]
        fresh = label[a] != label[b]
        a, b = a[fresh], b[fresh]
        if len(a):
            found.append((a, b))
            parent = order.copy()
            parent[np.maximum(label[a], label[b])] = np.minimum(label[a], label[b])
            while (parent != parent[parent]).any():
                parent = parent[parent]
            label = parent[label]
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (order[:0], order[:0])


def _candidates(nodes: DataFrame, radius: int) -> DataFrame:
    """Rows (grp, print, node) in which every pair within ``radius`` shares some ``grp``.

    With ``radius + 3`` blocks of bits, such a pair agrees in three blocks at least; each choice
    of three blocks is a key.  Keys with more than ``TILE`` fingerprints are dealt out into
    tiles, and every two tiles meet in a group of their own.
    """
    cuts = [64 * k // (radius + 3) for k in range(radius + 4)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)))
    keyed = nodes.select(F.explode(keys).alias("key"), "print", "node")
    shared = keyed.groupBy("key").count().filter("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    return (
        keyed.join(shared, "key")
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("grp"), "print", "node")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Fingerprint and component of every document: (id, ``fingerprint``, ``component_id``).

    Documents are linked when their fingerprints differ in at most ``radius`` bits; a component
    has the least id that its links reach.  Equal fingerprints, those of texts without words
    included, are one node, so exact copies add nothing to the search.  Repeated rows give
    repeated rows.  A document without an id links no others: it has the component of an equal
    fingerprint, or NULL.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = checkpointed(prints.groupBy("print").agg(F.min("id").alias("node")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches arrive sorted by group; the last group of one may go on in the next."""
        kept = None
        for batch in _with_end(batches):
            table = [np.empty(0, np.int64)] * 3 if batch is None else [c.to_numpy() for c in batch.columns]
            if kept is not None:
                table = [np.concatenate(pair) for pair in zip(kept, table, strict=True)]
            groups, values, ids = table
            end = len(groups) if batch is None else int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            kept = [column[end:] for column in table]
            a, b = links_within(groups[:end], values[:end].view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    links = (
        _candidates(nodes.filter("node IS NOT NULL"), radius).repartition("grp").sortWithinPartitions("grp").mapInArrow(run, "a long, b long")
    )
    members = connected_components(links)
    named = nodes.join(members, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
