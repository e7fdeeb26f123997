"""Find passages of benchmark items in training documents with an FM-index per shard.

The benchmark is a stated set of queries: its items are cut into phrases, which every task
gets in blocks.  A task indexes its documents a few megabytes at a time, searches all phrases
of a block backwards through the index and locates their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.llm.common import Sent, text_slices
from pressline.llm.fm_index import FMIndex

SHARD_BYTES = 4 << 20
#: Most phrases in one block.  A block takes about 100 bytes for each phrase of 13 words.
BLOCK_PHRASES = 500_000

#: Lower-cases A-Z and turns bytes that are no part of a word into blanks.  Words are made of
#: digits, letters and everything outside ASCII.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Phrases:
    """A block of distinct phrases as numbers of words, and the items that hold each."""

    def __init__(self, owners: dict[tuple[bytes, ...], set[int]], window: int):
        vocabulary = sorted({word for phrase in owners for word in phrase})
        self.numbers = {word: k for k, word in enumerate(vocabulary, 1)}
        self.lengths = np.array([len(phrase) for phrase in owners])
        self.table = np.array([[0] * (window - len(p)) + [self.numbers[w] for w in p] for p in owners], np.int32)
        self.items = [sorted(items) for items in owners.values()]


def phrase_blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The items' phrases in blocks; an item with words, but fewer than ``window``, is one phrase."""
    owners: dict[tuple[bytes, ...], set[int]] = {}
    for item, text in items.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).toLocalIterator():
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[start : start + window]), set()).update([] if item is None else [item])
        if len(owners) >= BLOCK_PHRASES:
            yield Phrases(owners, window)
            owners = {}
    if owners:
        yield Phrases(owners, window)


def occurrences(texts: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, phrase) of every occurrence in a shard.

    Words that no phrase has cannot be part of an occurrence.  They break the text into
    stretches, and only stretches as long as the shortest phrase are indexed.
    """
    none = np.empty(0, np.int64)
    counts = np.array([len(words) for words in texts])
    starts = np.cumsum(counts + 1) - counts - 1
    numbers = np.zeros(int((counts + 1).sum()), np.int64)
    for start, words in zip(starts, texts, strict=True):
        numbers[start : start + len(words)] = np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words))
    edges = np.flatnonzero(np.diff(numbers > 0, prepend=False, append=False))
    first, stop = edges[::2], edges[1::2]
    long = stop - first >= phrases.lengths.min()
    first, stop = first[long], stop[long]
    if not len(first):
        return none, none, none
    sizes = stop - first + 1  # the break after each stretch included
    offsets = np.cumsum(sizes) - sizes
    shift = np.repeat(first - offsets, sizes)
    index = FMIndex(numbers[np.arange(len(shift)) + shift])
    low, high = index.search(phrases.table, phrases.lengths)
    phrase, place = index.locate(low, high)
    place = place + shift[place]
    text = np.searchsorted(starts, place, side="right") - 1
    return text, place - starts[text], phrase


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of word ranges as sorted ranges that do not touch."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
_FOUND = {"n_words": T.LongType(), "spans": T.ArrayType(_SPAN), "items": T.ArrayType(T.LongType())}


def _search_block(docs: DataFrame, text_col: str, phrases: Phrases) -> DataFrame:
    """Add the block's spans and items to the columns ``spans`` and ``items`` of the documents."""
    sent = Sent(docs.sparkSession, phrases)
    schema = docs.schema
    at = {name: docs.columns.index(name) for name in (text_col, *_FOUND)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, at[text_col], SHARD_BYTES):
            texts = [words_of(text) for text in part.column(at[text_col]).to_pylist()]
            text, first, phrase = occurrences(texts, sent.value)
            order = np.argsort(text, kind="stable")
            bounds = np.searchsorted(text[order], np.arange(len(texts) + 1))
            spans, items = part.column(at["spans"]).to_pylist(), part.column(at["items"]).to_pylist()
            for row in np.flatnonzero(np.diff(bounds)):
                hits = order[bounds[row] : bounds[row + 1]]
                known = [(span["start"], span["stop"]) for span in spans[row]]
                starts, stops = first[hits], first[hits] + sent.value.lengths[phrase[hits]]
                old = np.array(known, np.int64).reshape(-1, 2)
                both = merged_spans(np.append(starts, old[:, 0]), np.append(stops, old[:, 1]))
                spans[row] = [{"start": a, "stop": b} for a, b in both]
                found = {item for k in np.unique(phrase[hits]) for item in sent.value.items[k]}
                items[row] = sorted(found.union(items[row]))
            columns = list(part.columns)
            columns[at["n_words"]] = pa.array([len(words) for words in texts], pa.int64())
            columns[at["spans"]] = pa.array(spans, part.column(at["spans"]).type)
            columns[at["items"]] = pa.array(items, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return docs.mapInArrow(run, schema)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """The documents with what they share with the benchmark items.

    Adds ``n_words``; ``spans``, the ranges of words to remove, merged and in order; ``items``,
    the ids of the items found; ``n_hit``, the words in spans; and ``contaminated``, whether these
    are at least ``min_percent`` of the document.  A phrase is ``window`` consecutive words of an
    item, or a whole shorter item.  Items without words are never found; one without an id gives
    spans, but is not listed.  Input columns named like the added ones are replaced.
    """
    added = [*_FOUND, "n_hit", "contaminated"]
    found = docs.drop(*added).withColumns(
        {name: (F.array() if name != "n_words" else F.lit(0)).cast(kind) for name, kind in _FOUND.items()}
    )
    blocks = 0
    for phrases in phrase_blocks(items, item_id_col, item_text_col, window):
        found = _search_block(found, text_col, phrases)
        blocks += 1
    if not blocks:
        empty = Phrases({(b"",): set()}, window)
        found = _search_block(found, text_col, empty)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))
    )
