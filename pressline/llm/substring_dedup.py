"""Remove word passages that already occur earlier in the corpus, found by recompression.

Recompression rewrites a word sequence level by level.  A level first gives every run of one
repeated symbol a name, then splits the alphabet in two halves and gives a name to every pair
of a left and a right symbol.  Names are hashes of what they stand for, so tasks agree on them
without a shared table.  Because each step looks only at neighbouring symbols, equal passages
are rewritten alike except near their ends, and a symbol whose whole context lies in a passage
appears in every copy of it.

That leaves three steps, all over shards of documents of a few megabytes:

1. every window of words is represented by one symbol inside it; the shards send these
   symbols out, and learn which of them occur more than once in the corpus;
2. only windows with a shared symbol can be repeated; the shards send their hashes with the
   least document that holds them, and learn which ones an earlier document has;
3. each shard removes the words covered by windows that were seen before.

A symbol or a hash is one row, which a shard sends once however often it occurs there.  So the
rows grow in proportion to the corpus, and a passage in a third of all documents adds one row
per shard.  Windows count as equal if two independent 64-bit hashes of their words agree, as one
alone would confuse some among the 10**13 windows of 100 TB.  The three steps share one shuffle
of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARD_BYTES = 4 << 20
#: Shards' worth of symbols that meet in one bucket, on average.
SHARDS_PER_BUCKET = 8
LEVELS = 2
#: Words of more bytes are hashed one by one.
LONG_WORD = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


class Ranges:
    """Hashes of any ranges of a sequence of 64-bit numbers, from prefix sums modulo 2**64."""

    def __init__(self, values: np.ndarray):
        sums = _powers(_ODD, len(values))
        sums *= values
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums, out=sums)])
        self._shifts = _powers(_ODD_INVERSE, len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._shifts[starts] + (ends - starts).astype(np.uint64))


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words at these places, taking eight bytes of every word at a time.

    ``data`` goes on for at least seven bytes after the last word.
    """
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    sizes = ends - starts
    hashes = mixed(sizes.astype(np.uint64))
    left = np.flatnonzero(sizes <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        left = left[sizes[left] > done]
        part = eights[starts[left] + done] & masks[np.minimum(sizes[left] - done, 8)]
        hashes[left] = mixed(hashes[left] ^ part)
    for word in np.flatnonzero(sizes > LONG_WORD):
        hashes[word] = xxhash.xxh64_intdigest(data[starts[word] : ends[word]])
    return hashes


class Words:
    """The words of a shard's texts: hashes, byte places and each text's range of words."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([*texts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        inside = np.ones(256, bool)
        inside[[32, *range(9, 14)]] = False
        edges = np.flatnonzero(np.diff(inside[raw], prepend=False, append=False))
        self.starts, ends = edges[::2], edges[1::2]
        self.hashes = _word_hashes(self.data + bytes(8), self.starts, ends)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.text_starts = offsets
        self.bounds = np.searchsorted(self.starts, offsets)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def windows(self, size: int) -> np.ndarray:
        """The first words of all windows of so many words that lie in one text."""
        return np.flatnonzero(np.arange(len(self.hashes)) + size <= self.bounds[1:][self.text_of])

    def checks(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Second hashes of windows, independent of those made from ``hashes``."""
        return Ranges(mixed(self.hashes ^ _MIX)).hashes(starts, starts + size)


def _level(names: np.ndarray, low: np.ndarray, high: np.ndarray, text: np.ndarray, bounds: np.ndarray) -> tuple:
    """One round of recompression: name the runs, then the pairs.

    Symbol i stands in text ``text[i]``, and is sure to be made from the words ``low[i]`` to
    ``high[i]`` alone.  The context of a symbol at an end of its text reaches over that end.
    """
    for pairing in (False, True):
        same = text[1:] == text[:-1]
        before = np.where(np.append(False, same), np.append(0, low[:-1]), bounds[text] - 1)
        after = np.where(np.append(same, False), np.append(high[1:], 0), bounds[text + 1] + 1)
        if not pairing:
            head = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | ~same))
            last = np.append(head[1:], len(names)) - 1
            length = (last - head + 1).astype(np.uint64)
            names = np.where(length > 1, mixed(names[head] + length * _MIX), names[head])
            low, high, text = before[head], after[last], text[head]
        else:
            right = mixed(names) >> np.uint64(63) == 1
            first = np.append(~right[:-1] & right[1:] & same, False)
            keep = ~np.append(False, first[:-1])
            pair = mixed(names * _ODD + np.append(names[1:], np.uint64(0)))
            names = np.where(first, pair, names)[keep]
            low, high = np.where(right, before, low)[keep], np.where(right, high, after)[keep]
            text = text[keep]
    return names, low, high, text


def representatives(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a shard: first words, hashes and representative symbols.

    A window is represented by the least symbol whose context lies inside it, so equal windows
    have equal representatives.  A window without such a symbol, as in a long run of one word,
    represents itself.
    """
    count = len(words.hashes)
    starts = words.windows(window)
    if not len(starts):
        return starts, *[np.empty(0, np.uint64)] * 2
    ranges = Ranges(words.hashes)
    hashes = ranges.hashes(starts, starts + window)
    symbols = (words.hashes, np.arange(count), np.arange(1, count + 1), words.text_of)
    for _ in range(LEVELS):
        symbols = _level(*symbols, words.bounds)
    names, low, high, text = symbols
    whole = (low >= words.bounds[text]) & (high <= words.bounds[text + 1]) & (high - low <= window)
    names, low, high = names[whole], low[whole], high[whole]
    keys = mixed(names + ranges.hashes(low, high))
    first = np.cumsum(np.bincount(low + 1, minlength=count + 1))[starts]
    stop = np.cumsum(np.bincount(high, minlength=count + 1))[starts + window]
    size = np.maximum(stop - first, 0)
    chosen = hashes.copy()
    least, width = keys, 1
    while width <= window:
        at = np.flatnonzero((size >= width) & (size < 2 * width))
        chosen[at] = np.minimum(least[first[at]], least[stop[at] - width])
        if len(least) <= width:
            break
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return starts, hashes, chosen


def _rows(shard: int, buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """The keys and further columns of a shard, each key in the bucket that it has in all shards."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    fields = {"bucket": bucket, "shard": np.full(len(keys), shard, np.int64), "key": keys.view(np.int64)}
    return pa.table(fields | {name: column.view(np.int64) for name, column in columns.items()})


def _shared_symbols(table: pa.Table) -> pa.Table:
    """Symbols that several shards sent, for each of them."""
    symbols = table["key"].to_numpy()
    order = np.argsort(symbols)
    same = symbols[order][1:] == symbols[order][:-1]
    shared = order[np.append(False, same)[: len(order)] | np.append(same, False)[: len(order)]]
    return table.select(["shard", "key"]).take(pa.array(shared))


def _seen_earlier(table: pa.Table) -> pa.Table:
    """Windows that an earlier document of another shard has too.

    Documents without an id have the same place in the order; those of a lower shard come first.
    """
    key, check, owner, shard = (table[name].to_numpy() for name in ("key", "check", "owner", "shard"))
    order = np.lexsort((shard, owner, check, key))
    same = (key[order][1:] == key[order][:-1]) & (check[order][1:] == check[order][:-1])
    return table.select(["shard", "key"]).take(pa.array(order[1:][same]))


def _read(table: pa.Table, id_col: str, text_col: str) -> tuple[pa.Table, np.ndarray, Words]:
    """The shard's rows in order of document, their ids and their words.  Rows without an id come last."""
    ids = pc.fill_null(table[id_col], np.iinfo(np.int64).max).to_numpy()
    order = np.argsort(ids, kind="stable")
    table = table.take(pa.array(order))
    return table, ids[order], Words([(text or "").encode() for text in table[text_col].to_pylist()])


def _shortened(words: Words, gone: np.ndarray, row: int) -> str:
    """The text without the words marked as gone, each with the white space that follows it."""
    first, stop = words.bounds[row], words.bounds[row + 1]
    lost = gone[first:stop]
    cuts = np.flatnonzero(np.diff(lost, prepend=False, append=False)) + first
    places = np.append(words.starts[first:stop], words.text_starts[row + 1] - 1)[cuts - first]
    edges = [words.text_starts[row], *places, words.text_starts[row + 1] - 1]
    return b"".join(words.data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """The documents with shortened texts, and the columns ``n_words`` and ``n_removed``.

    A word goes when it is covered by a window of ``window`` words that also starts earlier: in
    a document with a smaller id, or before in the same one.  Windows are judged on the input.
    What stays keeps its white space; a text that loses nothing is unchanged, and one that
    loses everything keeps its row.  Repeated rows of one id count as one after the other, and
    rows without an id come after all others, in any order.
    Input columns named like the two counts are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    buckets = shards // SHARDS_PER_BUCKET + 1
    number = F.col(id_col).cast("long")
    spread = F.when(number.isNull(), F.xxhash64(F.col(text_col).cast("string"))).otherwise(F.xxhash64(number))
    keyed = docs.select(
        F.pmod(spread, F.lit(shards)).alias("__shard"),
        *(F.col(c).cast("long" if c == id_col else "string").alias(c) if c in (id_col, text_col) else c for c in docs.columns),
    )

    def send_symbols(table: pa.Table) -> pa.Table:
        _, _, words = _read(table, id_col, text_col)
        _, _, chosen = representatives(words, window)
        return _rows(table["__shard"][0].as_py(), buckets, np.unique(chosen))

    def send_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        _, ids, words = _read(table, id_col, text_col)
        starts, hashes, chosen = representatives(words, window)
        at = np.flatnonzero(np.isin(chosen, shared["key"].to_numpy().view(np.uint64)))
        values, first = np.unique(hashes[at], return_index=True)
        starts = starts[at[first]]
        shard = table["__shard"][0].as_py() if table.num_rows else 0
        return _rows(shard, buckets, values, check=words.checks(starts, window), owner=ids[words.text_of[starts]])

    def remove(table: pa.Table, seen: pa.Table) -> pa.Table:
        table, _, words = _read(table, id_col, text_col)
        count = len(words.hashes)
        starts = words.windows(window)
        hashes, checks = Ranges(words.hashes).hashes(starts, starts + window), words.checks(starts, window)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = (first[which] < np.arange(len(starts))) & (checks == checks[first[which]])
        repeated |= np.isin(hashes, seen["key"].to_numpy().view(np.uint64))
        steps = np.bincount(starts[repeated], minlength=count + 1) - np.bincount(starts[repeated] + window, minlength=count + 1)
        gone = np.cumsum(steps)[:count] > 0
        lost = np.diff(np.append(0, np.cumsum(gone))[words.bounds])
        texts = table[text_col].to_pylist()
        for row in np.flatnonzero(lost):
            texts[row] = _shortened(words, gone, row)
        table = table.set_column(table.schema.get_field_index(text_col), text_col, pa.array(texts, pa.string()))
        table = table.append_column("n_words", pa.array(np.diff(words.bounds), pa.int64()))
        return table.append_column("n_removed", pa.array(lost, pa.int64())).drop_columns("__shard")

    sent, answer = "bucket long, shard long, key long", "shard long, key long"
    by_shard = keyed.groupBy("__shard")
    symbols = by_shard.applyInArrow(send_symbols, sent)
    shared = symbols.groupBy("bucket").applyInArrow(_shared_symbols, answer)
    windows = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(send_windows, f"{sent}, check long, owner long")
    seen = windows.groupBy("bucket").applyInArrow(_seen_earlier, answer)
    schema = T.StructType([*keyed.schema.fields[1:], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return by_shard.cogroup(seen.groupBy("shard")).applyInArrow(remove, schema)
