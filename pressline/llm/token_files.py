"""Token ids in files that give any token without decoding a block.

The ids are stored as directly addressable codes.  Level 0 holds the lowest byte of every id
and a bitmap of the ids that go on; level 1 holds the next byte of those alone, and so on.  A
directory of running counts says how many ids of a level go on before any place, which is
where the rest of an id stands in the next level.

A file is a Parquet file whose rows are blocks of whole documents, so that Spark writes and
commits it, and reads the blocks' headers without their codes.  Documents come in ascending
order, through the files as well as in them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.llm.common import per_worker, text_slices
from pressline.llm.units import UnitCodes, cuts_with_texts, text_bytes

BLOCK_BYTES = 4 << 20
#: Ids for which the directory has one running count.
STEP = 512

BLOCKS = "part int, start long, docs array<long>, sizes array<long>, levels array<binary>, bitmaps array<binary>, ranks array<binary>"
_BINARIES = pa.list_(pa.binary())


def packed(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Byte levels, continuation bitmaps and rank directories of 32-bit ids."""
    levels, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append((rest & 255).astype(np.uint8).tobytes())
        on = rest > 255
        bitmaps.append(np.packbits(on, bitorder="little").tobytes())
        counts = np.add.reduceat(on, np.arange(0, len(on), STEP), dtype=np.uint32) if len(on) else np.empty(0)
        ranks.append(np.cumsum(np.append(0, counts)).astype("<u4").tobytes())
        if not on.any():
            return levels, bitmaps, ranks
        rest = rest[on] >> 8


def unpacked(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    ids = np.empty(0, np.uint32)
    for level, bitmap in zip(reversed(levels), reversed(bitmaps), strict=True):
        on = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(level), bitorder="little").astype(bool)
        low = np.frombuffer(level, np.uint8).astype(np.uint32)
        low[on] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes], place: int) -> int:
    """The id at one place of a block, from one byte of each level that it reaches."""
    token = 0
    for depth, (level, bitmap, rank) in enumerate(zip(levels, bitmaps, ranks, strict=True)):
        token |= level[place] << 8 * depth
        if not bitmap[place >> 3] >> (place & 7) & 1:
            break
        begin = place // STEP
        before = int.from_bytes(bitmap[begin * STEP // 8 : place // 8 + 1], "little") & ((1 << place - begin * STEP) - 1)
        place = int.from_bytes(rank[4 * begin : 4 * begin + 4], "little") + before.bit_count()
    return token


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


class ByteLevelUnits:
    """Encodes units with the tokenizers library.

    A unit of letters, with or without a blank before them, is one token of the split pattern
    and goes straight to the library's merge model.  Other units go through the whole tokenizer,
    many in one call, joined by tabs, which the vocabulary keeps as tokens of their own.  Those
    that begin or end with white space other than one blank, or hold a tab, are encoded singly.
    """

    _PLAIN = re.compile(r" ?[^\s](?:[^\t]*[^\s])?")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._letters = byte_letters()
        self._tab = self._ids("\t")[0]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _merged(self, unit: str) -> bytes:
        written = unit.encode().decode("latin-1").translate(self._letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self._merge(written)])

    def __call__(self, units: list[str]) -> list[bytes]:
        codes = [self._merged(unit) if unit.removeprefix(" ").isalpha() else b"" for unit in units]
        rest = [k for k, code in enumerate(codes) if not code]
        plain = [k for k in rest if self._PLAIN.fullmatch(units[k])]
        ids = self._ids("\t".join([units[k] for k in plain]))
        ends = np.append(np.flatnonzero(ids == self._tab), len(ids)) * 4
        raw = ids.tobytes()
        for k, start, end in zip(plain, [0, *(ends[:-1] + 4).tolist()], ends.tolist(), strict=False):
            codes[k] = raw[start:end]
        for k in {*rest} - {*plain}:
            codes[k] = self._ids(units[k]).tobytes()
        return codes


class AddedTokens:
    """Cuts texts at the tokens that a vocabulary has beside the merged ones, such as an end mark.

    The tokenizers library finds them, by their own rules for white space and whole words.  Its
    model is replaced by one that takes all text between them as a single word.
    """

    _TEXT = 2**32 - 1

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.models import WordLevel

        self._cutter = Tokenizer.from_str(vocabulary)
        self._marks = [token.content for token in self._cutter.get_added_tokens_decoder().values()]
        self._cutter.model = WordLevel({"": self._TEXT}, "")
        self._cutter.pre_tokenizer = None

    def __call__(self, texts: list[str | None], end_id: int) -> tuple[list[str | None], list[int], list[int]]:
        """The parts of all texts, the id after each part, and the number of parts up to each text's end."""
        parts, after, upto = [], [], []
        for text in texts:
            begin = 0
            if text and any(mark in text for mark in self._marks):
                found = self._cutter.encode(text, add_special_tokens=False)
                for token, (start, end) in zip(found.ids, found.offsets, strict=True):
                    if token != self._TEXT:
                        parts.append(text[begin:start])
                        after.append(token)
                        begin = end
            parts.append(text[begin:] if begin else text)
            after.append(end_id)
            upto.append(len(parts))
        return parts, after, upto


def _class(*members: int) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


_LETTER = _class(*range(65, 91), *range(97, 123))
_VISIBLE = _class(*range(33, 127))
_MARK = _VISIBLE & ~_LETTER & ~_class(*range(48, 58))
#: First bytes of characters that are certainly no white space: all but C2, E1, E2 and E3 outside ASCII.
_CERTAIN = _VISIBLE | _class(*({*range(128, 256)} - {0xC2, 0xE1, 0xE2, 0xE3}))


def _word_starts(data: bytes) -> np.ndarray:
    """Places at which the byte-level split pattern always begins a new token.

    These are a blank after a visible ASCII character or before a character that is no white
    space, a mark or line feed after a letter, a line feed after a mark, and a letter after a
    single line feed or a mark other than an apostrophe.
    """
    raw = np.frombuffer(data, np.uint8)
    before, after = raw[:-1], raw[1:]
    letter, mark, feed = _LETTER[raw], _MARK[raw], raw == 10
    cut = np.zeros(len(raw), bool)
    cut[1:] = (after == 32) & _VISIBLE[before]
    cut[:-1] |= (before == 32) & _CERTAIN[after]
    cut[1:] |= (mark | feed)[1:] & letter[:-1] | feed[1:] & mark[:-1] | letter[1:] & (mark & (raw != 39))[:-1]
    cut[2:] |= letter[2:] & feed[1:-1] & _VISIBLE[raw[:-2]]
    return np.flatnonzero(cut)


def write_tokens(
    docs: DataFrame, path: str, vocabulary_file: str | None = None, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each document and write the token files to ``path``.

    Documents are sorted by id; repeated ids stay side by side.  A NULL text has the end id
    alone.  Where a text spells out an added token of the vocabulary, it gets that token's id.
    ``vocabulary_file`` is a byte-level vocabulary of the tokenizers library and defaults to
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = per_worker(("tokens", vocabulary_file), lambda: UnitCodes(ByteLevelUnits(vocabulary.value)))
        cut = per_worker(("added tokens", vocabulary_file), lambda: AddedTokens(vocabulary.value))
        part, start = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches, 1, BLOCK_BYTES):
            parts, after, upto = cut(rows.column(1).to_pylist(), end_id)
            data, bounds = text_bytes(parts)
            starts, first = cuts_with_texts(_word_starts(data), bounds)
            ids, counts = codes(data, starts)
            ends = np.append(0, np.cumsum(counts))[first]
            ids = np.insert(ids, ends[1:], after)
            sizes = np.diff((ends + np.arange(len(ends)))[[0, *upto]])
            columns = [[part], [start], [rows.column(0).to_pylist()], [sizes], *([x] for x in packed(ids))]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[_BINARIES] * 3]
            start += len(ids)
            names = ["part", "start", "docs", "sizes", "levels", "bitmaps", "ranks"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit numbers.
    What the files before a file hold is summed from the blocks' headers; that table has one
    row for each file and is sent to all tasks.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = blocks.groupBy("part").agg(F.sum(size).alias("total"))
    parts = totals.selectExpr("part", "coalesce(sum(total) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, sizes, levels, bitmaps = (column[row].as_py() for column in batch.columns)
                raw = unpacked(levels, bitmaps).astype("<u4").tobytes()
                ends = np.append(0, np.cumsum(sizes))
                ids = [raw[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + ends[:-1], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    placed = blocks.join(F.broadcast(parts), "part")
    return placed.select(F.col("start") + F.col("base"), "docs", "sizes", "levels", "bitmaps").mapInArrow(
        run, "doc_id long, start long, ids binary"
    )


def read_token(spark: SparkSession, path: str, place: int) -> int:
    """The id at ``place`` among those of all documents, counted from 0.

    The blocks' headers tell which block holds it.  Of that one alone the codes are read, and of
    these a byte for each level.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    rest = place
    for part, total in blocks.groupBy("part").agg(F.sum(size)).orderBy("part").collect():
        if 0 <= rest < total:
            first = blocks.filter((F.col("part") == part) & (F.col("start") <= rest)).agg(F.max("start")).first()[0]
            block = blocks.filter((F.col("part") == part) & (F.col("start") == first) & (F.size("sizes") > 0)).first()
            return token_at(block["levels"], block["bitmaps"], block["ranks"], rest - first)
        rest -= total
    raise IndexError(f"there is no id at {place}")
