"""Encode texts with the pieces of a SentencePiece model, and decode them again.

The model file is read by the sentencepiece library; the encoding of whole tables is done here,
on the distinct words of a few megabytes of text at a time (see ``pieces``).
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.llm.common import Sent, per_worker, text_slices
from pressline.llm.model_files import BYTE, MERGED, NORMAL, UNIGRAM, UNKNOWN, USER_DEFINED, read_model
from pressline.llm.pieces import BLANK, PieceTable, ScoredPieces
from pressline.llm.units import UnitCodes, cuts_with_texts, text_bytes

SLICE_BYTES = 6 << 20


class PieceCodec:
    """Encoder and decoder of a unigram or merged-pair model.

    Other kinds of models, and pieces that go on after a blank, are an error.
    """

    def __init__(self, model_file: str):
        model = read_model(model_file)
        kind = model.trainer_spec.model_type
        if kind not in (UNIGRAM, MERGED):
            raise ValueError(f"{model_file} is neither a unigram nor a merged-pair model")
        rules = model.normalizer_spec
        #: The model file itself, if texts must go through its rules of normalisation first.
        self.rules = model.SerializeToString() if rules.precompiled_charsmap or rules.remove_extra_whitespaces else None
        self.merged = kind == MERGED
        self.unknown_id = 0
        normal, self.blanks = [], {}
        self.byte_ids = np.zeros(256, np.uint32)
        self.spells_bytes = model.trainer_spec.byte_fallback
        self.texts = [b""] * len(model.pieces)
        highest = max((p.score for p in model.pieces if p.type == NORMAL), default=0.0)
        for number, entry in enumerate(model.pieces):
            piece, score = entry.piece, entry.score
            if entry.type == BYTE:
                self.byte_ids[int(piece[3:-1], 16)] = number
                self.texts[number] = bytes([int(piece[3:-1], 16)])
            elif entry.type == UNKNOWN:
                self.unknown_id = number
                self.texts[number] = model.trainer_spec.unk_surface.encode()
            elif entry.type in (NORMAL, USER_DEFINED):
                if BLANK in piece.lstrip(BLANK):
                    raise ValueError(f"{model_file} has a piece that goes on after a blank: {piece!r}")
                self.texts[number] = piece.replace(BLANK, " ").encode()
                if entry.type == USER_DEFINED and not self.merged:
                    score = len(piece) * highest - 0.1
                if not piece.strip(BLANK):
                    self.blanks[len(piece)] = number
                if piece.strip(BLANK) or len(piece) == 1 or not self.merged:
                    normal.append((piece, score, number))
        self.table = (PieceTable if self.merged else ScoredPieces)(*map(list, zip(*normal, strict=True)))

    def normaliser(self) -> Callable[[list[str | None]], list[str | None]]:
        """Applies the model's own rules to texts, if it has any."""
        if not self.rules:
            return lambda texts: texts
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=self.rules)
        return lambda texts: [text and model.normalize(text).removeprefix(BLANK) for text in texts]

    def _run(self, length: int) -> list[int]:
        """Pieces of a run of blanks.  All its merges have one score, so the leftmost comes first."""
        made: list[int] = []
        for _ in range(length):
            made.append(1)
            while len(made) > 1 and made[-2] + made[-1] in self.blanks:
                made[-2:] = [made[-2] + made[-1]]
        return [self.blanks[size] for size in made]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of units: some blanks, then characters without a blank, as ``blank_runs`` cuts them."""
        by_length: dict[int, list[int]] = defaultdict(list)
        words = []
        for place, unit in enumerate(units):
            word = BLANK + unit.lstrip(" ") if self.merged else unit.replace(" ", BLANK)
            words.append(word)
            by_length[len(word)].append(place)
        codes: list[bytes] = [b""] * len(units)
        for length, places in by_length.items():
            pieces, counts = self.table.encode([words[k] for k in places], length)
            ids = self.table.ids[pieces]
            raw = ids.astype("<u4").tobytes()
            ends = np.cumsum(counts)
            odd = {*np.searchsorted(ends, np.flatnonzero(ids < 0), side="right").tolist()}
            for k, (place, start, end) in enumerate(zip(places, (ends - counts).tolist(), ends.tolist(), strict=True)):
                blanks = len(units[place]) - length
                if k in odd or blanks:
                    codes[place] = self._completed(words[place], pieces[start:end], blanks)
                else:
                    codes[place] = raw[4 * start : 4 * end]
        return codes

    def _completed(self, word: str, pieces: np.ndarray, blanks: int) -> bytes:
        """Spell characters that are no piece in bytes, and put further blanks in front."""
        ids: list[int] = []
        at = 0
        for piece, size in zip(pieces.tolist(), self.table.length[pieces].tolist(), strict=True):
            if piece == self.table.unknown and self.spells_bytes:
                ids.extend(self.byte_ids[list(word[at].encode())].tolist())
            elif piece == self.table.unknown:
                if ids[-1:] != [self.unknown_id]:  # one id for a run of unknown characters
                    ids.append(self.unknown_id)
            else:
                ids.append(int(self.table.ids[piece]))
            at += size
        if blanks > 0:
            alone = ids[0] == self.blanks[1]
            ids = self._run(blanks + alone) + ids[alone:]
        return np.array(ids, "<u4").tobytes()

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        """The texts of lists of ids, without the blank that encoding puts in front.

        Bytes that aren't UTF-8, which no encoded text has, become replacement characters.
        """
        ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0)))
        pieces = pa.array(self.texts, pa.large_binary()).take(lists.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[ends]
        raw = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[: ends[-1]]
        begins = ends[:-1][ends[:-1] < ends[1:]]
        extra = begins[raw[begins] == 32]
        ends = ends - np.searchsorted(extra, ends)
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(np.delete(raw, extra))])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())


def blank_runs(data: bytes) -> np.ndarray:
    """Places of blanks that follow something else; no piece goes across one."""
    blank = np.frombuffer(data, np.uint8) == 32
    return np.flatnonzero(blank & ~np.append(False, blank[:-1]))


def _model_path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(
    docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """One row (id, ``n_pieces``, ``pieces``) per document, with the library's own ids.

    A NULL or empty text has no pieces.  With ``decoded`` there is a column ``text`` too, decoded
    from the pieces by the task that made them.  ``model_file`` defaults to
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names; the
    driver reads it and the tasks get its pieces, which are as many as the vocabulary has.
    """
    model_file = _model_path(model_file)
    codec = Sent(docs.sparkSession, PieceCodec(model_file))
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_pieces", T.LongType())]
    fields.append(T.StructField("pieces", T.ArrayType(T.IntegerType())))
    names = [field.name for field in fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = per_worker(("pieces", model_file), lambda: UnitCodes(codec.value.encode_units, room=400_000))
        normal = codec.value.normaliser()
        for part in text_slices(batches, 1, SLICE_BYTES):
            # The model writes blanks as its own mark, so a mark in the text is a blank to it.
            texts = [text.replace(BLANK, " ") if text else text for text in normal(part.column(1).to_pylist())]
            data, bounds = text_bytes(texts, before=b" ")
            starts, first = cuts_with_texts(blank_runs(data), bounds)
            ids, counts = codes(data, starts)
            ends = np.append(0, np.cumsum(counts))[first]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(ends), pa.int64()), lists], names)

    chosen = docs.select(id_col, F.col(text_col).cast("string"))
    if not decoded:
        return chosen.mapInArrow(encode, T.StructType(fields))
    decode = _decoder(codec, 2)
    return chosen.mapInArrow(lambda batches: decode(encode(batches)), T.StructType([*fields, T.StructField("text", T.StringType())]))


def decode_pieces(encoded: DataFrame, model_file: str | None = None, pieces_col: str = "pieces") -> DataFrame:
    """The encoded rows with a column ``text`` decoded from their pieces; no pieces give an empty text."""
    codec = Sent(encoded.sparkSession, PieceCodec(_model_path(model_file)))
    encoded = encoded.drop("text")
    schema = T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())])
    return encoded.mapInArrow(_decoder(codec, encoded.columns.index(pieces_col)), schema)


def _decoder(codec: Sent, at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to Arrow batches the texts that the pieces in column ``at`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, codec.value.decode(batch.column(at))], [*batch.schema.names, "text"])

    return decode
