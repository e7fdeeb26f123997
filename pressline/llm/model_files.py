"""What a SentencePiece model file says of its pieces."""

from __future__ import annotations

from pathlib import Path

UNIGRAM, MERGED = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def read_model(path: str):
    """The whole model, as the library's own message type."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    return ModelProto.FromString(Path(path).read_bytes())


def read_pieces(path: str) -> tuple[int, dict[bytes, float]]:
    """The kind of the model, and its pieces of text with their scores; blanks are written as such."""
    model = read_model(path)
    pieces = {p.piece.replace("▁", " ").encode(): p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
    return model.trainer_spec.model_type, pieces
