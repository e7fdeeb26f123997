from sentencepiece.sentencepiece_model_pb2 import ModelProto


def model_file(folder, pieces, kind, spells_bytes=False, keeps_blanks=False):
    """Write a SentencePiece model made up for a test."""
    model = ModelProto()
    model.trainer_spec.model_type = kind
    model.trainer_spec.byte_fallback = spells_bytes
    model.normalizer_spec.remove_extra_whitespaces = not keeps_blanks
    model.pieces.add(piece="<unk>", score=0.0, type=2)
    for byte in range(256 if spells_bytes else 0):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0.0, type=6)
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score, type=1)
    path = f"{folder}/made-up-{kind}-{spells_bytes}-{keeps_blanks}.model"
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    return path
