import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from pressline.llm import sentence_pieces, token_files
from tests.llm import made_models

# Texts made up for the test: white space of every kind, scripts, runs, marks used by tokenizers.
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "Hello world, don't stop.", "a  b   c    d", "tab\there \t x", "line\nbreak \n next\r\n\r\n end ",
    "é è ê ñ ß", "non breaking  space  em　wide  ", "日本語 の 文字列", "<|endoftext|> <s> </s> <unk> <0x41>", "🎉🎉 emoji‍\x00\x07",
    "it's we'll 'sat x'd 'S o'clock ''s", "a.b,c;d\nE.\nF\n\nG!\n", "x² ½ Ⅷ ªº word_with 9th a1b2", "«é», é. —a —", "a\n,b \n.c",
    "x" * 3000, "ab " * 4000, " " * 45 + "end" + " " * 7, "▁ literal ▁▁mark", "12345 67,89 --- === ((()))", "\n  b", "  x", "naïve   ☃  ́ z",
    "before <|endoftext|> after", "é  \n <|endoftext|><|endoftext|>don't<|endoftext", "|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(500 - i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, pieces string").repartition(4)


def test_codes_give_back_every_id_together_and_alone():
    rng = np.random.default_rng(0)
    for ids in (np.empty(0, int), np.array([0]), rng.integers(0, 50257, 5000), rng.integers(0, 2**32, 1300), np.arange(256)):
        levels, bitmaps, ranks = token_files.packed(ids)
        assert token_files.unpacked(levels, bitmaps).tolist() == ids.tolist()
        assert [token_files.token_at(levels, bitmaps, ranks, k) for k in range(len(ids))] == ids.tolist()


def test_token_files_hold_the_library_ids_in_order(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 3000)
    token_files.write_tokens(docs, scratch + "/tokens")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in token_files.read_tokens(spark, scratch + "/tokens").collect()}
    everything = np.frombuffer(b"".join(got[doc].ids for doc in sorted(got)), "<u4")
    for place in (0, 1, 2, 600, len(everything) // 2, len(everything) - 1):
        assert token_files.read_token(spark, scratch + "/tokens", place) == everything[place]
    for place in (-1, len(everything)):
        with pytest.raises(IndexError):
            token_files.read_token(spark, scratch + "/tokens", place)
    start = 0
    for doc, text in sorted((500 - i, t) for i, t in enumerate(TEXTS)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == ids, text
        assert got[doc].start == start
        start += len(ids)
    assert zlib.crc32(got[500].ids) == zlib.crc32(bytes(4))


def test_added_tokens_keep_their_own_rules(spark, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.add_tokens([AddedToken("<mask>", lstrip=True), AddedToken("WORD", single_word=True)])
    tokenizer.save(scratch + "/more.json")
    # A text made up for the test.
    text = "a  \n<mask> b WORD PASSWORD <mask><|endoftext|> c"
    token_files.write_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), scratch + "/tokens", scratch + "/more.json")
    ids = np.frombuffer(token_files.read_tokens(spark, scratch + "/tokens").first().ids, "<u4").tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_pieces_are_those_of_the_library_and_decode_to_the_text(docs):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentence_pieces.encode_pieces(docs)
    rows = sentence_pieces.decode_pieces(encoded).collect()
    assert len(rows) == len(TEXTS)
    assert sorted(rows) == sorted(sentence_pieces.encode_pieces(docs, decoded=True).collect())
    for row in rows:
        text = TEXTS[500 - row.doc_id] or ""
        assert row.pieces == model.encode(text), text
        assert row.n_pieces == len(row.pieces)
        assert row.text == text.replace("▁", " ")


@pytest.mark.parametrize("spells_bytes", [False, True])
@pytest.mark.parametrize("keeps_blanks", [False, True])
def test_unigram_models_give_the_library_ids(spark, scratch, spells_bytes, keeps_blanks):
    rng = np.random.default_rng(7)
    pieces = {"▁": -3.0, **{letter: -4.0 for letter in "abcdé"}}
    for _ in range(200):
        piece = "".join(rng.choice([*"abcdé"], rng.integers(2, 6)))
        pieces[("▁" if rng.random() < 0.4 else "") + piece] = -float(rng.integers(10, 60)) / 4
    path = made_models.model_file(scratch, pieces, 1, spells_bytes, keeps_blanks)
    model = SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choice([*"abcdé xÿ"], rng.integers(1, 80))) for _ in range(400)] + [None, "", "   ", " a  b ", "xx x"]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in sentence_pieces.encode_pieces(given, path, decoded=True).collect():
        text = texts[row.doc_id] or ""
        assert row.pieces == model.encode(text), text
        if spells_bytes and keeps_blanks:
            assert row.text == text


def test_other_models_are_refused(scratch):
    with pytest.raises(ValueError, match="neither"):
        sentence_pieces.PieceCodec(made_models.model_file(scratch, {"a": 0.0}, 4))


def test_empty_tables(spark, docs, scratch):
    none = docs.filter("doc_id < 0")
    assert sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(none)).count() == 0
    token_files.write_tokens(none, scratch + "/none")
    assert token_files.read_tokens(spark, scratch + "/none").count() == 0
