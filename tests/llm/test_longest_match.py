import os

import numpy as np

from pressline.llm import longest_match
from pressline.llm.sentence_pieces import PieceCodec


def greedy(word, pieces):
    count = 0
    while word:
        size = next(n for n in range(len(word), 0, -1) if n == 1 or word[:n] in pieces)
        word, count = word[size:], count + 1
    return count


def test_counts_equal_greedy_matching():
    rng = np.random.default_rng(7)
    for kinds in (2, 3):
        draw = lambda most: bytes(rng.integers(97, 97 + kinds, rng.integers(0, most)).tolist())
        pieces = {draw(9) for _ in range(60)}
        words = [draw(40) for _ in range(400)] + [b"", b"a" * 2000, "é".encode()]
        assert longest_match.LongestMatch(pieces).counts(words).tolist() == [greedy(w, pieces) for w in words]
    assert longest_match.LongestMatch([]).counts([]).tolist() == []


def test_documents(spark):
    # Texts made up for the test.
    texts = [None, "", " ", "Hello world", "two  blanks", "naïve 文字\nnew line", "z" * 9000, "the the the"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    pieces = {*PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).texts}
    got = {r.doc_id: r.n_tokens for r in longest_match.count_tokens(docs).collect()}
    assert got == {i: greedy(f" {t}".encode(), pieces) if t else 0 for i, t in enumerate(texts)}
    assert longest_match.count_tokens(docs.limit(0)).count() == 0
