import re
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressline.llm import lattice_likelihood
from pressline.llm.lattice_likelihood import Lattice
from tests.llm.made_models import model_file


def ways(word, pieces):
    """All ways to cut a word into pieces."""
    if not word:
        yield []
    for piece in pieces:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in ways(word[len(piece) :], pieces))


PIECES = {b"a": 0.2, b"b": 0.1, b"ab": 0.15, b"ba": 0.05, b"aba": 0.02, b" ": 0.1, b" a": 0.2, "é".encode(): 0.01}
WORDS = [b" a", b" abab", b" babaab", b" b", " éaé".encode(), b" abaabaaba"]


@pytest.mark.parametrize("cells", [1, 2_000_000])
def test_sums_and_expectations_equal_listing_all_ways(monkeypatch, cells):
    monkeypatch.setattr(lattice_likelihood, "CELLS", cells)
    lattice = Lattice(PIECES)
    weights = lattice.first
    chance = dict(zip([*({bytes([b]): 0 for b in range(256)} | PIECES)], np.exp(weights), strict=False))
    total, used = [], Counter()
    for word in WORDS:
        every = [(way, np.prod([chance[piece] for piece in way])) for way in ways(word, [p for p in chance if p in word])]
        total.append(sum(p for _, p in every) * np.exp(weights[-1]))
        for way, p in every:
            for piece in way:
                used[piece] += p / sum(p for _, p in every)
    assert np.allclose(np.exp(lattice.chances(WORDS, weights)), total)
    expected = lattice.expected(WORDS, weights)
    assert np.allclose(expected, [*(used[piece] for piece in chance), len(WORDS)])


def test_scores_of_a_small_corpus(spark, scratch):
    docs = [(1, "The cat | the CAT"), (2, "a cat"), (3, "the dog É"), (4, None), (5, " \t"), (6, "éa" * 3000), (6, "the dog É"), (None, "cat")]
    learned = [text or "" for i, text in docs if i in (1, 2, 4)]
    counts = Counter(word for text in learned for word in [*re.findall(r"[^\x20\x09-\x0D]+", text.lower()), ""])
    rows = spark.createDataFrame([(*doc, 1.0) for doc in docs], "doc_id long, text string, score double")
    path = model_file(scratch, {"▁the": -3.0, "▁": -2.0, "a": -2.5, "cat": -4.0, "t": -3.0}, 1)
    for file in (path, None):
        got = lattice_likelihood.score_texts(rows, F.col("doc_id").isin(1, 2, 4), model_file=file).collect()
        assert len(got) == len(docs)
        assert {r.train_tokens for r in got} == {counts.total()}
        found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 9)) for r in got)
        expected = []
        for i, text in docs:
            words = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), ""]
            base = sum(log10((counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for word in words)
            expected.append((i or 0, len(words), sum(word in counts for word in words), round(base, 9)))
        assert found == sorted(expected)
        scores = {(r.doc_id, r.n_tokens): r.score for r in got}
        assert scores[1, 6] < scores[4, 1] == scores[5, 1] < 0
        assert scores[6, 4] == scores[3, 4] and scores[6, 2] < -250  # no small number stands for a long word


def test_chances_of_all_words_add_up_to_no_more_than_one(spark, scratch):
    """Counted words, other words and the end of a text share one unit of probability."""
    path = model_file(scratch, {"▁": -1.0, "a": -1.0, "▁a": -1.0}, 1)
    words = ["".join(word) for size in range(1, 7) for word in product("ab", repeat=size)]
    docs = spark.createDataFrame([(0, "a a ab b a aa"), (1, "a b"), *((k, word) for k, word in enumerate(words, 2)), (9999, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lattice_likelihood.score_texts(docs, F.col("doc_id") < 2, model_file=path).collect()}
    end = scores[9999]
    total = 10**end + sum(10 ** (scores[k] - end) for k in range(2, len(words) + 2))
    assert 0.9 < total < 1


def test_no_training_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    scores = [r.score for r in lattice_likelihood.score_texts(docs, F.lit(False)).orderBy("doc_id").collect()]
    assert scores[0] < scores[1] < 0
    assert lattice_likelihood.score_texts(docs.limit(0), F.lit(True)).count() == 0
