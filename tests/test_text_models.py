"""Keywords against a plain count, and the tone model on texts it has not seen."""

import math
import os
from collections import Counter

import pandas as pd
import pytest

from pressline.operators import keywords
from pressline.operators.keywords import article_keywords
from pressline.operators.tone_model import label_accuracy, left_out_labels
from pressline.plans import news

ARTICLE_PARTS = "uuid string, crawled string, url string, text string"


def test_keywords_equal_a_plain_count(spark):
    texts = {"a": "The cat, the CAT sat", "b": "the dog sat", "c": "The end of the dog tale by x y z", "d": "12 !", "e": None}
    rows = [(key, "2024-01-02", "u", text) for key, text in texts.items()]
    rows += [("a", "2024-01-01", "u", "older crawl"), rows[1]]
    words = {key: Counter("".join(c if c.isalpha() else " " for c in (text or "").lower()).split()) for key, text in texts.items()}
    words = {key: counts for key, counts in words.items() if counts}
    expected = {}
    for key, counts in words.items():
        scores = {w: n * math.log(len(words) / sum(w in other for other in words.values())) for w, n in counts.items()}
        for rank, word in enumerate(sorted(scores, key=lambda w: (-round(scores[w], 9), w))[:5], 1):
            expected[key, rank] = (word, pytest.approx(scores[word]))
    got = article_keywords(spark.createDataFrame(rows, ARTICLE_PARTS)).collect()
    assert {(r["uuid"], r["rank"]): (r["word"], r["score"]) for r in got} == expected
    assert article_keywords(spark.createDataFrame([], ARTICLE_PARTS)).count() == 0


def test_only_words_that_can_be_among_the_best_leave_a_text():
    common = {f"w{n}": 100 + n for n in range(300)} | {"tie": 100}
    texts = pd.DataFrame({"uuid": ["a", "b"], "words": [" ".join([*common, "rare", "rare"]), "w299 w298"]})
    (kept,) = keywords._candidates(5000, common, 3)(iter([texts]))
    assert sorted(kept.itertuples(index=False, name=None)) == [
        ("a", "rare", 2), ("a", "tie", 1), ("a", "w0", 1), ("b", "w298", 1), ("b", "w299", 1)
    ]


@pytest.mark.parametrize("share", [1, 2, 5])
def test_keywords_are_the_same_wherever_common_words_begin(spark, monkeypatch, share):
    texts = {n: [f"w{chr(97 + m)}" for m in range(26) for _ in range((n * m) % 4) if n % (m + 1) < 3] for n in range(1, 40)}
    texts = {str(n): words for n, words in texts.items() if words}
    spread = Counter(word for words in texts.values() for word in set(words))
    expected = set()
    for key, words in texts.items():
        scores = {word: times * math.log(len(texts) / spread[word]) for word, times in Counter(words).items()}
        best = sorted(scores, key=lambda word: (-round(scores[word], 9), word))[:2]
        expected |= {(key, rank, word) for rank, word in enumerate(best, 1)}
    monkeypatch.setattr(keywords, "COMMON_SHARE", share)
    rows = [(key, "2024-01-02", "u", " ".join(words)) for key, words in texts.items()]
    got = article_keywords(spark.createDataFrame(rows, ARTICLE_PARTS), 2).collect()
    assert {(r["uuid"], r["rank"], r["word"]) for r in got} == expected and len(got) == len(expected)


def labels(spark, rows):
    judged = left_out_labels(spark.createDataFrame(rows, "text_id long, label string, text string"))
    return {row["text_id"]: row["predicted"] for row in judged.collect()}


def test_a_text_is_judged_by_the_others_alone(spark):
    assert labels(spark, []) == {}
    assert labels(spark, [(1, "good", "fine"), (1, "good", "fine")]) == {1: None}
    assert labels(spark, [(1, "good", "fine"), (2, "bad", None)]) == {1: "bad", 2: "good"}
    rows = [(1, "good", "fine day"), (2, "good", "fine food"), (3, "bad", "awful sad day"), (4, "bad", "awful sad food"), (5, "bad", "")]
    assert labels(spark, rows) == {1: "good", 2: "good", 3: "bad", 4: "bad", 5: "good"}


def test_tone_of_unseen_texts(spark, data_root):
    row = label_accuracy(news.polarity_model_check(spark, os.path.join(data_root, "sf0.01"))).first()
    assert row["texts"] >= 500 and row["accuracy"] >= 0.7
