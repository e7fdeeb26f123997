import math
import re
from collections import Counter

import numpy as np

from pressline.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, top):
    found = [(i, Counter(plain_terms(text))) for i, text in docs]
    filled = sum(bool(terms) for _, terms in found)
    total = sum(terms.total() for _, terms in found)
    results = []
    for item, text in set(queries):
        scores = []
        for i, terms in found:
            score = 0
            for term in plain_terms(text):
                if terms[term]:
                    df = sum(term in other for _, other in found)
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
                    length = 100 - 75 + (75 * terms.total() * filled) // total
                    score += weight * ((1_000_000_000 * terms[term]) // (1000 * terms[term] + 8 * length))
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        results += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return results


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", 2000)
    rng = np.random.default_rng(2)
    words = np.array([f"wört{k}" for k in range(60)] + ["The", "OF", "x9", "10"])
    often = 1 / np.arange(1, 65)

    def text(size):
        return " - ".join(rng.choice(words, size, p=often / often.sum()))

    docs = [(i, text(rng.integers(1, 60))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "@@ ``"), (203, "the " * 5000), (None, docs[3][1])] + docs[:3] + [(i + 300, t) for i, t in docs[:9]]
    queries = [(k, text(rng.integers(1, 25))) for k in range(12)] + [(20, None), (21, "..."), (22, "never met"), (23, "the THE the")]
    queries += [queries[0], (0, "the other text of one id")]
    given = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for top, block in ((10, 1000), (3, 5)):
        got = [tuple(r) for r in ranked_search.search(given, asked, top=top, block=block).select("item_id", "rank", "doc_id", "score").collect()]
        assert sorted(got, key=str) == sorted(plain_search(docs, queries, top), key=str)


def test_shared_sums_rebuild_every_query():
    rng = np.random.default_rng(4)
    queries = [{*map(int, rng.integers(0, 30, 12))} for _ in range(25)] + [set(), {3}]
    sums, left = ranked_search.shared_sums(queries, 30)
    held = [{k} for k in range(30)]
    for one, other in sums:
        assert not held[one] & held[other]
        held.append(held[one] | held[other])
    assert [set().union(*(held[part] for part in own)) for own in left] == queries
    assert len(sums) + sum(max(len(own) - 1, 0) for own in left) < sum(max(len(query) - 1, 0) for query in queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0
