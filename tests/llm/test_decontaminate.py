import re

import numpy as np

from pressline.llm import decontaminate
from pressline.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, covered, found = words(text), set(), set()
    for item, body in items:
        body = words(body)
        for k in range(max(1, len(body) - 12) if body else 0):
            phrase = body[k : k + 13]
            for i in range(len(doc) - len(phrase) + 1):
                if doc[i : i + len(phrase)] == phrase:
                    covered.update(range(i, i + len(phrase)))
                    found.add(item)
    return len(doc), len(covered), sorted(found)


def test_suffix_order():
    rng = np.random.default_rng(1)
    for values in ([], [5], [1] * 50, [1, 2] * 40, rng.integers(0, 3, 400).tolist()):
        got = suffix_order(np.array(values, np.int64))
        assert got.tolist() == sorted(range(len(values)), key=lambda i: values[i:])


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 4, 3000)
    text = symbols.tolist()
    phrases = rng.integers(1, 5, (80, 6))
    lengths = rng.integers(1, 7, 80)
    index = FMIndex(symbols, sample=5)
    owner, place = index.locate(*index.search(phrases, lengths))
    got = sorted(zip(owner.tolist(), place.tolist()))
    want = [(k, i) for k in range(80) for i in range(3000) if text[i : i + lengths[k]] == phrases[k, 6 - lengths[k] :].tolist()]
    assert got == want


def test_documents_against_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 4000)
    monkeypatch.setattr(decontaminate, "BLOCK_PHRASES", 25)
    rng = np.random.default_rng(4)
    draw = lambda n: " ".join(f"W{k}é" if k % 2 else f"n{k}" for k in rng.integers(0, 30, n))
    # Items and documents made up for the test.
    items = [(i, draw(int(n))) for i, n in enumerate([13, 14, 40, 25, 4, 30])] + [(6, None), (7, " ?! "), (8, "The the THE"), (10, None)]
    items.append((9, items[2][1]))
    texts = [None, "", "...", "the, the. the the", "the " * 2000]
    for _ in range(60):
        a, b = (items[k][1] for k in rng.integers(0, 6, 2))
        texts.append(f"{draw(20)} -- {a.upper() if rng.random() < 0.5 else a}!{draw(int(rng.integers(0, 300)))}\n{b[: len(b) // 2]} {a}")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    out = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = out.collect()
    assert len(rows) == len(texts)
    for row in rows:
        count, hit, found = expected(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row["items"]) == (count, hit, found), row.doc_id
        assert row.contaminated == (hit > 0 and 20 * hit >= count)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.contaminated) for r in decontaminate.find_contamination(docs, items).collect()] == [(2, False)]
    assert decontaminate.find_contamination(docs.limit(0), items).count() == 0
