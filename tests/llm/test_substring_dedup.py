import re

import numpy as np

from pressline.llm import substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """(words, kept words) per document, from every window in order."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda row: row[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), [w for i, w in enumerate(words) if i not in gone])
    return out


def made_up_texts():
    """Texts made up for the test: shared passages, runs, copies, odd spacing."""
    rng = np.random.default_rng(11)
    draw = lambda n, kinds=40: [f"w{k}é" if k % 3 else f"{k}" for k in rng.integers(0, kinds, n)]
    passages = [draw(int(n)) for n in rng.integers(15, 90, 12)]
    texts = [None, "", " \n ", "short", "same " * 70, "same " * 25 + "end", "a b " * 60, "x" * 200_000]
    for _ in range(60):
        parts = [draw(int(rng.integers(0, 50)), 2000), passages[rng.integers(0, 12)], draw(5), passages[rng.integers(0, 12)]]
        texts.append("\t \n".join(" ".join(p) for p in parts))
    return texts + texts[8:20]


def test_matches_every_window_taken_in_order(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "SHARDS_PER_BUCKET", 2)
    rows = [(1000 - 7 * i, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(*r, "src", 1) for r in rows], "doc_id long, text string, source string, n_words int").repartition(5)
    out = substring_dedup.remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "source", "n_words", "n_removed"]
    got = {r.doc_id: r for r in out.collect()}
    given = dict(rows)
    for doc, (count, kept) in expected(rows, 20).items():
        assert (got[doc].n_words, got[doc].n_removed) == (count, count - len(kept)), doc
        assert WORD.findall(got[doc].text or "") == kept
        assert got[doc].n_removed or got[doc].text == given[doc]


def test_equal_windows_have_equal_representatives():
    words = substring_dedup.Words([(t or "").encode() for t in made_up_texts()])
    _, hashes, chosen = substring_dedup.representatives(words, 20)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    assert same.sum() > 500 and (chosen[order][1:] == chosen[order][:-1])[same].all()
    assert len(np.unique(chosen)) < len(np.unique(hashes)) / 3


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"u{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in substring_dedup.remove_repeats(docs).collect()) == [0, 30]
    assert substring_dedup.remove_repeats(docs.filter("doc_id > 1")).count() == 0


def test_long_words_that_differ_in_the_order_of_two_letters_only(spark):
    """The sequence abbabaab... and its mirror image have equal polynomial hashes modulo 2**64."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    mirrored = word.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"v{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{word} {rest}"), (2, f"{mirrored} {rest}"), (3, f"{word} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 20}


def test_rows_without_an_id_are_spread_and_lose_what_others_have(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2_000)
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(None, f"{passage} only{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lost = [r.n_removed for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(lost) == [0] + [25] * 39
    docs = docs.union(spark.createDataFrame([(7, passage)], docs.schema))
    kept = [r.doc_id for r in substring_dedup.remove_repeats(docs).collect() if r.n_removed == 0]
    assert kept == [7]


def test_rows_sent_grow_with_the_corpus_and_not_with_its_square():
    texts = [(t or "").encode() for t in made_up_texts()]
    chosen = np.unique(substring_dedup.representatives(substring_dedup.Words(texts), 20)[2])
    assert len(substring_dedup._rows(3, 10, chosen)) == len(substring_dedup._rows(3, 100_000, chosen)) == len(chosen)
