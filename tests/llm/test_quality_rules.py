import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pressline.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_features_match_a_plain_count(spark):
    # Texts made up for the test.
    texts = [
        None, "", "  \n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, " lead\x0btail\x0c\r\n",
        "same line here\nother\nsame line here\n\n  \n", "é ü 𝒳 # $ & <b>|*%", "a b c d e f a b c d e g b c d e f a",
        "w" * 50_000, " ".join(f"t{i % 700}" for i in range(5_000)), "non breaking stays one word",
    ]
    docs = spark.createDataFrame([(i, t, "h", "clash") for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words string")
    got = {r[0]: tuple(r)[2:] for r in quality_rules.text_features(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_bad_host_takes_its_documents_along_and_small_hosts_are_shrunk(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good, "good") for i in range(40)] + [(100 + i, "too short", "bad") for i in range(39)]
    rows += [(200, good, "bad"), (300, "short", "tiny"), (301, good, None), (302, good, "tiny")]
    out = quality_rules.assess(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in out.filter("kept").collect()}
    assert kept == {*range(40), 301, 302}
    rates = {r.doc_id: r.host_failure_rate for r in out.collect()}
    assert 0.9 < rates[200] < 39 / 40 and rates[301] is None


def test_hosts_that_differ_by_chance_alone_are_not_rejected(spark):
    # Made-up hosts of three documents, of which 30% fail, and a large one that mostly fails.
    failed = np.random.default_rng(0).random((1000, 3)) < 0.3
    rows = [(f"small{k}", bool(x)) for k, host in enumerate(failed) for x in host] + [("large", k % 10 > 0) for k in range(3000)]
    rates = quality_rules.host_failure_rates(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    got = {r.host: r.failure_rate for r in rates.collect()}
    assert 0.85 < got.pop("large") < 0.9
    assert failed.all(axis=1).any() and max(got.values()) < 0.5


def test_hosts_with_one_document_keep_their_own_share(spark):
    rows = [("a", True), ("b", True), ("c", False)]
    rates = quality_rules.host_failure_rates(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    assert {r.host: r.failure_rate for r in rates.collect()} == {"a": 1, "b": 1, "c": 0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_rules.assess(docs).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id long, text string, source string")
    plan = quality_rules.text_features(docs.filter(F.col("doc_id") > 0))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
