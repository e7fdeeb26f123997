import os

import pytest

import corpus_pipeline

PASSAGE = " ".join(f"passage{k}" for k in range(40))
ITEM = " ".join(f"question{k}" for k in range(15))
OWN = {k: " ".join(f"{name}{n}" for n in range(60)) for k, name in enumerate(["red", "green", "blue", "grey", "pink"])}
#: Columns that the operators add too.
CLASHING = {"n_words": "a", "spans": "b", "items": "c", "kept": "d", "component_id": "e", "n_removed": "f"}


def table(spark, rows):
    """Documents made up for the test, with further columns that operators could overwrite."""
    columns = "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in CLASHING)
    return spark.createDataFrame([(*row, *CLASHING.values()) for row in rows], columns)


@pytest.fixture
def folder(spark, scratch):
    items = [(1, ITEM), (None, ITEM), (2, None), (None, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def apply(spark, stage, docs, folder):
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows = out.collect()
    assert all(row[name] == value for row in rows for name, value in CLASHING.items())
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_quality_judges_each_row(spark, folder):
    good = [(1, OWN[0], "a"), (2, OWN[1], None), (None, OWN[2], "a"), (3, OWN[3], "a"), (3, OWN[3], "a")]
    bad = [(3, "too short", "a"), (None, None, "a"), (4, "", None), (5, "same words " * 2000, "a")]
    got = apply(spark, "quality rules", table(spark, good + bad), folder)
    assert got == sorted((row[:2] for row in good), key=str)


def test_one_near_duplicate_stays(spark, folder):
    rows = [(7, OWN[0], "a"), (2, OWN[0], "b"), (3, OWN[1], "a"), (None, OWN[2], None), (None, None, "a"), (8, None, "a"), (9, "", "a")]
    got = apply(spark, "near duplicates", table(spark, rows), folder)
    assert got == sorted([(2, OWN[0]), (3, OWN[1]), (None, OWN[2]), (8, None)], key=str)


def test_shared_and_missing_ids_leave_one_near_duplicate(spark, folder):
    shared = [(2, OWN[0], "a"), (2, OWN[0], "a"), (2, OWN[0].upper(), "b"), (None, OWN[0], "a"), (5, OWN[0], "a")]
    missing = [(None, OWN[1], "a"), (None, OWN[1], "a"), (None, OWN[1].upper(), "b")]
    got = apply(spark, "near duplicates", table(spark, shared + missing), folder)
    assert [(doc, text.lower()) for doc, text in got] == [(2, OWN[0]), (None, OWN[1])]


def test_repeated_passages_go(spark, folder):
    big = 2**60 + 1
    rows = [(None, f"{PASSAGE} last", "a"), (big, f"{PASSAGE} middle", "a"), (1, f"{PASSAGE} first", "a"), (4, None, "a"), (5, "", "a")]
    got = apply(spark, "repeated passages", table(spark, rows), folder)
    assert got == sorted([(None, "last"), (big, "middle"), (1, f"{PASSAGE} first"), (4, None), (5, "")], key=str)


def test_short_texts_have_no_passages(spark, folder):
    rows = [(1, "one two", "a"), (2, "one two", "a")]
    assert apply(spark, "repeated passages", table(spark, rows), folder) == [row[:2] for row in rows]


def test_contaminated_documents_go(spark, folder):
    rows = [(1, f"{OWN[0]} {ITEM}", "a"), (2, OWN[1], "a"), (None, ITEM, "a"), (None, OWN[2], "a"), (3, None, None)]
    got = apply(spark, "benchmark contamination", table(spark, rows), folder)
    assert got == sorted([(2, OWN[1]), (None, OWN[2]), (3, None)], key=str)


def test_whole_run(spark, folder):
    copied = f"{OWN[1]} {PASSAGE} end"
    rows = [(1, f"{PASSAGE} {OWN[0]}", "a"), (2, copied, "a"), (3, copied, "b"), (4, f"{OWN[2]} {ITEM}", "a"), (5, None, "c")]
    table(spark, rows).write.parquet(os.path.join(folder, "documents.parquet"))
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == {1: rows[0][1], 2: f"{OWN[1]} end"}


def test_no_documents(spark, folder):
    for stage in list(dict(corpus_pipeline.STAGES))[:-1]:
        assert apply(spark, stage, table(spark, []), folder) == []
