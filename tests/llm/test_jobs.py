"""The digests and folds that the ready-to-run jobs report."""

import hashlib
import os
import zlib

import pytest
from tokenizers import Tokenizer

from pressline.llm import jobs

PASSAGE = [f"w{k}" for k in range(30)]
# Documents made up for the test: two share a passage, and one holds two benchmark items.
TEXTS = {
    1: "Alpha\t" + " ".join(PASSAGE) + "  omega\n", 2: "beta " + " ".join(PASSAGE) + " end", 3: None, 4: "",
    10: "one two three. " + " ".join(PASSAGE[:13]),
}
ITEMS = {7: "One TWO three", 12: " ".join(PASSAGE[:13]), 100: "never met", 5: None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "s") for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_contamination_names_the_items(spark, folder):
    rows = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folder).collect()}
    found = {1: "12", 2: "12", 3: "", 4: "", 10: "12,7"}
    assert {i: (r.n_items, r.items_sha256) for i, r in rows.items()} == {i: (len([x for x in names.split(",") if x]), sha(names)) for i, names in found.items()}
    assert (rows[10].n_words, rows[10].n_hit, rows[10].contaminated) == (16, 16, True)


def test_kept_words_are_digested_with_single_blanks(spark, folder):
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, folder).collect()}
    kept = {i: " ".join((text or "").split()) for i, text in TEXTS.items()} | {2: "beta end"}
    removed = {2: 30}
    assert rows == {i: (len((text or "").split()), removed.get(i, 0), sha(kept[i])) for i, text in TEXTS.items()}


def test_token_checksums_cover_the_end_of_each_document(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, {}
    for i, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = (start, len(ids), zlib.crc32(b"".join(k.to_bytes(4, "little") for k in ids)))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.token_id_files(spark, folder).collect()} == expected


def test_held_out_documents_come_from_the_checksum_of_their_id(spark, folder):
    rows = jobs.document_likelihood(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
