import hashlib

import numpy as np

from pressline.llm import warc

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
# Pages made up for the test; some carry record marks and end marks.
PAGES = [
    (1, "http://a/x y", "<p>" + "long page é " * 20), (2, None, None), (3, "http://b", ""), (4, "u\r\nWARC-Type: z", "<p>" + "long page é " * 20),
    (5, "u", "short"), (6, "u", "short"), (7, "u", "a" + FAKE + "b" * 100), (8, "u", FAKE * 3), (9, "u", "\r\n\r\n" * 30 + "WARC/1.1\r\n"),
    (10, "u", "WARC/1.1\r\nContent-Length: 99999999999999999999\r\n\r\n"), (11, "u", FAKE * 3), (12, "u", "x" * 300_000), (13, "u", "\r\n"),
]


def test_chain_passes_over_marks_inside_records():
    begins = np.array([0, 10, 14, 30, 31, 50])
    assert warc.reachable(begins, np.array([10, 30, 31, 50, 50, 60])).tolist() == [True, True, False, True, False, True]
    assert warc.reachable(begins, np.array([11, 30, 31, 50, 50, 60])).tolist() == [True] + [False] * 5


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, type string").repartition(3)
    warc.write_archive(pages, scratch + "/archive")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in ("700", "64m"):  # records lie across the blocks that tasks read
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        rows = {r.record_id: r for r in warc.read_archive(spark, scratch + "/archive", with_html=True).collect()}
        assert sorted(rows) == [p[0] for p in PAGES]
        for page, url, html in PAGES:
            row, payload = rows[page], (html or "").encode()
            assert (row.payload_bytes, row.digest) == (len(payload), hashlib.sha256(payload).hexdigest()), page
            assert (row.type, row.refers_to) == (("revisit", {4: 1, 11: 8}[page]) if page in (4, 11) else ("response", None))
            assert row.html == (None if page in (4, 11) else html or "")
        assert warc.read_archive(spark, scratch + "/archive").count() == len(PAGES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_pages_that_share_an_id_keep_their_payloads(spark, scratch):
    long = ["a" * 150, "b" * 150, "c" * 150]
    pages = [(1, long[0]), (2, long[0]), (2, long[1]), (2, "short"), (3, long[1]), (3, long[1]), (4, long[2])]
    warc.write_archive(spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string"), scratch + "/same")
    rows = warc.read_archive(spark, scratch + "/same").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((r.record_id, r.digest, r.payload_bytes) for r in rows) == sorted((i, sha(html), len(html)) for i, html in pages)
    assert sorted((r.record_id, r.refers_to) for r in rows if r.type == "revisit") == [(2, 1), (3, 2), (3, 2)]


def test_splits_may_change_between_the_reads(spark, scratch, monkeypatch):
    marked = [(k, "u", f"{k} " + FAKE * 3 + "x" * (k % 900)) for k in range(300)] + [(k, "u", f"plain {k} " * 40) for k in range(300, 400)]
    warc.write_archive(spark.createDataFrame(marked, "page_id long, url string, html string").repartition(3), scratch + "/cut")
    before, sizes, read = spark.conf.get("spark.sql.files.maxPartitionBytes"), iter(["900", "64m", "3000", "20000"] * 9), warc.saved

    def saved(df, job):
        found = read(df, job)
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        return found

    monkeypatch.setattr(warc, "saved", saved)
    try:
        for with_html in (False, True):
            rows = {r.record_id: r for r in warc.read_archive(spark, scratch + "/cut", with_html).collect()}
            assert len(rows) == len(marked)
            for page, _, html in marked:
                assert rows[page].digest == hashlib.sha256(html.encode()).hexdigest()
                assert not with_html or rows[page].html == html
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archives_of_others(spark, scratch):
    """Version 1.0, record ids that are no page ids, and other kinds of records."""
    http = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    blocks = [("warcinfo", "software: x\r\n"), ("request", "GET / HTTP/1.0\r\n\r\n"), ("response", http + "<p>é</p>"), ("response", http)]
    with open(scratch + "/others.warc", "wb") as file:
        for k, (kind, block) in enumerate(blocks):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:0-{k}>\r\nContent-Length: {len(block.encode())}\r\n\r\n"
            file.write((head + block + "\r\n\r\n").encode())
    rows = warc.read_archive(spark, scratch + "/others.warc", with_html=True).collect()
    got = sorted((r.uri, r.type, r.record_id, r.payload_bytes, r.html) for r in rows)
    assert got == [
        ("urn:uuid:0-0", "warcinfo", None, None, None), ("urn:uuid:0-1", "request", None, None, None),
        ("urn:uuid:0-2", "response", None, 9, "<p>é</p>"), ("urn:uuid:0-3", "response", None, 0, ""),
    ]


def test_empty_table(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/none")
    assert warc.read_archive(spark, scratch + "/none").count() == 0
