"""Web archives (WARC): write pages as records, and read these or other archives back.

Writing uses Spark's text files with the record's end mark as line separator, so archives are
plain WARC files that Spark commits.  Reading splits the files at every record mark.  A mark may
also stand inside a page, with what looks like a header behind it, so the split alone proves
nothing.  Each piece states where its record would end.  Starting from the beginning of the
file and jumping along these ends, by doubled steps, reaches the true records and no others.

How the pieces are numbered depends on how Spark splits the files, which can differ from one job to
the next.  So whatever needs the pieces twice takes them from one saved copy.
"""

from __future__ import annotations

from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.llm.common import saved

#: What a record of version 1.0 or 1.1 begins with.
MARK = "WARC/1."
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_pages(pages: DataFrame, id_col: str, html_col: str, least_bytes: int) -> DataFrame:
    """(page, payload, refers_to) of every payload that a page with a smaller id has too.

    ``payload`` is a short hash of the digest for pages that share an id, and else NULL.  Such rows are
    small, so that Spark can send them to the pages, where there are few, and need not move the pages.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    keyed = pages.filter(F.octet_length(html) >= least_bytes).select(F.col(id_col).alias("page"), _digest(html).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    shared = pages.groupBy(F.col(id_col).alias("page")).agg(F.count("*").alias("same_id")).filter("same_id > 1")
    later = keyed.join(first, "digest").filter("page <> refers_to").join(shared, "page", "left")
    return later.select("page", F.when(F.col("same_id") > 1, F.xxhash64("digest")).alias("payload"), "refers_to").distinct()


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is
    a response and the others are revisits that refer to it and store no payload.  A NULL page
    has an empty payload.  Pages that share an id each get a record.  ``date`` is the capture date of all records.
    """
    repeats = saved(repeated_pages(pages, id_col, html_col, least_bytes), "warc-repeats")
    html = F.coalesce(html_col, F.lit(""))
    chosen = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), html.alias("html"), _digest(html).alias("digest"))
    own = (chosen["page"] == repeats["page"]) & F.coalesce(F.xxhash64(chosen["digest"]) == repeats["payload"], F.lit(True))
    joined = chosen.join(repeats, own, "left").drop(repeats["page"])
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP), "html"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    fields = F.concat(
        F.lit("WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.format_string("\r\nWARC-Record-ID: <urn:page:%d>\r\n", "page"),
        F.lit(f"WARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest", F.lit("\r\n")),
        F.when(revisit, F.format_string(f"WARC-Refers-To: <urn:page:%d>\r\nWARC-Profile: {PROFILE}\r\n", "refers_to")).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.format_string("Content-Length: %d", F.octet_length(block)),
    )
    joined.select(F.concat(F.lit(MARK + "1\r\n"), fields, F.lit(END), block)).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """What stands between the record marks of all files, with its place in reading order.

    ``piece`` orders the pieces of a block of a file, ``block`` the blocks.
    """
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"),
        F.col("value").alias("body"),
    )


def reachable(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which records the chain of record ends reaches from the first one.

    ``begins`` is sorted.  Each round doubles the jumps: what is reached so far passes its mark on
    over all steps up to the present length at once.
    """
    count = len(begins)
    jump = np.searchsorted(begins, ends)
    jump = np.append(np.where((jump < count) & (begins[np.minimum(jump, count - 1)] == ends), jump, count), count)
    live = np.zeros(count + 1, bool)
    live[:1] = True
    while (jump[:-1] < count).any():
        live[jump[live]] = True
        jump = jump[jump]
    return live[:-1]


_KEPT = (
    "file string, piece long, type string, uri string, url string, refers_to_uri string, stated_digest string,"
    " digest string, payload_bytes long, record long, parts int"
)


def _chained(pieces: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one file that belong to records, each with the piece that begins its record."""
    pieces = pieces.sort_values(["block", "piece"], ignore_index=True)
    ends = np.cumsum(pieces["size"].to_numpy() + len(MARK))
    begins = ends - pieces["size"].to_numpy()  # of what follows the mark
    real = np.flatnonzero(pieces["length"].to_numpy() >= 0)
    stated = begins[real] + pieces["head"].to_numpy()[real] + pieces["length"].to_numpy()[real] + len(END) + len(MARK)
    live = real[reachable(begins[real], stated)] if len(real) else real
    owner = np.searchsorted(live, np.arange(len(pieces)), side="right") - 1
    kept = pieces[owner >= 0].copy()
    kept["record"] = pieces["piece"].to_numpy()[live][owner[owner >= 0]]
    kept["parts"] = np.bincount(owner[owner >= 0], minlength=len(live))[owner[owner >= 0]]
    return kept.drop(columns=["block", "size", "head", "length"])


def _parsed(body: Column) -> dict[str, Column]:
    """Header fields of a piece.  ``length`` is -1 unless it begins like a record.

    ``payload`` is what follows the HTTP header, without the record's end mark.
    """
    head = F.instr(body, END).cast("long")
    header = F.substring_index(body, END, 1)

    def field(name: str, pattern: str = "([^\r]*)") -> Column:
        found = F.regexp_extract(header, f"(?:^|\r\n)(?i:{name}): *{pattern}", 1)
        return F.when(found != "", found)

    return {
        "head": F.octet_length(header) + len(END),
        "length": F.when((head > 0) & body.rlike("^[01]\r\n"), F.coalesce(field("Content-Length", r"(\d{1,18})\s*(?:\r|$)").cast("long"), F.lit(-1))).otherwise(-1),
        "type": field("WARC-Type"),
        "uri": field("WARC-Record-ID", "<?([^\r>]*)"),
        "url": field("WARC-Target-URI"),
        "refers_to_uri": field("WARC-Refers-To", "<?([^\r>]*)"),
        "stated_digest": field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})"),
    }


def _payload(body: Column) -> Column:
    """The page in a whole record: after the WARC and HTTP headers, before the end mark."""
    content = F.substr(body, F.instr(body, END) + len(END))
    page = F.substr(content, F.instr(content, END) + len(END))
    return F.substr(page, F.lit(1), F.char_length(page) - len(END))


def _index(pieces: DataFrame) -> DataFrame:
    """The pieces that belong to records, without their bodies.  A file's chain is followed in one task."""
    body = F.col("body")
    page = F.when(F.col("type") == "response", _payload(body))
    measured = (
        pieces.withColumns(_parsed(body) | {"size": F.octet_length(body)})
        .withColumns({"digest": _digest(page), "payload_bytes": F.octet_length(page).cast("long")})
        .drop("body")
    )
    return saved(measured.groupBy("file").applyInPandas(_chained, _KEPT), "warc-index")


def _cut(kept: DataFrame) -> DataFrame:
    """The pieces of records that were cut.

    They are few, and as a table of their own Spark knows it, and need not shuffle all pieces.
    """
    return saved(kept.filter("parts > 1").select("file", "piece", "record"), "warc-cut-records")


def _page_id(uri: str) -> Column:
    return F.regexp_extract(uri, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def read_archive(spark: SparkSession, path: str, with_html: bool = False) -> DataFrame:
    """One row per record: type, ids, ``url``, digests and size of the payload.

    ``uri`` and ``refers_to_uri`` are the ids as they stand in the archive; ``record_id`` and
    ``refers_to`` are the page ids in them, NULL in archives that were written elsewhere.
    ``digest`` is computed from the payload that was read; other records than responses have that of
    their header.  ``payload_bytes`` of a revisit is the size of the payload it refers to.  With
    ``with_html`` there is a column ``html`` too, NULL for other records than responses.
    """
    pieces = saved(_pieces(spark, path), "warc-pieces") if with_html else _pieces(spark, path)
    kept = _index(pieces)
    cut = _cut(kept)
    if not with_html:
        # A payload with record marks in it was cut into several pieces.  Files that have one are read again.
        files = [unquote(row["file"]) for row in cut.select("file").distinct().collect()]
        if files:
            pieces = saved(_pieces(spark, files), "warc-cut-files")
            again = _index(pieces)
            kept = kept.join(cut.select("file").distinct(), "file", "left_anti").unionByName(again)
            cut = _cut(again)
    record = ["file", "record"]
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "piece", "body"))), lambda p: p["body"]), MARK)
    whole = pieces.join(cut.select("piece", "record"), "piece").groupBy(*record).agg(_payload(joined).alias("page"))
    mended = whole.select(*record, _digest(F.col("page")).alias("d"), F.octet_length("page").cast("long").alias("n"))
    records = kept.filter("piece = record").join(mended, record, "left")
    response = F.col("type") == "response"
    records = records.withColumns(
        {
            "digest": F.when(response, F.coalesce("d", "digest")).otherwise(F.col("stated_digest")),
            "payload_bytes": F.when(response, F.coalesce("n", "payload_bytes")),
            "record_id": _page_id("uri"),
            "refers_to": _page_id("refers_to_uri"),
        }
    )
    # Pages that share an id are told apart by their digests.
    sizes = records.filter(response).select(F.col("uri").alias("refers_to_uri"), "digest", F.col("payload_bytes").alias("size"))
    visits = records.filter("type = 'revisit'").join(sizes.dropDuplicates(["refers_to_uri", "digest"]), ["refers_to_uri", "digest"], "left")
    columns = ["record_id", "type", "url", "refers_to", "digest", "payload_bytes", "uri", "refers_to_uri"]
    found = records.filter("type <> 'revisit'").select(*record, *columns).union(
        visits.withColumn("payload_bytes", F.col("size")).select(*record, *columns)
    )
    if not with_html:
        return found.drop(*record)
    alone = pieces.join(kept.filter("parts = 1 AND type = 'response'").select("piece", "record"), "piece")
    alone = alone.select(*record, _payload(F.col("body")).alias("html"))
    return found.join(alone.union(whole), record, "left").drop(*record)
