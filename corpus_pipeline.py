"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder), with the documents that the stage before kept, and all
stages but the last return documents of the same columns, further ones unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.llm import decontaminate, quality_rules, sentence_pieces, simhash, substring_dedup
from pressline.llm.common import saved
from pressline.sources.tables import read_table


def _apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that adds columns, which may be named like some that the documents bring."""
    names = [name if name in ("doc_id", "text") else f"input_{name}" for name in docs.columns]
    return step(docs.toDF(*names)).select(names).toDF(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, their host's included.

    Rows that share an id, or have none, are judged one by one.
    """
    row = F.struct("doc_id", F.xxhash64("text", "source").alias("content"))
    keyed = docs.withColumn("judged_row", row)
    kept = quality_rules.assess(keyed, id_col="judged_row").filter("kept").select("judged_row").distinct()
    return keyed.join(kept, "judged_row", "left_semi").drop("judged_row")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id, or any if none has an id.

    Ids may be missing or shared, so every row gets a key of its own.  It is written with the
    documents, as it could come out differently when they are read again.
    """
    rows = saved(docs.withColumn("own_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(rows, id_col="own_row").join(rows.select("own_row", "doc_id"), "own_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "own_row")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.own_row")
    return rows.join(first, "own_row", "left_semi").drop("own_row")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return _apart(docs, substring_dedup.remove_repeats)


def contamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't contaminated by a benchmark item."""
    items = read_table(spark, folder, "benchmark")
    return _apart(docs, lambda renamed: decontaminate.find_contamination(renamed, items).filter("NOT contaminated"))


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document, with the text that they decode to."""
    return sentence_pieces.encode_pieces(docs, decoded=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark contamination", contamination),
    ("piece ids", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
