"""Audit how the filters of a corpus act on one another, for every order they could run in.

Each filter has a table of the ids it fails.  Taking the ids of the filters that ran before away
from such a table (left anti joins) leaves what the filter removes at its place; keeping the ids
that also stand in a table of labels (left semi joins) gives the labelled texts that go with it.
What a filter removes depends on the set of filters before it, not on their order, so five
filters have 80 different removals, which make up all 120 orders.

All joins are on one key, a number of the row, so the tables are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressline.llm.common import saved
from pressline.session import run_dir

#: What a text fails by.  The last filter compares texts, the others look at one text alone.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of its words are different",
    "C": "more than 3 % of its characters are capitals from A to Z",
    "D": "holds one of the characters # $ % & * |",
    "E": "equals the text of a smaller id",
}
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
#: Bytes of a UTF-8 character after its first.
FURTHER = bytes(range(0x80, 0xC0))


def failed_by_itself(text: bytes) -> str:
    """The letters of the filters A to D that a text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 3 * len(text.translate(None, FURTHER)),
        "D": len(text.translate(None, MARKS)) < len(text),
    }
    return "".join(name for name, failed in fails.items() if failed)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(3).to_pylist()
        columns = [pa.array(map(failed_by_itself, texts), pa.string()), pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["row", "id", "part", "failed", "digest"])


def later_copies(rows: DataFrame, key: str = "digest", share: int = 1000) -> DataFrame:
    """The rows whose ``key`` a row with a smaller id has too; rows without an id aren't compared.

    Keys that hold more than one in ``share`` rows are fewer than ``share``; they are broadcast,
    so that no task gets all rows of one.
    """
    groups = rows.groupBy(key).agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    most = rows.count() // share
    large = F.broadcast(groups.filter(F.col("n") > most))
    small = groups.filter(F.col("n") <= most)
    found = rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))
    return found.filter("id > first").select(*rows.columns)


def failing_ids(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> tuple[DataFrame, DataFrame]:
    """All rows, and the stored tables of failing ids, one for each value of ``filter``."""
    chosen = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    rows = saved(chosen.mapInArrow(_measure, "row long, id long, part string, failed string, digest binary"), "filter-audit")
    alone = rows.select("row", "id", "part", F.explode(F.split("failed", "")).alias("filter")).filter("filter <> ''")
    fails = alone.unionByName(later_copies(rows).select("row", "id", "part", F.lit("E").alias("filter")))
    path = run_dir(docs.sparkSession, "filter-audit") + "/failing-ids"
    fails.write.partitionBy("filter").parquet(path)
    return rows, docs.sparkSession.read.schema("row long, id long, part string, filter string").parquet(path)


def removals(counted: DataFrame, fails: DataFrame, filters: str) -> DataFrame:
    """The failing rows in ``counted`` with each set of other filters ``before`` that leaves them."""
    left = counted.withColumn("before", F.lit(""))
    for name in filters:
        with_it = F.concat("before", F.lit(name))
        sets = F.when(F.col("filter") == name, F.array("before")).otherwise(F.array("before", with_it))
        own = fails.filter(F.col("filter") == name).select(F.col("row").alias("failing"))
        left = left.withColumn("before", F.explode(sets)).join(
            own, (F.col("row") == F.col("failing")) & F.col("before").endswith(name), "left_anti"
        )
    return left


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter does at each place of each order, for every part of the corpus.

    One row for each ``part`` (a NULL part is the empty one), ``filter_order`` and ``step``, zeros
    included: texts ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed
    before), ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` (removed
    texts with such a label), and ``shapley``, the filter's removals over all orders.

    A NULL text is an empty one.  Rows are counted one by one, repeated ones too.  A row has a
    label if any row of ``labels`` with its id has it; a row without an id has none, and is no copy.
    """
    spark = docs.sparkSession
    filters = "".join(FILTERS)
    rows, fails = failing_ids(docs, id_col, text_col, part_col)
    counted = fails.withColumn("kind", F.lit("removed"))
    for kind, label in {"good_lost": "quality", "toxic_lost": "toxic"}.items():
        labelled = labels.filter(F.col(label) == 1).select(F.col(id_col).cast("long").alias("id"))
        counted = counted.unionByName(fails.join(labelled, "id", "left_semi").withColumn("kind", F.lit(kind)))
    kinds = ["removed", "good_lost", "toxic_lost"]
    found = removals(counted, fails, filters).groupBy("part", "filter", "before")
    counts = found.agg(*(F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in kinds))

    places = [
        ("".join(order), step, name, "".join(sorted(order[: step - 1])))
        for order in permutations(filters)
        for step, name in enumerate(order, 1)
    ]
    schema = "place int, filter_order string, step int, filter string, before string"
    orders = spark.createDataFrame([(k, *place) for k, place in enumerate(places)], schema)
    parts = rows.groupBy("part").agg(F.count("*").alias("texts"))
    every = parts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(places) - 1)))).join(F.broadcast(orders), "place")
    filled = every.join(counts, ["part", "filter", "before"], "left").fillna(0, kinds)

    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    own = Window.partitionBy("part", "filter")
    return filled.select(
        "part",
        "filter_order",
        "step",
        (F.col("texts") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.max(F.when(F.col("step") == 1, F.col("removed"))).over(own) - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("step") == len(filters), F.col("removed"))).over(own).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(own).alias("shapley"),
    )
