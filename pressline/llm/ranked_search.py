"""Ranked search for many queries at once, doing what they have in common once.

A document's score for a query is a sum over the query's terms, so a sum over terms that
several queries share serves them all.  Shared sets of terms are mined pair by pair: the two
parts that most queries have together become a new part, again and again.  That gives a graph
of sums.  For some hundred documents at a time every part is added up once, and each query
then adds the few parts that are left of it.

The documents are read once for each block of queries, to count the terms that the block asks
for; the scores are made from these counts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressline.llm.common import Sent, saved

#: Letters, digits and all that isn't ASCII make up terms; only A to Z are put in lower case.
FOLD = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
CELLS = 4_000_000


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def shared_sums(queries: list[set[int]], parts: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Sums of two parts that several queries need, and the parts that each query is left with.

    Parts are numbered: first the ``parts`` given ones, then each sum as it is made.
    """
    left = [set(query) for query in queries]
    users: dict[tuple[int, int], set[int]] = defaultdict(set)
    for query, own in enumerate(left):
        for pair in combinations(sorted(own), 2):
            users[pair].add(query)
    waiting = [(-len(having), pair) for pair, having in users.items() if len(having) > 1]
    heapq.heapify(waiting)
    sums: list[tuple[int, int]] = []
    while waiting:
        count, pair = heapq.heappop(waiting)
        having = users[pair]
        if len(having) != -count:  # some of them were given another sum since
            if len(having) > 1:
                heapq.heappush(waiting, (-len(having), pair))
            continue
        made = parts + len(sums)
        sums.append(pair)
        gained = set()
        for query in list(having):
            left[query] -= {*pair}
            for other in left[query]:
                for part in pair:
                    users[min(part, other), max(part, other)].discard(query)
                users[other, made].add(query)
                gained.add((other, made))
            left[query].add(made)
        having.clear()
        for new in gained:
            if len(users[new]) > 1:
                heapq.heappush(waiting, (-len(users[new]), new))
    return sums, [sorted(own) for own in left]


class Block:
    """Some queries, the terms they ask for and the graph of their sums."""

    def __init__(self, texts: list[bytes | None]):
        asked = [Counter(terms(text)) for text in texts]
        self.numbers = {term: k for k, term in enumerate(sorted(set().union(*asked)))}
        #: A term that a query repeats is a part of its own, worth a multiple of the term.
        found = sorted({(self.numbers[term], times) for query in asked for term, times in query.items()})
        place = {part: k for k, part in enumerate(found)}
        self.part_terms, self.part_times = np.array(found, np.int64).reshape(-1, 2).T
        self.sums, self.left = shared_sums([{place[self.numbers[term], times] for term, times in query.items()} for query in asked], len(found))

    def scores(self, term: np.ndarray, doc: np.ndarray, worth: np.ndarray, docs: int) -> np.ndarray:
        """Scores of all queries (rows) for ``docs`` documents, from what each term is worth in each."""
        single = np.zeros((len(self.numbers), docs), np.int64)
        single[term, doc] = worth
        parts = np.empty((len(self.part_terms) + len(self.sums), docs), np.int64)
        parts[: len(self.part_terms)] = single[self.part_terms] * self.part_times[:, None]
        for k, (one, other) in enumerate(self.sums, len(self.part_terms)):
            np.add(parts[one], parts[other], out=parts[k])
        return np.stack([parts[own].sum(axis=0) for own in self.left])


def _search_block(docs: DataFrame, block: Block, names: list[int], top: int) -> DataFrame:
    """The ``top`` documents of each query by its number: ``query``, ``place``, ``id``, ``score``."""
    spark = docs.sparkSession
    numbers = Sent(spark, block.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = numbers.value
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                sizes.append(len(words))
                found.append(Counter(map(own.__getitem__, filter(own.__contains__, words))))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array([x for one in found for x in side(one)], pa.int32())) for side in (Counter.keys, Counter.values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "times"])

    counted = saved(docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>"), "search-terms")
    filled, total = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(block.numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    sent = Sent(spark, (block, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of every few hundred; their best are found afterwards."""
        own, weight = sent.value
        step = max(CELLS // (len(own.part_terms) + len(own.sums) + 1), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                part = part.take(pc.sort_indices(part.column(0)))  # rows without an id come last
                term = part.column(2).flatten().to_numpy()
                times = part.column(3).flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths())
                length = 25 + 75 * part.column(1).to_numpy() * filled // total
                worth = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
                scores = own.scores(term, doc, worth, part.num_rows)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                score = np.take_along_axis(scores, best, axis=1)
                query, place = np.nonzero(score > 0)
                columns = [pa.array(query, pa.int32()), part.column(0).take(pa.array(best[query, place])), pa.array(score[query, place])]
                yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    found = counted.filter(F.size("terms") > 0).mapInArrow(rank, "query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    items = spark.createDataFrame(list(enumerate(names)), "query int, item_id long")
    return best.join(F.broadcast(items), "query").select("item_id", "rank", F.col("id"), "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block: int = 1000,
) -> DataFrame:
    """The ``top`` best documents of every query: ``item_id``, ``rank``, the document's id and ``score``.

    A term counts for more the fewer documents hold it, and for less the longer the document is.
    Documents without any term of the query aren't listed, so a query can have fewer rows or none.
    Equal scores are ordered by id.  NULL texts have no terms.  Of queries that are repeated in id and
    text one is answered; documents are ranked row by row, those without an id after their equals.

    The queries are taken in blocks of ``block``, each of which reads the documents once.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long"), F.col(query_text_col).cast("string").cast("binary")).distinct()
    found = None
    for some in batched(asked.toLocalIterator(), block):
        ids, texts = zip(*some, strict=True)
        own = Block([bytes(text) if text is not None else None for text in texts])
        if own.numbers:
            best = _search_block(chosen, own, list(ids), top)
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, rank int, id long, score long")
    return found.withColumnRenamed("id", id_col)
