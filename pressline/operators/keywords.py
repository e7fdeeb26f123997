"""The words that set each article's text apart from the rest of the collection."""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressline.functions.sentiment import words_of
from pressline.operators.news import crawl_rank_key

# Workers get this module's functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A word is common if at least one text in so many has it.  The number of common words depends
#: on the length of the texts (at most so many times their distinct words), not on how many there are.
COMMON_SHARE = 1000


def _candidates(total: int, common: dict[str, int], k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A step that keeps the words of each text that can be among its ``k`` best.

    The score of a common word is known here.  Any other word is in 1 to ``total / COMMON_SHARE``
    texts, which bounds its score.  Words stay unless ``k`` others are sure to score higher.
    """
    weights = {word: (math.log(total / texts),) * 2 for word, texts in common.items()}
    other = (math.log(COMMON_SHARE), math.log(max(total, 1)))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for uuid, words in zip(batch["uuid"], batch["words"]):
                bounds = [(word, times, *weights.get(word, other)) for word, times in Counter(words.split(" ")).items()]
                sure = heapq.nlargest(max(k, 1), (times * least for _, times, least, _ in bounds))[-1]
                rows += [(uuid, word, times) for word, times, _, most in bounds if times * most >= sure - 1e-8 or len(bounds) <= k]
            yield pd.DataFrame(rows, columns=["uuid", "word", "times"])

    return keep


def article_keywords(articles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words with the highest ``score`` of each uuid's current text.

    A word's score is its count in the text times ln(texts / texts that have it), so a word of
    every text scores 0.  Scores that agree to 9 decimals are ordered by word.  A text without
    a word gives no row.  Only words that can be among the ``k`` best leave their text's task.
    """
    current = articles.groupBy("uuid").agg(F.min(F.struct(crawl_rank_key().alias("k"), "url", "text")).alias("best"))
    texts = current.select("uuid", words_of("best.text").alias("words")).where(F.size("words") > 0)
    spread = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    size = texts.agg(F.count(F.lit(1)).alias("total"))
    common = spread.join(F.broadcast(size), F.col("texts") * COMMON_SHARE >= F.col("total")).select("word", "texts")
    known = {row["word"]: row["texts"] for row in common.union(size.select(F.lit(None), "total")).collect()}
    total = known.pop(None)

    joined = texts.select("uuid", F.concat_ws(" ", "words").alias("words"))
    counts = joined.mapInPandas(_candidates(total, known, k), "uuid string, word string, times long")
    scored = counts.join(spread, "word").withColumn("score", F.col("times") * F.ln(F.lit(total) / F.col("texts")))
    best_first = Window.partitionBy("uuid").orderBy(F.desc(F.round("score", 9)), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= k)
    return ranked.select("uuid", "rank", "word", "score")
