"""A tone model checked on every labelled text: each is predicted from all the others.

The model is naive Bayes over the distinct words and word pairs of a text.  Its counts are plain
sums over the texts, so a text is left out by taking its own share off them.  Every text is
thus tested on a model that has never seen it, from one pass over the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressline.functions.sentiment import words_of


def _terms(text: str) -> Column:
    """Distinct words and pairs of neighbouring words."""
    words = words_of(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def left_out_labels(labelled: DataFrame, prior: float = 0.5) -> DataFrame:
    """``text_id, label, predicted``, one row per ``text_id``, whose rows are copies of one text.

    ``predicted`` is the likeliest label by the other texts; ties go to the last label by name.  A
    text without words gets the most frequent label, and a text without others gets NULL.
    ``prior`` is added to each count.  The driver holds one number per label.
    """
    texts = labelled.dropDuplicates(["text_id"]).select("text_id", "label", "text")
    sizes = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    if not sizes:
        return texts.select("text_id", "label", F.lit(None).cast("string").alias("predicted"))
    own = {name: (F.col("label") == name).cast("long") for name in sizes}
    column = {name: f"n{number}" for number, name in enumerate(sizes)}

    terms = texts.select("text_id", "label", F.explode(_terms("text")).alias("term"))
    counts = terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("texts"), *(F.sum(own[name]).alias(column[name]) for name in sizes)
    )
    shared = terms.join(counts.where("texts > 1"), "term")
    gains = shared.groupBy("text_id").agg(
        *(
            F.sum(F.ln((F.col(column[name]) - own[name] + prior) / (size - own[name] + 2 * prior))).alias(column[name])
            for name, size in sizes.items()
        )
    )
    options = [
        F.when(
            size - own[name] > 0,
            F.struct(
                F.round(F.ln(size - own[name]) + F.coalesce(column[name], F.lit(0.0)), 9).alias("score"),
                F.lit(name).alias("name"),
            ),
        )
        for name, size in sizes.items()
    ]
    judged = texts.select("text_id", "label").join(gains, "text_id", "left")
    return judged.select("text_id", "label", F.array_max(F.array(*options))["name"].alias("predicted"))


def label_accuracy(judged: DataFrame) -> DataFrame:
    """One row: the number of ``texts`` and the share whose predicted label is their own."""
    right = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).cast("double")
    return judged.agg(F.count(F.lit(1)).alias("texts"), F.avg(right).alias("accuracy"))
