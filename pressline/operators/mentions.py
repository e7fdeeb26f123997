"""Entity mention reports: counts per name, merged surname credit, co-occurrence, label mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressline.functions.times import utc_date
from pressline.operators.news import published_at

ENTITY_CLASSES = ("persons", "locations", "organizations")


def entity_mention_counts(articles: DataFrame, entity: str = "persons", name_col: str = "person") -> DataFrame:
    """Count the elements of ``entities.<entity>`` per name, exactly as written.

    Elements are counted, not articles, and repeated rows count again.  A NULL name and a
    NULL element fall into one NULL group; a NULL list contributes nothing.
    """
    if entity not in ENTITY_CLASSES:
        raise ValueError(f"entity must be one of {ENTITY_CLASSES}")
    return (
        articles.select(F.explode(f"entities.{entity}").alias("e"))
        .groupBy(F.col("e.name").alias(name_col))
        .agg(F.count(F.lit(1)).alias("mentioned_count"))
    )


def ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with their 1-based ``rank``.

    The limit runs as a top-k (``TakeOrderedAndProject``), so only ``n`` rows per
    partition reach the final single-partition numbering.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def merged_mention_counts(counts: DataFrame, name_col: str = "person") -> DataFrame:
    """Credit each bare surname's count to the most mentioned full name with that surname.

    A name is *full* when it has a space; its surname is everything after the first space.
    For each full name the total is its count plus the count of the bare name equal to its
    surname.  Per surname only the full name with the highest total is kept (ties to the
    name that sorts last).  Bare names without a full form and NULL are dropped.

    Full and bare names meet in one aggregate keyed by the surname, so no join is needed:
    within a surname every full name gets the same bare count, so the best total is the
    best own count.
    """
    name = F.col(name_col)
    pos = F.instr(name, " ")
    full = pos > 0
    surname = name.substr(pos + 1, F.length(name))
    key = F.when(full, surname).otherwise(name)
    grouped = (
        counts.where(name.isNotNull())
        .withColumn("_key", key)
        .groupBy("_key")
        .agg(
            F.sum(F.when(~full, F.col("mentioned_count"))).alias("_bare"),
            F.max(F.when(full, F.struct(F.col("mentioned_count").alias("c"), name.alias("n")))).alias("_best"),
        )
    )
    return grouped.where(F.col("_best").isNotNull()).select(
        F.col("_best.n").alias(name_col),
        (F.col("_best.c") + F.coalesce(F.col("_bare"), F.lit(0))).alias("total_mentions"),
    )


def person_sentiment(articles: DataFrame) -> DataFrame:
    """Per non-NULL person name: mentions, positive and negative labels and the mean label score."""
    e = articles.select(F.explode("entities.persons").alias("e")).where(F.col("e.name").isNotNull())
    s = F.col("e.sentiment")
    out = e.groupBy(F.col("e.name").alias("person")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(F.when(s == "positive", 1).otherwise(0)).cast("long").alias("positive"),
        F.sum(F.when(s == "negative", 1).otherwise(0)).cast("long").alias("negative"),
    )
    return out.withColumn("mean_score", (F.col("positive") - F.col("negative")) / F.col("mentions"))


def person_cooccurrence_pairs(articles: DataFrame) -> DataFrame:
    """Number of articles (uuids) that mention both names of a pair, ``person_a < person_b``.

    Each article's distinct names are gathered into one sorted array (bounded by the
    article's own entity lists, and deduplicated per input partition before the shuffle)
    and its pairs are generated in place with higher-order functions.
    """
    names = (
        articles.select("uuid", F.explode("entities.persons.name").alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("uuid")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.size("names") >= 2)
    )
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("names") - 2),
            lambda i: F.transform(
                F.slice(F.col("names"), i + 2, F.size("names") - i - 1),
                lambda b: F.struct(F.get(F.col("names"), i).alias("a"), b.alias("b")),
            ),
        )
    )
    return (
        names.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("person_a"), F.col("p.b").alias("person_b"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def person_mention_trends(articles: DataFrame) -> DataFrame:
    """Per person and UTC publication day: articles, the mean of the week before and the rise over it.

    Mean and rise are NULL while the week before is not covered by any articles.  A person adds at
    most one row per day to the window.
    """
    dated = articles.withColumn("day", utc_date(published_at())).where("day IS NOT NULL")
    first = dated.agg(F.min("day").alias("day")).first()["day"]
    names = dated.select("uuid", "day", F.explode("entities.persons").alias("person")).select("uuid", "day", "person.name")
    daily = names.where("name IS NOT NULL").distinct().groupBy("name", "day").agg(F.count(F.lit(1)).alias("articles"))
    week = Window.partitionBy("name").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    mean = F.when(F.datediff("day", F.lit(first).cast("date")) >= 7, F.coalesce(F.sum("articles").over(week), F.lit(0)) / 7)
    trends = daily.withColumn("week_mean", mean).withColumn("rise", F.col("articles") - F.col("week_mean"))
    return trends.select(F.col("name").alias("person"), "day", "articles", "week_mean", "rise").orderBy(
        "day", F.desc_nulls_last("rise"), "person"
    )
