"""Reports over the nested article records: flattening, links, authors, shares, threads.

Every function takes the article DataFrame (read with ``ARTICLE_SCHEMA``) and returns a
lazy DataFrame.  Nothing here collects rows to the driver: every count is a grouped
aggregate whose partial step runs before the shuffle, so one hot site or author only adds
one row per input partition to the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressline.functions.records import record_columns, social_leaf_columns
from pressline.functions.social import all_shares_present, record_shares
from pressline.functions.times import parse_instant, utc_date
from pressline.schemas import ARTICLE_FIELDS

LONG_MAX = 9_223_372_036_854_775_807


def published_at() -> Column:
    """The instant of the top-level ``published`` text (NULL when unreadable)."""
    return parse_instant("published")


def flatten_articles(articles: DataFrame) -> DataFrame:
    """One flat row per article record: thread URL, site, author, title, social leaves, text, instant."""
    return articles.select(
        F.col("thread.url").alias("url"),
        F.col("thread.site").alias("domain"),
        "author",
        "title",
        *social_leaf_columns(),
        "text",
        published_at().alias("published_at"),
    )


def article_links(articles: DataFrame) -> DataFrame:
    """One row per outbound link element; a NULL or empty link list gives no row.

    The performance score becomes a 32-bit integer; values outside that range give NULL.
    """
    return articles.select(
        F.col("thread.url").alias("url"),
        F.col("thread.site").alias("domain"),
        F.col("thread.performance_score").try_cast("int").alias("performance_score"),
        "author",
        "title",
        F.explode("external_links").alias("external_link"),
        "text",
        published_at().alias("published_at"),
    )


def unique_author_count(articles: DataFrame) -> DataFrame:
    """Exact number of distinct author values; NULL counts as one value, the empty string as another."""
    has_null = F.coalesce(F.max(F.col("author").isNull().cast("long")), F.lit(0))
    return articles.agg((F.count_distinct("author") + has_null).alias("unique_authors"))


def approx_unique_authors(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL authors (relative standard error ``rsd``)."""
    return articles.agg(F.approx_count_distinct("author", rsd).cast("double").alias("unique_authors_estimate"))


def article_shares(articles: DataFrame, metric: str = "sum") -> DataFrame:
    """Shares per (thread URL, site).

    ``metric="sum"`` adds the six networks' shares of every record, NULL counting as 0.
    ``metric="count"`` counts the records whose six share values are all present, which
    is what the original share report printed under the name ``total_shares``.
    """
    if metric == "sum":
        value = F.sum(record_shares())
    elif metric == "count":
        value = F.sum(F.when(all_shares_present(), F.lit(1)).otherwise(F.lit(0)))
    else:
        raise ValueError(f"metric must be 'sum' or 'count', not {metric!r}")
    return articles.groupBy(F.col("thread.url").alias("url"), F.col("thread.site").alias("domain")).agg(
        value.cast("long").alias("total_shares")
    )


def domain_share_extremes(shares: DataFrame) -> DataFrame:
    """Most and least shared thread of each site, ties to the smallest URL, in one aggregate.

    ``shares`` has ``url, domain, total_shares``.  Rows with a NULL total are ignored, as
    they would otherwise sort first inside the struct.
    """
    valid = shares.where(F.col("total_shares").isNotNull())
    best = F.min(F.struct((-F.col("total_shares")).alias("neg"), F.col("url"), F.col("total_shares")))
    worst = F.min(F.struct(F.col("total_shares"), F.col("url")))
    return valid.groupBy("domain").agg(best.alias("b"), worst.alias("w")).select(
        "domain",
        F.col("b.url").alias("most_popular_article"),
        F.col("b.total_shares").alias("most_popular_article_num_shares"),
        F.col("w.url").alias("least_popular_article"),
        F.col("w.total_shares").alias("least_popular_article_num_shares"),
    )


def crawl_rank_key() -> Column:
    """Sort key putting the latest ``crawled`` instant first and NULL or unreadable last."""
    crawled = parse_instant("crawled")
    return F.coalesce(-F.unix_micros(crawled), F.lit(LONG_MAX))


def current_articles(articles: DataFrame) -> DataFrame:
    """One current record per uuid: the latest crawl; ties by url, then text, NULL first.

    Rows still tied after that go to the smallest remaining record, compared field by
    field in the feed's field order (author first), so the choice never depends on the
    order rows arrive in.

    A single ``min(struct)`` aggregate keeps the choice exact and lets the partial
    aggregate shrink a much re-crawled uuid before the shuffle, instead of sorting all of
    its rows in one window task.
    """
    rec = F.struct(*[F.col(c) for c in ARTICLE_FIELDS])
    best = F.min(F.struct(crawl_rank_key().alias("k"), F.col("url"), F.col("text"), rec.alias("rec")))
    return articles.groupBy("uuid").agg(best.alias("best")).select("best.rec.*")


def article_history(articles: DataFrame, lines: DataFrame) -> DataFrame:
    """Every crawled version of each post, with the time from which and until which it was current.

    ``lines`` holds flat records with ``source_file`` and ``line_no``.  There is one row per uuid
    and ``crawled`` instant; unreadable instants count as one, before all others.  Of several
    records of one instant a line goes before an article row, then the last line by file and
    number, or the smallest article by url, text and the other fields.
    """
    fields = flat_records(articles).columns
    ordered = ["url", "text", *(c for c in fields if c not in ("url", "text"))]
    stored = flat_records(articles).select(F.struct(*ordered).alias("stored"), F.lit(None).alias("line"))
    line = F.struct("source_file", "line_no", F.struct(*ordered).alias("rec"))
    both = stored.unionByName(lines.select(F.lit(None).alias("stored"), line.alias("line")))
    rec = F.coalesce("line.rec", "stored")
    keyed = both.select("*", rec["uuid"].alias("_uuid"), parse_instant(rec["crawled"]).alias("valid_from"))
    versions = keyed.where(F.col("_uuid").isNotNull()).groupBy("_uuid", "valid_from")
    chosen = versions.agg(F.coalesce(F.max("line")["rec"], F.min("stored")).alias("rec"))
    following = F.lead("valid_from").over(Window.partitionBy("_uuid").orderBy(F.asc_nulls_first("valid_from")))
    dated = chosen.withColumn("valid_to", following)
    return dated.select("rec.uuid", "valid_from", "valid_to", *(f"rec.{c}" for c in fields if c != "uuid"))


def flat_records(articles: DataFrame) -> DataFrame:
    """The flat record columns of each article row."""
    return articles.select(*record_columns())


def site_social_totals(current: DataFrame) -> DataFrame:
    """Per site, the summed shares of each network over one current record per article."""
    nets = ["facebook", "gplus", "linkedin", "pinterest", "stumbledupon", "vk"]
    sums = [F.sum(F.coalesce(F.col(f"thread.social.{n}.shares"), F.lit(0))).cast("long").alias(n) for n in nets]
    out = current.groupBy(F.col("thread.site").alias("domain")).agg(F.count(F.lit(1)).alias("articles"), *sums)
    total = sum((F.col(n) for n in nets[1:]), F.col(nets[0]))
    return out.withColumn("total_shares", total)


def site_daily_article_counts(articles: DataFrame) -> DataFrame:
    """Records and distinct articles per (site, UTC publication day)."""
    return articles.groupBy(
        F.col("thread.site").alias("domain"), utc_date(published_at()).alias("day")
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("uuid").alias("articles"))


def author_article_counts(articles: DataFrame) -> DataFrame:
    """Distinct articles and records per (site, author), authors compared exactly."""
    return articles.groupBy(F.col("thread.site").alias("domain"), "author").agg(
        F.count_distinct("uuid").alias("articles"), F.count(F.lit(1)).alias("records")
    )


def thread_post_counts(articles: DataFrame) -> DataFrame:
    """Distinct posts and replies per thread URL, with the thread's (smallest) site."""
    return articles.groupBy(F.col("thread.url").alias("thread_url")).agg(
        F.min("thread.site").alias("domain"),
        F.count_distinct("uuid").alias("posts"),
        F.count_distinct(F.when(F.col("ord_in_thread") > 0, F.col("uuid"))).alias("replies"),
    )


def unparsed_published_dates(articles: DataFrame) -> DataFrame:
    """Records whose ``published`` text is present but cannot be read as an instant."""
    return articles.where(F.col("published").isNotNull() & published_at().isNull()).select("uuid", "published")


def share_quantiles_per_site(articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of record shares per site (rank error about n/accuracy)."""
    q = F.percentile_approx(record_shares(), [0.5, 0.9, 0.99], accuracy)
    return (
        articles.groupBy(F.col("thread.site").alias("domain"))
        .agg(q.alias("q"))
        .select("domain", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def author_activity_by_day(articles: DataFrame) -> DataFrame:
    """Current records per (author, UTC publication day); an unreadable day is a group of its own.

    Of a uuid's rows that tie on crawl, url and text, the one with the smallest author counts,
    then the one with the smallest ``published``.
    """
    best = F.min(F.struct(crawl_rank_key().alias("k"), "url", "text", "author", "published"))
    current = articles.groupBy("uuid").agg(best.alias("best")).select("best.author", "best.published")
    return current.groupBy("author", utc_date(parse_instant("published")).alias("day")).agg(F.count(F.lit(1)).alias("articles"))
