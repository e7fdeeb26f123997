"""News-article reports over ``<folder>/articles.parquet`` and ``sentiment_lexicon.parquet``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.operators import keywords, links, mentions, news, sentiment, tone_model
from pressline.operators.graph import pagerank, weighted_edges
from pressline.operators.polarity_model import apply_polarity_model, lexicon_labels, stored_features, train_polarity_model
from pressline.sources.tables import read_articles, read_lexicon, read_table


def flatten_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per article record."""
    return news.flatten_articles(read_articles(spark, folder))


def article_links(spark: SparkSession, folder: str) -> DataFrame:
    """One row per outbound link element with the article's flat fields."""
    return news.article_links(read_articles(spark, folder))


def unique_author_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct author values (NULL and empty are values)."""
    return news.unique_author_count(read_articles(spark, folder))


def author_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per author and publication day."""
    return news.author_activity_by_day(read_articles(spark, folder))


def site_link_host_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sites by the number of link hosts they share."""
    return links.site_link_host_overlap(read_articles(spark, folder))


def link_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Which site linked to each page first, and how soon the next followed."""
    return links.link_spread(read_articles(spark, folder))


def person_mention_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose mentions rise above the week before."""
    return mentions.person_mention_trends(read_articles(spark, folder))


def approx_unique_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct non-NULL authors."""
    return news.approx_unique_authors(read_articles(spark, folder))


def person_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per person name, highest first."""
    counts = mentions.entity_mention_counts(read_articles(spark, folder), "persons", "person")
    return counts.orderBy(F.desc("mentioned_count"), F.asc_nulls_first("person"))


def location_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per location name."""
    return mentions.entity_mention_counts(read_articles(spark, folder), "locations", "location")


def organization_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per organization name."""
    return mentions.entity_mention_counts(read_articles(spark, folder), "organizations", "organization")


def top_mentioned_persons(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned person names with their rank."""
    return _top_persons(read_articles(spark, folder), n)


def _top_persons(articles: DataFrame, n: int) -> DataFrame:
    counts = mentions.entity_mention_counts(articles, "persons", "person")
    return mentions.ranked(counts, [F.desc("mentioned_count"), F.asc_nulls_first("person")], n)


def merged_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Person mentions with bare surnames credited to their top full name."""
    counts = mentions.entity_mention_counts(read_articles(spark, folder), "persons", "person")
    return mentions.merged_mention_counts(counts).orderBy(F.desc("total_mentions"), F.desc("person"))


def top_merged_mentions(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` highest merged mention totals with their rank."""
    return _top_merged(read_articles(spark, folder), n)


def _top_merged(articles: DataFrame, n: int) -> DataFrame:
    counts = mentions.entity_mention_counts(articles, "persons", "person")
    merged = mentions.merged_mention_counts(counts)
    return mentions.ranked(merged, [F.desc("total_mentions"), F.desc("person")], n)


def person_cooccurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Articles mentioning each pair of person names together."""
    return mentions.person_cooccurrence_pairs(read_articles(spark, folder))


def person_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Label mix and mean label score per person name."""
    return mentions.person_sentiment(read_articles(spark, folder))


def external_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Link elements per (link host, news site), most links first."""
    counts = links.external_link_counts(read_articles(spark, folder))
    return counts.orderBy(F.desc("num_links"), F.asc("external_website"), F.asc("news_website"))


def top_external_link_pairs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` (host, site) pairs with the most links, with their rank."""
    return _top_link_pairs(read_articles(spark, folder), n)


def _top_link_pairs(articles: DataFrame, n: int) -> DataFrame:
    counts = links.external_link_counts(articles)
    order = [F.desc("num_links"), F.asc_nulls_first("external_website"), F.asc_nulls_first("news_website")]
    return mentions.ranked(counts, order, n)


def top_link_hosts_per_site(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each site's ``k`` most linked hosts."""
    return links.top_link_hosts_per_site(links.external_link_counts(read_articles(spark, folder)), k)


def approx_link_hosts_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts each site links to."""
    return links.approx_link_hosts_per_site(read_articles(spark, folder))


def article_shares_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total shares per (thread URL, site), six networks added with NULL as 0."""
    return news.article_shares(read_articles(spark, folder), "sum")


def article_shares_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (thread URL, site) with all six share counts present."""
    return news.article_shares(read_articles(spark, folder), "count")


def domain_share_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Most and least shared thread of each site."""
    return news.domain_share_extremes(news.article_shares(read_articles(spark, folder), "sum"))


def share_quantiles_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of record shares per site."""
    return news.share_quantiles_per_site(read_articles(spark, folder))


def site_daily_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct articles per site and publication day."""
    return news.site_daily_article_counts(read_articles(spark, folder))


def author_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct articles and records per site and author."""
    return news.author_article_counts(read_articles(spark, folder))


def thread_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and replies per discussion thread."""
    return news.thread_post_counts(read_articles(spark, folder))


def dedupe_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per uuid, as flat record columns."""
    return news.flat_records(news.current_articles(read_articles(spark, folder)))


def site_social_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-network share totals per site over current records."""
    return news.site_social_totals(news.current_articles(read_articles(spark, folder)))


def entity_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Entity label score per article row."""
    return sentiment.entity_sentiment(read_articles(spark, folder))


def text_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity of the text per article row."""
    lex = sentiment.Lexicon(read_lexicon(spark, folder))
    return sentiment.text_polarity(read_articles(spark, folder), lex)


def article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Combined sentiment per article row, highest first."""
    lex = sentiment.Lexicon(read_lexicon(spark, folder))
    return sentiment.article_sentiment(read_articles(spark, folder), lex)


def top_article_sentiment(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most positive article rows with their rank."""
    return _top_sentiment(read_articles(spark, folder), read_lexicon(spark, folder), n)


def _top_sentiment(articles: DataFrame, lexicon: DataFrame, n: int) -> DataFrame:
    scored = sentiment.scored_articles(articles, sentiment.Lexicon(lexicon)).select(
        F.col("thread.url").alias("url"), "sentiment_score"
    )
    return mentions.ranked(scored, [F.desc("sentiment_score"), F.asc_nulls_first("url")], n)


def site_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment per site and publication day over current records."""
    lex = sentiment.Lexicon(read_lexicon(spark, folder))
    return sentiment.site_daily_sentiment(read_articles(spark, folder), lex)


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Mean entity and text sentiment per language."""
    lex = sentiment.Lexicon(read_lexicon(spark, folder))
    return sentiment.sentiment_by_language(read_articles(spark, folder), lex)


def link_host_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of news sites and linked hosts over the site -> host link graph."""
    counts = links.external_link_counts(read_articles(spark, folder))
    return pagerank(spark, weighted_edges(counts))


def learned_text_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Text polarity from a logistic-regression model trained on lexicon-labelled articles.

    With no text to learn from (no lexicon hit anywhere) every score is 0.0, the lexicon's
    own score for such texts.
    """
    articles = read_articles(spark, folder).select("uuid", "text")
    lex = sentiment.Lexicon(read_lexicon(spark, folder))
    texts = stored_features(lex.score(articles))
    labelled = lexicon_labels(texts)
    if labelled.limit(1).count() == 0:
        return articles.select("uuid", F.lit(0.0).alias("text_score"))
    model = train_polarity_model(labelled)
    return apply_polarity_model(model, texts).select("uuid", "text_score")


def article_keywords(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` words that set each article's text apart from the others."""
    return keywords.article_keywords(read_articles(spark, folder), k)


def polarity_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """The tone of each labelled text as a model trained on all other texts predicts it."""
    return tone_model.left_out_labels(read_table(spark, folder, "labelled_texts"))


def polarity_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The share of labelled texts whose tone is predicted right from the others."""
    return tone_model.label_accuracy(polarity_model_check(spark, folder))


def report_table(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """All news reports over ``articles`` in one table: ``report, rank, item, site, value``."""
    extremes = news.domain_share_extremes(news.article_shares(articles, "sum"))

    def rows(report: str, df: DataFrame, value: str, item: str = "NULL", site: str = "NULL", rank: str = "1") -> DataFrame:
        return df.selectExpr(
            f"'{report}' AS report", f"CAST({rank} AS int) AS rank", f"CAST({item} AS string) AS item",
            f"CAST({site} AS string) AS site", f"CAST({value} AS double) AS value",
        )

    reports = [
        rows("authors", news.unique_author_count(articles), "unique_authors"),
        rows("mentions", _top_persons(articles, 10), "mentioned_count", "person", rank="rank"),
        rows("merged_mentions", _top_merged(articles, 20), "total_mentions", "person", rank="rank"),
        rows("links", _top_link_pairs(articles, 10), "num_links", "external_website", "news_website", "rank"),
        rows("most_shared", extremes, "most_popular_article_num_shares", "most_popular_article", "domain"),
        rows("least_shared", extremes, "least_popular_article_num_shares", "least_popular_article", "domain"),
        rows("sentiment", _top_sentiment(articles, lexicon, 10), "sentiment_score", "url", rank="rank"),
    ]
    return reduce(DataFrame.unionAll, reports)


# Reference SQL (DuckDB dialect) over tables registered under their own names; the test
# suite compares each job above with the statement stating what it returns.

PERSON_MENTION_COUNTS_SQL = """
SELECT e.name AS person, count(*) AS mentioned_count
FROM (SELECT unnest(entities.persons) AS e FROM articles)
GROUP BY 1
"""

LOCATION_MENTION_COUNTS_SQL = """
SELECT e.name AS location, count(*) AS mentioned_count
FROM (SELECT unnest(entities.locations) AS e FROM articles)
GROUP BY 1
"""

ORGANIZATION_MENTION_COUNTS_SQL = """
SELECT e.name AS organization, count(*) AS mentioned_count
FROM (SELECT unnest(entities.organizations) AS e FROM articles)
GROUP BY 1
"""

TOP_MENTIONED_PERSONS_SQL = """
WITH c AS (
  SELECT e.name AS person, count(*) AS mentioned_count
  FROM (SELECT unnest(entities.persons) AS e FROM articles) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY mentioned_count DESC, person ASC NULLS FIRST) AS INTEGER) AS rank,
       person, mentioned_count
FROM c ORDER BY mentioned_count DESC, person ASC NULLS FIRST LIMIT 10
"""

MERGED_MENTION_COUNTS_SQL = """
WITH c AS (
  SELECT e.name AS person, count(*) AS n
  FROM (SELECT unnest(entities.persons) AS e FROM articles) GROUP BY 1
),
f AS (SELECT person, n, substr(person, strpos(person, ' ') + 1) AS surname FROM c WHERE strpos(person, ' ') > 0),
b AS (SELECT person AS surname, n AS bare FROM c WHERE strpos(person, ' ') = 0),
t AS (SELECT f.person, f.surname, f.n + coalesce(b.bare, 0) AS total FROM f LEFT JOIN b USING (surname)),
r AS (SELECT *, row_number() OVER (PARTITION BY surname ORDER BY total DESC, person DESC) AS rn FROM t)
SELECT person, CAST(total AS BIGINT) AS total_mentions FROM r WHERE rn = 1
"""

TOP_MERGED_MENTIONS_SQL = f"""
WITH m AS ({MERGED_MENTION_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_mentions DESC, person DESC) AS INTEGER) AS rank, person, total_mentions
FROM m ORDER BY total_mentions DESC, person DESC LIMIT 20
"""

UNIQUE_AUTHOR_COUNT_SQL = """
SELECT CAST(count(DISTINCT author) + coalesce(max(CASE WHEN author IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
       AS unique_authors
FROM articles
"""

_SHARES = """(coalesce(thread.social.gplus.shares, 0) + coalesce(thread.social.pinterest.shares, 0)
  + coalesce(thread.social.vk.shares, 0) + coalesce(thread.social.linkedin.shares, 0)
  + coalesce(thread.social.facebook.shares, 0) + coalesce(thread.social.stumbledupon.shares, 0))"""

ARTICLE_SHARES_SUM_SQL = f"""
SELECT thread.url AS url, thread.site AS domain, CAST(sum({_SHARES}) AS BIGINT) AS total_shares
FROM articles GROUP BY 1, 2
"""

ARTICLE_SHARES_COUNT_SQL = """
SELECT thread.url AS url, thread.site AS domain,
       CAST(sum(CASE WHEN thread.social.gplus.shares IS NOT NULL AND thread.social.pinterest.shares IS NOT NULL
                      AND thread.social.vk.shares IS NOT NULL AND thread.social.linkedin.shares IS NOT NULL
                      AND thread.social.facebook.shares IS NOT NULL
                      AND thread.social.stumbledupon.shares IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_shares
FROM articles GROUP BY 1, 2
"""

DOMAIN_SHARE_EXTREMES_SQL = f"""
WITH s AS (SELECT thread.url AS url, thread.site AS domain, sum({_SHARES}) AS total FROM articles GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY total DESC, url ASC NULLS FIRST) AS rb,
            row_number() OVER (PARTITION BY domain ORDER BY total ASC, url ASC NULLS FIRST) AS rw
  FROM s
)
SELECT m.domain, m.url AS most_popular_article, CAST(m.total AS BIGINT) AS most_popular_article_num_shares,
       l.url AS least_popular_article, CAST(l.total AS BIGINT) AS least_popular_article_num_shares
FROM r m JOIN r l ON m.domain IS NOT DISTINCT FROM l.domain AND m.rb = 1 AND l.rw = 1
"""

_CLASS = """coalesce(list_sum(list_transform({l}, lambda e: CASE WHEN e.sentiment = 'positive' THEN 1.0::DOUBLE
  WHEN e.sentiment = 'negative' THEN -1.0::DOUBLE ELSE 0.0::DOUBLE END)) / greatest(len({l}), 1), 0.0)"""

ENTITY_SENTIMENT_SQL = f"""
SELECT uuid, ({_CLASS.format(l="entities.persons")} + {_CLASS.format(l="entities.locations")}
  + {_CLASS.format(l="entities.organizations")}) / 3.0 AS entity_score
FROM articles
"""

PERSON_SENTIMENT_SQL = """
SELECT e.name AS person, count(*) AS mentions,
       CAST(sum(CASE WHEN e.sentiment = 'positive' THEN 1 ELSE 0 END) AS BIGINT) AS positive,
       CAST(sum(CASE WHEN e.sentiment = 'negative' THEN 1 ELSE 0 END) AS BIGINT) AS negative,
       (sum(CASE WHEN e.sentiment = 'positive' THEN 1 ELSE 0 END)
        - sum(CASE WHEN e.sentiment = 'negative' THEN 1 ELSE 0 END)) / count(*) AS mean_score
FROM (SELECT unnest(entities.persons) AS e FROM articles)
WHERE e.name IS NOT NULL
GROUP BY 1
"""

AUTHOR_ARTICLE_COUNTS_SQL = """
SELECT thread.site AS domain, author, count(DISTINCT uuid) AS articles, count(*) AS records
FROM articles GROUP BY 1, 2
"""

THREAD_POST_COUNTS_SQL = """
SELECT thread.url AS thread_url, min(thread.site) AS domain, count(DISTINCT uuid) AS posts,
       count(DISTINCT CASE WHEN ord_in_thread > 0 THEN uuid END) AS replies
FROM articles GROUP BY 1
"""

PERSON_COOCCURRENCE_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT uuid, e.name AS name FROM (SELECT uuid, unnest(entities.persons) AS e FROM articles)
           WHERE e.name IS NOT NULL)
SELECT a.name AS person_a, b.name AS person_b, count(*) AS articles
FROM m a JOIN m b ON a.uuid = b.uuid AND a.name < b.name
GROUP BY 1, 2
"""

# The accepted ISO-8601 forms of `published`, rewritten with an explicit offset and cast.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"
_PUBLISHED_AT = f"""(CASE WHEN regexp_matches(published, '{_ISO}') THEN try_cast(
  regexp_extract(published, '{_ISO}', 1) || 'T'
  || coalesce(nullif(regexp_extract(published, '{_ISO}', 2), ''), '00:00') || ':'
  || coalesce(nullif(regexp_extract(published, '{_ISO}', 3), ''), '00')
  || regexp_extract(published, '{_ISO}', 4)
  || CASE WHEN regexp_extract(published, '{_ISO}', 5) IN ('', 'Z') THEN '+00:00'
          ELSE regexp_extract(published, '{_ISO}', 5) END
  AS TIMESTAMPTZ) END)"""

FLATTEN_ARTICLES_SQL = f"""
SELECT thread.url AS url, thread.site AS domain, author, title,
       thread.social.facebook.comments AS facebook_comments, thread.social.facebook.likes AS facebook_likes,
       thread.social.facebook.shares AS facebook_shares, thread.social.gplus.shares AS gplus_shares,
       thread.social.linkedin.shares AS linkedin_shares, thread.social.pinterest.shares AS pinterest_shares,
       thread.social.stumbledupon.shares AS stumbledupon_shares, thread.social.vk.shares AS vk_shares,
       text, {_PUBLISHED_AT} AS published_at
FROM articles
"""

ARTICLE_LINKS_SQL = f"""
SELECT thread.url AS url, thread.site AS domain, try_cast(thread.performance_score AS INTEGER) AS performance_score,
       author, title, unnest(external_links) AS external_link, text, {_PUBLISHED_AT} AS published_at
FROM articles
"""

SITE_DAILY_ARTICLE_COUNTS_SQL = f"""
SELECT thread.site AS domain, CAST(timezone('UTC', {_PUBLISHED_AT}) AS DATE) AS day, count(*) AS records,
       count(DISTINCT uuid) AS articles
FROM articles GROUP BY 1, 2
"""

UNPARSED_PUBLISHED_DATES_SQL = f"""
SELECT uuid, published FROM articles WHERE published IS NOT NULL AND {_PUBLISHED_AT} IS NULL
"""

TEXT_POLARITY_SQL = r"""
WITH lex AS (SELECT lower(trim(word)) AS w, max(polarity) AS p FROM sentiment_lexicon GROUP BY 1),
t AS (SELECT row_number() OVER () AS rid, uuid, regexp_extract_all(lower(text), '\p{L}+') AS toks FROM articles),
u AS (SELECT rid, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS i, toks FROM t),
h AS (
  SELECT rid,
         CASE WHEN toks[i - 1] = 'very' THEN least(1.0, greatest(-1.0, p * 1.5)) ELSE p END AS v,
         coalesce(toks[i - 1] IN ('not', 'no', 'never'), false)
           OR (coalesce(toks[i - 1] = 'very', false) AND coalesce(toks[i - 2] IN ('not', 'no', 'never'), false))
           AS neg
  FROM u JOIN lex ON u.tok = lex.w
)
SELECT t.uuid, coalesce(s.score, 0.0) AS text_score
FROM t LEFT JOIN (SELECT rid, avg(CASE WHEN neg THEN v * -0.5 ELSE v END) AS score FROM h GROUP BY 1) s USING (rid)
"""

_CRAWLED_AT = _PUBLISHED_AT.replace("published", "crawled")

_THREAD_SCALARS = [
    "uuid", "url", "site", "site_full", "site_section", "section_title", "site_type", "country", "title",
    "title_full", "main_image", "published", "domain_rank", "participants_count", "replies_count",
    "performance_score", "spam_score",
]
_SOCIAL_LEAVES = [
    ("facebook", "comments"), ("facebook", "likes"), ("facebook", "shares"), ("gplus", "shares"),
    ("linkedin", "shares"), ("pinterest", "shares"), ("stumbledupon", "shares"), ("vk", "shares"),
]
_RECORD_COLUMNS = ", ".join(
    ["uuid", "url", "author", "title", "text", "language", "published", "crawled", "ord_in_thread",
     '"highlightText" AS highlight_text', '"highlightTitle" AS highlight_title']
    + [f"thread.{f} AS thread_{f}" for f in _THREAD_SCALARS]
    + [f"thread.social.{n}.{leaf} AS {n}_{leaf}" for n, leaf in _SOCIAL_LEAVES]
)

_CURRENT = f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY {_CRAWLED_AT} DESC NULLS LAST, url ASC NULLS FIRST,
                                text ASC NULLS FIRST, author ASC NULLS FIRST, crawled ASC NULLS FIRST) AS rn
  FROM articles) WHERE rn = 1)"""

DEDUPE_ARTICLES_SQL = f"SELECT {_RECORD_COLUMNS} FROM {_CURRENT}"

SITE_SOCIAL_TOTALS_SQL = f"""
SELECT thread.site AS domain, count(*) AS articles,
       CAST(sum(coalesce(thread.social.facebook.shares, 0)) AS BIGINT) AS facebook,
       CAST(sum(coalesce(thread.social.gplus.shares, 0)) AS BIGINT) AS gplus,
       CAST(sum(coalesce(thread.social.linkedin.shares, 0)) AS BIGINT) AS linkedin,
       CAST(sum(coalesce(thread.social.pinterest.shares, 0)) AS BIGINT) AS pinterest,
       CAST(sum(coalesce(thread.social.stumbledupon.shares, 0)) AS BIGINT) AS stumbledupon,
       CAST(sum(coalesce(thread.social.vk.shares, 0)) AS BIGINT) AS vk,
       CAST(sum({_SHARES}) AS BIGINT) AS total_shares
FROM {_CURRENT} GROUP BY 1
"""

# Entity and text scores side by side for every articles row (row id ``rid``).
_SCORED = r"""
lex AS (SELECT lower(trim(word)) AS w, max(polarity) AS p FROM sentiment_lexicon GROUP BY 1),
a AS (SELECT row_number() OVER () AS rid, * FROM articles),
t AS (SELECT rid, regexp_extract_all(lower(text), '\p{L}+') AS toks FROM a),
u AS (SELECT rid, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS i, toks FROM t),
h AS (
  SELECT rid,
         CASE WHEN toks[i - 1] = 'very' THEN least(1.0, greatest(-1.0, p * 1.5)) ELSE p END AS v,
         coalesce(toks[i - 1] IN ('not', 'no', 'never'), false)
           OR (coalesce(toks[i - 1] = 'very', false) AND coalesce(toks[i - 2] IN ('not', 'no', 'never'), false))
           AS neg
  FROM u JOIN lex ON u.tok = lex.w
),
ts AS (SELECT rid, avg(CASE WHEN neg THEN v * -0.5 ELSE v END) AS score FROM h GROUP BY 1),
scored AS (
  SELECT a.*, ENTITY AS entity_score, coalesce(ts.score, 0.0) AS text_score
  FROM a LEFT JOIN ts USING (rid)
)
""".replace(
    "ENTITY",
    "(" + " + ".join(_CLASS.format(l=f"entities.{c}") for c in ("persons", "locations", "organizations")) + ") / 3.0",
)

ARTICLE_SENTIMENT_SQL = f"""
WITH {_SCORED}
SELECT thread.url AS url, (entity_score + text_score) / 2 AS sentiment_score FROM scored
"""

TOP_ARTICLE_SENTIMENT_SQL = f"""
WITH {_SCORED}
SELECT CAST(row_number() OVER (ORDER BY s DESC, url ASC NULLS FIRST) AS INTEGER) AS rank, url, s AS sentiment_score
FROM (SELECT thread.url AS url, (entity_score + text_score) / 2 AS s FROM scored)
ORDER BY s DESC, url ASC NULLS FIRST LIMIT 10
"""

SENTIMENT_BY_LANGUAGE_SQL = f"""
WITH {_SCORED}
SELECT language, count(*) AS records, avg(entity_score) AS mean_entity_score, avg(text_score) AS mean_text_score
FROM scored GROUP BY 1
"""

SITE_DAILY_SENTIMENT_SQL = f"""
WITH {_SCORED},
cur AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY {_CRAWLED_AT} DESC NULLS LAST, text_score DESC) AS rn
  FROM scored
)
SELECT thread.site AS domain, CAST(timezone('UTC', {_PUBLISHED_AT}) AS DATE) AS day, count(*) AS articles,
       avg((entity_score + text_score) / 2) AS mean_sentiment
FROM cur WHERE rn = 1 GROUP BY 1, 2
"""

STAGE_ARTICLES_BY_DAY_SQL = f"""
SELECT {_RECORD_COLUMNS}, CAST(timezone('UTC', {_PUBLISHED_AT}) AS DATE) AS published_date FROM articles
"""

STREAMING_SITE_SHARES_SQL = f"""
SELECT thread.site AS domain, count(*) AS records, CAST(sum({_SHARES}) AS BIGINT) AS total_shares
FROM articles GROUP BY 1
"""

STREAMING_HOURLY_SITE_COUNTS_SQL = f"""
SELECT thread.site AS domain, date_trunc('hour', timezone('UTC', {_PUBLISHED_AT})) AS window_start,
       count(*) AS records
FROM articles WHERE {_PUBLISHED_AT} IS NOT NULL GROUP BY 1, 2
"""
