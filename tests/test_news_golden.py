"""Report values on six hand-made articles, worked out by hand from the report rules."""

import pytest
from pyspark.sql import functions as F

from pressline.operators import mentions, news
from tests.articles_fixture import golden_df


@pytest.fixture(scope="module")
def arts(spark):
    return golden_df(spark)


def test_unique_authors_counts_null_and_empty(arts):
    assert news.unique_author_count(arts).first()["unique_authors"] == 4


def test_person_mentions_count_elements(arts):
    got = {r["person"]: r["mentioned_count"] for r in mentions.entity_mention_counts(arts).collect()}
    assert got == {"ann lee": 2, "lee": 2, "bo lee": 1, "cher": 1, "dam": 1, "jo van dam": 1}


def test_merged_mentions_credit_bare_surname(arts):
    merged = mentions.merged_mention_counts(mentions.entity_mention_counts(arts))
    assert {r["person"]: r["total_mentions"] for r in merged.collect()} == {"ann lee": 4, "jo van dam": 1}


def test_merged_mentions_tie_goes_to_last_name(spark):
    counts = spark.createDataFrame(
        [("al x", 2), ("bo x", 2), ("x", 3), (None, 9), ("solo", 4)], "person string, mentioned_count long"
    )
    got = mentions.merged_mention_counts(counts).collect()
    assert [(r["person"], r["total_mentions"]) for r in got] == [("bo x", 5)]


def test_shares_sum_and_count(arts):
    total = {r["url"]: r["total_shares"] for r in news.article_shares(arts, "sum").collect()}
    assert total == {"n/1": 15, "n/2": 40, "m/1": 3, "m/2": 2, "z/1": 1}
    counted = {r["url"]: r["total_shares"] for r in news.article_shares(arts, "count").collect()}
    assert counted == {"n/1": 2, "n/2": 1, "m/1": 0, "m/2": 1, "z/1": 1}


def test_domain_share_extremes(arts):
    got = {tuple(r) for r in news.domain_share_extremes(news.article_shares(arts, "sum")).collect()}
    assert got == {("n.com", "n/2", 40, "n/1", 15), ("m.com", "m/1", 3, "m/2", 2), (None, "z/1", 1, "z/1", 1)}


def test_flatten_parses_published_to_utc(spark):
    rows = spark.createDataFrame(
        [("2018-01-03T15:00:00.000+02:00",), ("x",), ("2018-02-30T10:00:00Z",), ("2018-01-22 01:29:01",),
         ("05/01/2018 22:22",), ("",), (None,), ("2018-01-05",)],
        "published string",
    )
    got = [r[0] for r in rows.select(news.published_at().cast("string")).collect()]
    assert got == ["2018-01-03 13:00:00", None, None, "2018-01-22 01:29:01", None, None, None, "2018-01-05 00:00:00"]


def test_article_links_int_score_and_inner_explode(spark, arts):
    big = golden_df(spark).limit(1).withColumn(
        "thread", F.col("thread").withField("performance_score", F.lit(3_000_000_000))
    )
    out = news.article_links(arts.unionByName(big))
    assert out.count() == 2 + 0 + 2 + 1 + 0 + 0 + 2
    assert out.where(F.col("performance_score").isNull()).count() == 2


def test_current_articles_keeps_latest_crawl(spark):
    from tests.articles_fixture import article
    from pressline.schemas import ARTICLE_SCHEMA

    rows = [
        article("u", "s", "a/2", "x", [], [], [], [], (1, 1, 1, 1, 1, 1), "t", crawled="2018-01-02T00:00:00Z"),
        article("u", "s", "a/1", "x", [], [], [], [], (2, 2, 2, 2, 2, 2), "t", crawled="2018-01-03T00:00:00+05:00"),
        article("u", "s", "a/0", "x", [], [], [], [], (3, 3, 3, 3, 3, 3), "t", crawled="junk"),
        article("v", "s", "b/2", "x", [], [], [], [], (1, 1, 1, 1, 1, 1), "t", crawled=None),
        article("v", "s", "b/1", "x", [], [], [], [], (1, 1, 1, 1, 1, 1), "t", crawled=None),
    ]
    cur = {r["uuid"]: r["url"] for r in news.current_articles(spark.createDataFrame(rows, ARTICLE_SCHEMA)).collect()}
    assert cur == {"u": "a/1", "v": "b/1"}


def test_cooccurrence_pairs_count_articles_once(spark, arts):
    pairs = {(r[0], r[1]): r[2] for r in mentions.person_cooccurrence_pairs(arts.unionByName(arts)).collect()}
    assert pairs[("ann lee", "lee")] == 1
    assert pairs[("cher", "lee")] == 1
    assert ("ann lee", "ann lee") not in pairs
    assert all(a < b for a, b in pairs)
