"""Versions of posts: hand-worked crawls, and the laws of a history on whole tables."""

import os

from pyspark.sql import functions as F

from pressline.operators.news import article_history, flat_records
from pressline.plans import ingest
from pressline.schemas import ARTICLE_SCHEMA
from tests.articles_fixture import article


def _crawl(uuid, time, url, text="t"):
    return article(uuid, "n.com", url, None, [], [], [], [], (0,) * 6, text, crawled=time)


def test_one_version_per_crawl(spark):
    stored = [_crawl("1", "2024-01-01", "b"), _crawl("1", "2024-01-01T00:00:00Z", "a", "z"), _crawl("1", "2024-01-01", "a", "y"),
              _crawl("1", "soon", "old"), _crawl("1", None, "older"), _crawl("2", "2024-01-05", "stored"), _crawl(None, "2024-01-05", "x")]
    lines = [_crawl("2", "2024-01-05", "line 1"), _crawl("2", "2024-01-05", "line 2"), _crawl("1", "2024-01-03", "new")]
    flat = flat_records(spark.createDataFrame(lines, ARTICLE_SCHEMA))
    numbered = flat.withColumn("source_file", F.lit("f")).withColumn("line_no", F.when(F.col("url") == "line 2", 2).otherwise(1).cast("long"))
    got = article_history(spark.createDataFrame(stored + stored[:3], ARTICLE_SCHEMA), numbered)
    day = lambda name: F.date_format(name, "dd")
    rows = {tuple(r) for r in got.select("uuid", day("valid_from"), day("valid_to"), "url", "text").collect()}
    assert rows == {("1", None, "01", "old", "t"), ("1", "01", "03", "a", "y"), ("1", "03", None, "new", "t"), ("2", "05", None, "line 2", "t")}
    assert got.count() == 4


def test_newest_versions_are_the_merged_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    history = ingest.article_history(spark, folder)
    newest = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    ingest.ensure_database(spark, "history_check")
    articles = ingest.read_articles(spark, folder)
    ingest.current_article_table(spark, articles, "history_check.articles", scratch)
    merged = ingest.upsert_article_lines_into(spark, folder, "history_check.articles").where("uuid IS NOT NULL")
    assert newest.count() == merged.count() == newest.select("uuid").distinct().count()
    assert newest.exceptAll(merged.select(newest.columns)).count() == 0
