"""Streaming jobs give the batch result after stops and restarts with any batch split."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from pressline.operators import mentions
from pressline.schemas import PURCHASES_SCHEMA
from pressline.streaming import jobs
from tests.articles_fixture import GOLDEN, golden_df


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture
def table(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stream_tests LOCATION '{scratch}/db'")
    return f"stream_tests.t_{uuid.uuid4().hex[:10]}"


def test_mention_counts_resume_without_loss_or_double_count(spark, scratch, table):
    arts = golden_df(spark)
    src = f"{scratch}/src"
    arts.limit(3).coalesce(1).write.parquet(src, mode="append")
    for _ in range(2):
        _drain(jobs.start_mention_counts(spark, src, table, f"{scratch}/res", f"{scratch}/ck", max_files_per_trigger=1))
    arts.coalesce(2).write.parquet(src, mode="append")
    _drain(jobs.start_mention_counts(spark, src, table, f"{scratch}/res", f"{scratch}/ck", max_files_per_trigger=1))
    expected = mentions.entity_mention_counts(arts.limit(3).unionByName(arts))
    assert sorted(spark.table(table).drop("part").collect(), key=str) == sorted(expected.collect(), key=str)


def test_daily_revenue_stream_counts_resent_rows_once(spark, scratch, table):
    d = dt.date(2024, 1, 3)
    first = spark.createDataFrame([(1, 5, 10, d), (2, 5, None, d)], PURCHASES_SCHEMA)
    late = spark.createDataFrame([(1, 5, 10, d), (3, 5, 7, dt.date(2024, 1, 1)), (4, 6, None, d)], PURCHASES_SCHEMA)
    src = f"{scratch}/p"
    first.write.parquet(src, mode="append")
    _drain(jobs.start_daily_revenue(spark, src, table, f"{scratch}/r", f"{scratch}/c"))
    late.write.parquet(src, mode="append")
    _drain(jobs.start_daily_revenue(spark, src, table, f"{scratch}/r", f"{scratch}/c"))
    got = {(r["user_id"], r["purchase_date"].day): r["total_revenue"] for r in spark.table(table).collect()}
    assert got == {(5, 3): 10, (5, 1): 7, (6, 3): 0}


def test_article_ingest_stream_writes_each_line_once(spark, scratch, table):
    # the broken line is made up for the test
    lines = [("f", i + 1, json.dumps(a)) for i, a in enumerate(GOLDEN)] + [("f", 99, "{broken")]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    src = f"{scratch}/l"
    df.where(F.col("line_no") <= 3).write.parquet(src, mode="append")
    args = (table, f"{table}_q", f"{scratch}/data", f"{scratch}/k")
    _drain(jobs.start_article_ingest(spark, src, *args))
    df.where(F.col("line_no") > 3).write.parquet(src, mode="append")
    _drain(jobs.start_article_ingest(spark, src, *args))
    _drain(jobs.start_article_ingest(spark, src, *args))
    assert sorted(r["line_no"] for r in spark.table(table).select("line_no").collect()) == [1, 2, 3, 4, 5, 6]
    assert [r["line_no"] for r in spark.table(f"{table}_q").collect()] == [99]


def test_hourly_counts_take_late_posts_after_restart(spark, scratch, table):
    arts = golden_df(spark).withColumn("published", F.lit("2018-01-03T15:20:00+02:00"))
    late = golden_df(spark).limit(2).withColumn("published", F.lit("2018-01-01T09:59:59Z"))
    src = f"{scratch}/h"
    arts.write.parquet(src, mode="append")
    _drain(jobs.start_hourly_site_counts(spark, src, table, f"{scratch}/hr", f"{scratch}/hc"))
    late.write.parquet(src, mode="append")
    arts.limit(1).write.parquet(src, mode="append")
    _drain(jobs.start_hourly_site_counts(spark, src, table, f"{scratch}/hr", f"{scratch}/hc"))
    got = {(r["domain"], r["window_start"].hour, r["window_start"].day): r["records"]
           for r in spark.table(table).collect()}
    assert got == {("n.com", 13, 3): 4, ("m.com", 13, 3): 2, (None, 13, 3): 1, ("n.com", 9, 1): 2}


def test_empty_source_gives_empty_results(spark, scratch, table):
    src = f"{scratch}/none"
    import os

    os.makedirs(src)
    _drain(jobs.start_mention_counts(spark, src, table, f"{scratch}/r", f"{scratch}/c"))
    _drain(jobs.start_daily_revenue(spark, src, table + "_rev", f"{scratch}/r2", f"{scratch}/c2"))
    _drain(jobs.start_article_ingest(spark, src, table + "_in", table + "_q", f"{scratch}/d", f"{scratch}/c3"))
    assert spark.table(table).count() == 0 and spark.table(table + "_rev").count() == 0
    assert spark.table(table + "_in").columns[:3] == ["source_file", "line_no", "author"]
