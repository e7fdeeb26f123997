"""Laws: results do not depend on partitioning or hot keys; re-runs and repeated merges change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from pressline.operators import revenue
from pressline.plans import ingest
from pressline.plans import revenue as revenue_jobs
from pressline.schemas import PURCHASES_SCHEMA
from pressline.session import run_dir
from pressline.sources.tables import read_articles

DAY = "2024-01-15"


def _hot_purchases(spark):
    # purchases made up for the test: user 0 owns a third of all rows, with re-sent copies
    # and NULL values among them
    rows = []
    for i in range(3000):
        user = 0 if i % 3 == 0 else 1 + i % 50
        value = None if i % 97 == 0 else 1 + i % 1000
        rows.append((i, user, value, dt.date(2024, 1, 14 + (i // 3) % 3)))
    rows += rows[:300]
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


def test_revenue_reports_ignore_partitioning_under_a_hot_user(spark):
    purchases = _hot_purchases(spark)
    users = spark.range(0, 60).select(F.col("id").alias("user_id"), F.lit("u").alias("username"),
                                      F.lit(None).cast("timestamp").alias("created_at"))
    for report in (
        lambda p: revenue.daily_revenue(users, p, DAY),
        lambda p: revenue.rolling_7day_revenue(users, p),
        lambda p: revenue.top_spenders_per_day(users, p),
        revenue.daily_purchase_totals,
    ):
        one = sorted(report(purchases.repartition(1)).collect())
        many = sorted(report(purchases.repartition(17, "user_id")).collect())
        assert one == many
    totals = {r["user_id"]: r["total_revenue"] for r in revenue.daily_revenue(users, purchases, DAY).collect()}
    day = dt.date(2024, 1, 15)
    expected = sum(
        1 + i % 1000 for i in range(3000) if i % 3 == 0 and i % 97 != 0 and dt.date(2024, 1, 14 + (i // 3) % 3) == day
    )
    assert totals[0] == expected > 0


def test_rerun_of_a_shard_task_replaces_its_rows(spark, sf001, scratch):
    import uuid

    spark.sql(f"CREATE DATABASE IF NOT EXISTS law_rev LOCATION '{scratch}/db'")
    table = f"law_rev.r_{uuid.uuid4().hex[:8]}"
    revenue_jobs.create_revenue_table(spark, table, run_dir(spark, "test_shard_rerun") + "/revenue", by_shard=True)
    revenue_jobs.revenue_history_table(spark, sf001).withColumn("shard", F.lit(-1)).write.insertInto(table)
    once = sorted(revenue_jobs.daily_revenue_run_into(spark, sf001, table).collect())
    revenue_jobs.run_revenue_shard(spark, sf001, table, 0, 3)
    again = sorted(revenue_jobs.read_revenue_table(spark, table).collect())
    assert once == again
    history = revenue_jobs.revenue_history_table(spark, sf001).count()
    users = revenue.user_key_shards(revenue_jobs.users_table(spark, sf001)).count()
    assert len(once) == history + users


def test_article_merge_is_idempotent(spark, sf001, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS lawdb LOCATION '{scratch}/lawdb'")
    ingest.current_article_table(spark, read_articles(spark, sf001), "lawdb.articles", f"{scratch}/t")
    first = sorted(ingest.upsert_article_lines_into(spark, sf001, "lawdb.articles").collect(), key=str)
    second = sorted(ingest.upsert_article_lines_into(spark, sf001, "lawdb.articles").collect(), key=str)
    assert first == second
    uuids = [r["uuid"] for r in first]
    assert len(uuids) == len(set(uuids))


def test_article_merge_precedence(spark, scratch):
    import uuid

    from pressline.schemas import ARTICLE_SCHEMA
    from tests.articles_fixture import article

    def rec(uid, crawled, text):
        return article(uid, "s", f"u/{uid}", "a", [], [], [], [], (0, 0, 0, 0, 0, 0), text, crawled=crawled)

    target = [
        rec("A", "2018-01-02T00:00:00Z", "old"), rec("B", "2018-01-05T00:00:00Z", "kept"),
        rec("C", "2018-01-05T00:00:00Z", "old"), rec("F", "junk", "old"),
    ]
    incoming = [
        ("f1", 1, rec("A", "2018-01-03T00:00:00Z", "new")), ("f1", 2, rec("B", "2018-01-04T00:00:00Z", "older")),
        ("f1", 3, rec("C", "2018-01-05T02:00:00+02:00", "tie")), ("f1", 4, rec("D", "2018-01-01T00:00:00Z", "d1")),
        ("f2", 1, rec("D", "2018-01-01T00:00:00Z", "d2")), ("f1", 9, rec("D", "2018-01-01T00:00:00Z", "d3")),
        ("f1", 5, rec("E", None, "e")), ("f1", 6, rec("F", None, "new")), ("f1", 7, rec(None, None, "x")),
    ]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS merge_tests LOCATION '{scratch}/db'")
    table = f"merge_tests.a_{uuid.uuid4().hex[:8]}"
    tdf = spark.createDataFrame(target, ARTICLE_SCHEMA)
    ingest.current_article_table(spark, tdf, table, f"{scratch}/t")
    rows = [{"source_file": f, "line_no": n, **r} for f, n, r in incoming]
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *ARTICLE_SCHEMA.fields]
    )
    inc = spark.createDataFrame(rows, schema)
    merged = {r["uuid"]: r["text"] for r in ingest.upsert_records(spark, table, inc).collect()}
    assert merged == {"A": "new", "B": "kept", "C": "tie", "D": "d2", "E": "e", "F": "new"}
