"""Each job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from pressline.plans import ingest, layout, news, revenue, streams



def _day_of_laid_out_table(spark, folder):
    layout.relayout_brew_batches(spark, folder, target="brewing.batches_to_read")
    return layout.brew_batches_for_day_in(spark, "brewing.batches_to_read")


def _check_of_laid_out_table(spark, folder):
    layout.relayout_brew_batches(spark, folder, target="brewing.batches_to_check")
    return layout.relayout_verify_of(spark, folder, "brewing.batches_to_check")


CASES = [
    (news.person_mention_counts, news.PERSON_MENTION_COUNTS_SQL),
    (news.location_mention_counts, news.LOCATION_MENTION_COUNTS_SQL),
    (news.organization_mention_counts, news.ORGANIZATION_MENTION_COUNTS_SQL),
    (news.top_mentioned_persons, news.TOP_MENTIONED_PERSONS_SQL),
    (news.merged_mention_counts, news.MERGED_MENTION_COUNTS_SQL),
    (news.top_merged_mentions, news.TOP_MERGED_MENTIONS_SQL),
    (news.unique_author_count, news.UNIQUE_AUTHOR_COUNT_SQL),
    (news.article_shares_sum, news.ARTICLE_SHARES_SUM_SQL),
    (news.article_shares_count, news.ARTICLE_SHARES_COUNT_SQL),
    (news.domain_share_extremes, news.DOMAIN_SHARE_EXTREMES_SQL),
    (news.entity_sentiment, news.ENTITY_SENTIMENT_SQL),
    (news.person_sentiment, news.PERSON_SENTIMENT_SQL),
    (news.author_article_counts, news.AUTHOR_ARTICLE_COUNTS_SQL),
    (news.thread_post_counts, news.THREAD_POST_COUNTS_SQL),
    (news.person_cooccurrence_pairs, news.PERSON_COOCCURRENCE_PAIRS_SQL),
    (news.flatten_articles, news.FLATTEN_ARTICLES_SQL),
    (news.article_links, news.ARTICLE_LINKS_SQL),
    (news.site_daily_article_counts, news.SITE_DAILY_ARTICLE_COUNTS_SQL),
    (news.text_polarity, news.TEXT_POLARITY_SQL),
    (news.dedupe_articles, news.DEDUPE_ARTICLES_SQL),
    (news.site_social_totals, news.SITE_SOCIAL_TOTALS_SQL),
    (news.article_sentiment, news.ARTICLE_SENTIMENT_SQL),
    (news.top_article_sentiment, news.TOP_ARTICLE_SENTIMENT_SQL),
    (news.sentiment_by_language, news.SENTIMENT_BY_LANGUAGE_SQL),
    (news.site_daily_sentiment, news.SITE_DAILY_SENTIMENT_SQL),
    (ingest.stage_articles_by_day, news.STAGE_ARTICLES_BY_DAY_SQL),
    (streams.streaming_mention_counts, news.PERSON_MENTION_COUNTS_SQL),
    (streams.streaming_site_shares, news.STREAMING_SITE_SHARES_SQL),
    (streams.streaming_hourly_site_counts, news.STREAMING_HOURLY_SITE_COUNTS_SQL),
    (streams.streaming_daily_revenue, revenue.STREAMING_DAILY_REVENUE_SQL),
    (revenue.daily_revenue, revenue.DAILY_REVENUE_SQL),
    (revenue.daily_revenue_shard, revenue.DAILY_REVENUE_SHARD_SQL),
    (revenue.user_key_shards, revenue.USER_KEY_SHARDS_SQL),
    (revenue.shard_coverage_check, revenue.SHARD_COVERAGE_CHECK_SQL),
    (revenue.parallel_key_range_read, revenue.PARALLEL_KEY_RANGE_READ_SQL),
    (revenue.revenue_backfill, revenue.REVENUE_BACKFILL_SQL),
    (revenue.generate_users, revenue.GENERATE_USERS_SQL),
    (revenue.generate_purchases, revenue.GENERATE_PURCHASES_SQL),
    (revenue.buyer_retention, revenue.BUYER_RETENTION_SQL),
    (revenue.orphan_purchases, revenue.ORPHAN_PURCHASES_SQL),
    (revenue.duplicate_purchases, revenue.DUPLICATE_PURCHASES_SQL),
    (revenue.user_duplicates, revenue.USER_DUPLICATES_SQL),
    (revenue.revenue_history_conflicts, revenue.REVENUE_HISTORY_CONFLICTS_SQL),
    (revenue.daily_purchase_totals, revenue.DAILY_PURCHASE_TOTALS_SQL),
    (revenue.rolling_7day_revenue, revenue.ROLLING_7DAY_REVENUE_SQL),
    (revenue.top_spenders_per_day, revenue.TOP_SPENDERS_PER_DAY_SQL),
    (revenue.users_without_purchases, revenue.USERS_WITHOUT_PURCHASES_SQL),
    (ingest.unparsed_published_dates, news.UNPARSED_PUBLISHED_DATES_SQL),
    (layout.relayout_column_definitions, layout.RELAYOUT_COLUMN_DEFINITIONS_SQL),
    (layout.relayout_table_options, layout.RELAYOUT_TABLE_OPTIONS_SQL),
    (layout.daily_location_volume, layout.DAILY_LOCATION_VOLUME_SQL),
    (_day_of_laid_out_table, layout.BREW_BATCHES_FOR_DAY_SQL),
    (layout.relayout_brew_batches, layout.RELAYOUT_BREW_BATCHES_SQL),
    (_check_of_laid_out_table, layout.RELAYOUT_VERIFY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, job, sql):
    folder, con = duck
    got = job(spark, folder)
    expected = con.execute(sql).fetchall()
    assert got.count() == len(expected)
    assert _rows(got.collect()) == _rows(expected)
