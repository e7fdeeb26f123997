"""Reports and revenue jobs run entirely in the JVM: no Python evaluation in their plans."""

import os

import pytest

from pressline.plans import layout, news, revenue

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_JOBS = [
    news.flatten_articles, news.article_links, news.unique_author_count, news.person_mention_counts,
    news.merged_mention_counts, news.top_merged_mentions, news.external_link_counts, news.top_link_hosts_per_site,
    news.article_shares_sum, news.domain_share_extremes, news.dedupe_articles, news.site_social_totals,
    news.entity_sentiment, news.text_polarity, news.article_sentiment, news.site_daily_sentiment,
    news.person_cooccurrence_pairs, news.share_quantiles_per_site, revenue.daily_revenue,
    revenue.daily_revenue_shard, revenue.rolling_7day_revenue, revenue.top_spenders_per_day,
    revenue.daily_purchase_totals, layout.daily_location_volume,
]


@pytest.mark.parametrize("job", JVM_JOBS, ids=[j.__name__ for j in JVM_JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]
