"""Estimates stay within their stated error of the exact answers; quantiles are real values."""

import math
import os

from pyspark.sql import functions as F

from pressline.functions.social import record_shares
from pressline.operators import news, revenue
from pressline.sources.tables import read_articles, read_table


def _folder(data_root):
    return os.path.join(data_root, "sf0.1")


def _rank_ok(values, reported, q):
    """``reported`` is one of ``values`` and one of its ranks lies within 0.01*n of ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    first = sum(1 for v in values if v < reported) + 1
    last = sum(1 for v in values if v <= reported)
    return reported in values and first - 0.01 * n <= target <= last + 0.01 * n


def test_quantiles_are_values_within_rank_error(spark, data_root):
    arts = read_articles(spark, _folder(data_root))
    got = {r["domain"]: r for r in news.share_quantiles_per_site(arts).collect()}
    values = {}
    for r in arts.select(F.col("thread.site").alias("d"), record_shares().alias("s")).collect():
        values.setdefault(r["d"], []).append(r["s"])
    for site, vals in values.items():
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, got[site][col], q)

    purchases = read_table(spark, _folder(data_root), "purchases")
    got = {r["purchase_date"]: r for r in revenue.purchase_value_quantiles(purchases).collect()}
    per_day = {}
    for r in revenue.counted_purchases(purchases).where(F.col("value").isNotNull()).collect():
        per_day.setdefault(r["purchase_date"], []).append(r["value"])
    for day, vals in per_day.items():
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, got[day][col], q)
