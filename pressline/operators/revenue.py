"""The shop's daily revenue job and its reports.

Counting rules shared by every function here: the users are the distinct ``user_id``
values of the users table; a purchase row repeated with the same ``txn_id`` is a re-sent
copy and counts once; a NULL ``value`` adds nothing.

Scale notes: one very active user may own a large share of all purchases.  Every
per-user sum therefore runs as a partial aggregate before its shuffle, and filters on the
day or the key range are applied before de-duplication so that they reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressline.operators.links import distinct_per_group

DEFAULT_DAY = "2024-01-15"
DEFAULT_KEY_SPACE = 10_000


def _day(day: str) -> Column:
    return F.lit(day).cast("date")


def known_users(users: DataFrame) -> DataFrame:
    """The distinct user ids of the users table."""
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def counted_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with re-sent copies removed (rows sharing a ``txn_id`` are copies)."""
    return purchases.dropDuplicates(["txn_id"])


def user_day_totals(purchases: DataFrame) -> DataFrame:
    """``user_id, purchase_date, revenue`` over counted purchases (0 when all values are NULL)."""
    return (
        counted_purchases(purchases)
        .groupBy("user_id", "purchase_date")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("revenue"))
    )


def daily_revenue(users: DataFrame, purchases: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Each known user's purchase total on ``day``, 0 when the user bought nothing."""
    todays = purchases.where(F.col("purchase_date") == _day(day))
    totals = counted_purchases(todays).groupBy("user_id").agg(F.sum("value").alias("_total"))
    return known_users(users).join(totals, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_revenue"),
        _day(day).alias("revenue_date"),
    )


def key_range(index: int, count: int, key_space: int = DEFAULT_KEY_SPACE) -> tuple[int, int]:
    """Inclusive key bounds of shard ``index`` of ``count`` over ``[0, key_space)``, in exact integers."""
    if not 0 <= index < count:
        raise ValueError("shard index must lie in [0, count)")
    return key_space * index // count, key_space * (index + 1) // count - 1


def shard_of(key: Column, count: int, key_space: int = DEFAULT_KEY_SPACE) -> Column:
    """The shard holding ``key``: ``((key + 1) * count - 1) div key_space``."""
    wide = "decimal(30,0)"
    scaled = (key.cast("decimal(20,0)") + F.lit(1)) * F.lit(count) - F.lit(1)
    return F.call_function("div", scaled.cast(wide), F.lit(key_space).cast(wide)).cast("int")


def key_range_shard(df: DataFrame, key: str, index: int, count: int, key_space: int = DEFAULT_KEY_SPACE) -> DataFrame:
    """Rows whose ``key`` lies in shard ``index``; the range predicate reaches the scan."""
    lo, hi = key_range(index, count, key_space)
    return df.where(F.col(key).between(lo, hi))


def daily_revenue_shard(
    users: DataFrame,
    purchases: DataFrame,
    index: int,
    count: int,
    day: str = DEFAULT_DAY,
    key_space: int = DEFAULT_KEY_SPACE,
) -> DataFrame:
    """``daily_revenue`` for the users of one key-range shard; both inputs are range-filtered first."""
    return daily_revenue(
        key_range_shard(users, "user_id", index, count, key_space),
        key_range_shard(purchases, "user_id", index, count, key_space),
        day,
    )


def user_key_shards(users: DataFrame, count: int = 3, key_space: int = DEFAULT_KEY_SPACE) -> DataFrame:
    """Every distinct user id in ``[0, key_space)`` with its shard."""
    ids = known_users(users).where((F.col("user_id") >= 0) & (F.col("user_id") < key_space))
    return ids.select("user_id", shard_of(F.col("user_id"), count, key_space).alias("shard"))


def shard_coverage(spark: SparkSession, users: DataFrame, count: int = 3, key_space: int = DEFAULT_KEY_SPACE) -> DataFrame:
    """One row per shard: its bounds and its number of distinct users."""
    bounds = [(index, *key_range(index, count, key_space)) for index in range(count)]
    shards = spark.createDataFrame(bounds, "shard int, lo long, hi long")
    per_shard = user_key_shards(users, count, key_space).groupBy("shard").agg(F.count(F.lit(1)).alias("users"))
    return shards.join(per_shard, "shard", "left").select(
        "shard", "lo", "hi", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")
    )


def revenue_backfill(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Zero-filled revenue of every known user on every day from the first to the last purchase.

    The day range is two scalars; each user row generates its own days, so no cross
    join is planned.
    """
    bounds = purchases.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return known_users(users).select("user_id", F.lit(0).cast("long").alias("total_revenue"), F.lit(None).cast("date").alias("revenue_date")).limit(0)
    return _zero_filled(users, purchases, F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 DAY")))


def revenue_for_days(users: DataFrame, purchases: DataFrame, days: list[date]) -> DataFrame:
    """``daily_revenue`` of each of the given days; only their purchases are read."""
    return _zero_filled(users, purchases.where(F.col("purchase_date").isin(days)), F.array(*map(F.lit, days)))


def _zero_filled(users: DataFrame, purchases: DataFrame, days: Column) -> DataFrame:
    """Each known user's total on each day of an array."""
    grid = known_users(users).select("user_id", F.explode(days).alias("revenue_date"))
    totals = user_day_totals(purchases).withColumnRenamed("purchase_date", "revenue_date")
    return grid.join(totals, ["user_id", "revenue_date"], "left").select(
        "user_id", F.coalesce(F.col("revenue"), F.lit(0)).cast("long").alias("total_revenue"), "revenue_date"
    )


def known_user_day_totals(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """``user_day_totals`` restricted to known users."""
    return user_day_totals(purchases).join(known_users(users), "user_id", "left_semi")


def rolling_7day_revenue(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per known user and purchase day: that day's revenue and the sum over it and the six days before.

    The window runs over one row per (user, day), so a very active user adds at most one
    row per calendar day to its window partition.
    """
    daily = known_user_day_totals(users, purchases)
    w = Window.partitionBy("user_id").orderBy(F.unix_date("purchase_date")).rangeBetween(-6, 0)
    return daily.select(
        "user_id",
        "purchase_date",
        F.col("revenue").alias("day_revenue"),
        F.sum("revenue").over(w).cast("long").alias("revenue_7d"),
    )


def top_spenders_per_day(users: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known users with the highest revenue on each purchase day (ties by id)."""
    daily = known_user_day_totals(users, purchases)
    w = Window.partitionBy("purchase_date").orderBy(F.desc("revenue"), F.asc("user_id"))
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("purchase_date", "rank", "user_id", "revenue")
    )


def users_without_purchases(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Known users that appear in no purchase row."""
    buyers = purchases.select("user_id").distinct()
    return known_users(users).join(buyers, "user_id", "left_anti")


def orphan_purchases(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct purchase rows whose user is not in the users table."""
    return purchases.dropDuplicates().join(known_users(users), "user_id", "left_anti").select(
        "txn_id", "user_id", "value", "purchase_date"
    )


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Transactions delivered more than once, with their number of copies."""
    return (
        purchases.groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def user_duplicates(users: DataFrame) -> DataFrame:
    """User ids with more than one row, and how many distinct (username, created_at) they carry."""
    return (
        users.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("username", "created_at")).alias("variants"),
        )
        .where(F.col("copies") > 1)
    )


def revenue_history_conflicts(revenue: DataFrame) -> DataFrame:
    """(user, day) keys held more than once by the revenue table, with their totals' spread."""
    return (
        revenue.groupBy("user_id", "revenue_date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("total_revenue").alias("distinct_totals"),
            F.min("total_revenue").alias("min_total"),
            F.max("total_revenue").alias("max_total"),
        )
        .where(F.col("copies") > 1)
    )


def daily_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Per purchase day: distinct transactions, their total value and distinct buyers."""
    return counted_purchases(purchases).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    )


def purchase_value_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of counted purchase values per day."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        counted_purchases(purchases)
        .groupBy("purchase_date")
        .agg(q.alias("q"))
        .select("purchase_date", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_daily_buyers(purchases: DataFrame) -> DataFrame:
    """Distinct buyers per purchase day.

    A day can have few buyers, where one HyperLogLog register collision already exceeds
    a 5% error, so the count is exact: distinct (day, user) pairs first, then a count
    per day, both with partial aggregation before their shuffles.
    """
    return distinct_per_group(purchases, "purchase_date", "user_id", "buyers_estimate")


def revenue_reconciliation(users: DataFrame, purchases: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per day, the revenue table's total next to the total recomputed from the purchases."""
    stored = revenue.groupBy("revenue_date").agg(F.sum("total_revenue").alias("stored"))
    totals = known_user_day_totals(users, purchases).groupBy("purchase_date").agg(F.sum("revenue").alias("recomputed"))
    days = purchases.select(F.col("purchase_date").alias("revenue_date")).distinct()
    recomputed = days.join(totals.withColumnRenamed("purchase_date", "revenue_date"), "revenue_date", "left")
    both = stored.join(recomputed, "revenue_date", "full").select(
        "revenue_date",
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored_total"),
        F.coalesce("recomputed", F.lit(0)).cast("long").alias("recomputed_total"),
    )
    return both.withColumn("differs", F.col("stored_total") != F.col("recomputed_total"))


def buyer_retention(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Of the users whose first purchase fell in a week, how many bought in each later week.

    Weeks begin on Monday.  Purchases of unknown users don't count.  A user's purchases are reduced
    to the weeks that have one before they meet.
    """
    week = F.trunc("purchase_date", "week")
    known = purchases.join(known_users(users), "user_id", "left_semi")
    buyers = known.groupBy("user_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    active = buyers.select("cohort_week", F.explode("weeks").alias("week"))
    later = F.call_function("div", F.date_diff("week", "cohort_week"), F.lit(7)).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("buyers"))
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort_week", "weeks_later", "cohort_users", "buyers", (F.col("buyers") / F.col("cohort_users")).alias("share")
    )


def user_revenue_forecast(users: DataFrame, purchases: DataFrame, day: str, weeks: int = 4) -> DataFrame:
    """Each known user's expected revenue in the seven days after ``day``, beside the actual one.

    The forecast is the median of the user's last ``weeks`` weekly sums up to ``day``, so that one
    unusual week doesn't move it; 0 for users without purchases, and never below 0.
    """
    ago = F.floor(F.date_diff(_day(day), "purchase_date") / 7).cast("int")
    near = purchases.where(F.col("purchase_date").between(F.date_sub(_day(day), 7 * weeks - 1), F.date_add(_day(day), 7)))
    # Copies are dropped on each side of the day, so that later rows can't displace earlier ones.
    counted = near.withColumn("ago", ago).withColumn("ahead", F.col("ago") < 0).dropDuplicates(["txn_id", "ahead"])
    sums = [F.coalesce(F.sum(F.when(F.col("ago") == k, F.col("value"))), F.lit(0)).alias(f"w{k}") for k in range(-1, weeks)]
    totals = counted.groupBy("user_id").agg(*sums)
    past = F.array_sort(F.array(*(F.col(f"w{k}") for k in range(weeks))))
    median = (past[(weeks - 1) // 2] + past[weeks // 2]) / 2
    return known_users(users).join(totals, "user_id", "left").select(
        "user_id",
        F.greatest(F.coalesce(median, F.lit(0.0)), F.lit(0.0)).alias("forecast_revenue"),
        F.coalesce("w-1", F.lit(0)).cast("long").alias("actual_revenue"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row: the users, and the absolute differences between forecast and actual revenue, summed."""
    error = F.sum(F.abs(F.col("forecast_revenue") - F.col("actual_revenue")))
    return forecasts.agg(F.count(F.lit(1)).alias("users"), F.coalesce(error, F.lit(0.0)).alias("summed_error"))
