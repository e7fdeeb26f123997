"""Revenue jobs over ``shop_users``, ``purchases`` and ``revenue_history`` in a data folder.

The jobs that maintain the revenue table take its catalog name: an external Parquet
table partitioned by ``revenue_date`` (and by ``shard`` for the fanned-out run), see
``create_revenue_table``.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.operators import generate, revenue
from pressline.operators.revenue import DEFAULT_DAY, DEFAULT_KEY_SPACE
from pressline.schemas import PURCHASES_SCHEMA, REVENUE_SCHEMA, USERS_SCHEMA
from pressline.session import run_dir
from pressline.sources import partitioned
from pressline.sources.key_ranges import read_key_range_slices
from pressline.sources.tables import read_table

REVENUE_COLUMNS = ["user_id", "total_revenue", "revenue_date"]


def users_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_users", USERS_SCHEMA)


def purchases_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases", PURCHASES_SCHEMA)


def revenue_history_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_history", REVENUE_SCHEMA)


def daily_revenue(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every known user's total for ``day``, zero-filled."""
    return revenue.daily_revenue(users_table(spark, folder), purchases_table(spark, folder), day)


def daily_revenue_shard(
    spark: SparkSession,
    folder: str,
    index: int = 0,
    count: int = 3,
    day: str = DEFAULT_DAY,
    key_space: int = DEFAULT_KEY_SPACE,
) -> DataFrame:
    """The daily revenue of one key-range shard, reading only that range."""
    return revenue.daily_revenue_shard(
        users_table(spark, folder), purchases_table(spark, folder), index, count, day, key_space
    )


def user_key_shards(spark: SparkSession, folder: str, count: int = 3, key_space: int = DEFAULT_KEY_SPACE) -> DataFrame:
    """Each user id in the key space with its shard."""
    return revenue.user_key_shards(users_table(spark, folder), count, key_space)


def shard_coverage_check(spark: SparkSession, folder: str, count: int = 3, key_space: int = DEFAULT_KEY_SPACE) -> DataFrame:
    """Bounds and user counts of every shard."""
    return revenue.shard_coverage(spark, users_table(spark, folder), count, key_space)


def parallel_key_range_read(
    spark: SparkSession, folder: str, lower: int = 0, upper: int = DEFAULT_KEY_SPACE, slices: int = 4
) -> DataFrame:
    """The users table read in ``slices`` key-range slices; every row once."""
    return read_key_range_slices(users_table(spark, folder), "user_id", lower, upper, slices)


def read_revenue_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*REVENUE_COLUMNS)


def create_revenue_table(spark: SparkSession, table: str, location: str, by_shard: bool = False) -> None:
    """Create the revenue table (partitioned by day, and by shard for fanned-out runs)."""
    schema = REVENUE_SCHEMA
    parts = ["revenue_date"]
    if by_shard:
        schema = T.StructType([*REVENUE_SCHEMA.fields, T.StructField("shard", T.IntegerType())])
        parts = ["revenue_date", "shard"]
    partitioned.create_table(spark, table, schema, location, parts)


def append_daily_revenue_to(spark: SparkSession, folder: str, table: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Append ``day``'s revenue rows to revenue table ``table`` in one commit."""
    partitioned.append(spark, table, daily_revenue(spark, folder, day))
    return read_revenue_table(spark, table)


def replace_revenue_day_in(spark: SparkSession, folder: str, table: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write ``day``'s revenue as the whole of that day's partition; safe to re-run."""
    partitioned.replace_partitions(spark, table, daily_revenue(spark, folder, day), ["revenue_date"], [(day,)])
    return read_revenue_table(spark, table)


def upsert_daily_revenue_into(spark: SparkSession, folder: str, table: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Merge ``day``'s revenue into the table by (user_id, revenue_date)."""
    partitioned.merge_by_key(
        spark, table, daily_revenue(spark, folder, day), ["user_id", "revenue_date"], ["revenue_date"]
    )
    return read_revenue_table(spark, table)


def run_revenue_shard(
    spark: SparkSession,
    folder: str,
    table: str,
    index: int,
    count: int,
    day: str = DEFAULT_DAY,
    key_space: int = DEFAULT_KEY_SPACE,
) -> None:
    """One task of the fanned-out job: its shard's totals become its own (day, shard) partition.

    The task reads only its key range, and a re-run replaces the rows it wrote before.
    """
    rows = revenue.daily_revenue_shard(
        users_table(spark, folder), purchases_table(spark, folder), index, count, day, key_space
    ).withColumn("shard", F.lit(index))
    partitioned.replace_partitions(spark, table, rows, ["revenue_date", "shard"], [(day, str(index))])


def daily_revenue_run_into(
    spark: SparkSession,
    folder: str,
    table: str,
    day: str = DEFAULT_DAY,
    count: int = 3,
    key_space: int = DEFAULT_KEY_SPACE,
    at_once: int = 8,
) -> DataFrame:
    """The whole daily job: all ``count`` shard tasks, ``at_once`` of them at a time, then the table read back.

    ``table`` is partitioned by day and shard; rows written by other means carry a shard
    outside ``0 .. count-1`` (such as -1), so no task ever replaces them.
    """
    with ThreadPoolExecutor(at_once) as pool:
        tasks = [pool.submit(run_revenue_shard, spark, folder, table, index, count, day, key_space) for index in range(count)]
    for task in tasks:
        task.result()
    return read_revenue_table(spark, table)


def revenue_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled revenue for every user and day of the history, written partitioned by day."""
    out = run_dir(spark, "revenue_backfill") + "/revenue"
    rows = revenue.revenue_backfill(users_table(spark, folder), purchases_table(spark, folder))
    # Rebalancing puts a day in a few files; Spark sizes the tasks and splits a large day.
    rows.hint("rebalance", "revenue_date").write.mode("errorifexists").partitionBy("revenue_date").parquet(out)
    return spark.read.parquet(out).select(*REVENUE_COLUMNS)


def generate_users(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """Generated users appended to a fresh users table, read back."""
    out = run_dir(spark, "generate_users") + "/users"
    generate.generate_users(spark, n).write.mode("append").parquet(out)
    return spark.read.schema(USERS_SCHEMA).parquet(out)


def generate_purchases(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, seed: int = 42) -> DataFrame:
    """One day of generated purchases for every user, appended to a fresh purchases table."""
    out = run_dir(spark, "generate_purchases") + "/purchases"
    generate.generate_purchases(users_table(spark, folder), day, seed).write.mode("append").parquet(out)
    return spark.read.schema(PURCHASES_SCHEMA).parquet(out)


def append_generated_purchases_to(
    spark: SparkSession, folder: str, table: str, day: str = DEFAULT_DAY, seed: int = 42
) -> DataFrame:
    """Append one day of generated purchases for every user to purchases table ``table``."""
    made = generate.new_purchases(users_table(spark, folder), spark.table(table), day, seed)
    partitioned.append(spark, table, made)
    return spark.table(table)


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of unknown users, written to a quarantine table and read back."""
    out = run_dir(spark, "orphan_purchases") + "/quarantine"
    orphans = revenue.orphan_purchases(users_table(spark, folder), purchases_table(spark, folder))
    orphans.write.mode("errorifexists").parquet(out)
    return spark.read.schema(PURCHASES_SCHEMA).parquet(out)


def duplicate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.duplicate_purchases(purchases_table(spark, folder))


def user_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.user_duplicates(users_table(spark, folder))


def revenue_history_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_history_conflicts(revenue_history_table(spark, folder))


def daily_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.daily_purchase_totals(purchases_table(spark, folder))


def rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.rolling_7day_revenue(users_table(spark, folder), purchases_table(spark, folder))


def top_spenders_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return revenue.top_spenders_per_day(users_table(spark, folder), purchases_table(spark, folder), k)


def users_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.users_without_purchases(users_table(spark, folder), purchases_table(spark, folder))


def purchase_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.purchase_value_quantiles(purchases_table(spark, folder))


def past_purchases_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "past_purchases", PURCHASES_SCHEMA)


def _all_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return past_purchases_table(spark, folder).unionByName(purchases_table(spark, folder))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each first week who buy again in later weeks."""
    return revenue.buyer_retention(users_table(spark, folder), _all_purchases(spark, folder))


def user_revenue_forecast(spark: SparkSession, folder: str, day: str = "2024-01-24") -> DataFrame:
    """Each user's expected and actual revenue of the week after ``day``.

    The forecasts and, beside them, their summed error are written as tables; the error is logged too.
    """
    out = run_dir(spark, "user_revenue_forecast")
    revenue.user_revenue_forecast(users_table(spark, folder), _all_purchases(spark, folder), day).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    revenue.forecast_error(forecasts).write.parquet(f"{out}/error")
    error = spark.read.parquet(f"{out}/error").first()
    logging.getLogger(__name__).info("forecasts of %d users after %s: summed error %.0f", error["users"], day, error["summed_error"])
    return forecasts


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which the revenue table differs from what the past purchases add up to."""
    return revenue.revenue_reconciliation(
        users_table(spark, folder), past_purchases_table(spark, folder), revenue_history_table(spark, folder)
    )


def repair_revenue_history_in(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Recompute the days of revenue table ``table`` whose sum differs from the past purchases.

    Other days aren't touched.  Each day is replaced whole, so a run after a stop finds the days
    that are still wrong and ends with the same table.  The driver holds the list of wrong days.
    """
    users, past = users_table(spark, folder), past_purchases_table(spark, folder)
    checked = revenue.revenue_reconciliation(users, past, read_revenue_table(spark, table))
    days = [row["revenue_date"] for row in checked.where("differs").select("revenue_date").collect()]
    if days:
        rows = revenue.revenue_for_days(users, past, days).hint("rebalance", "revenue_date")
        partitioned.replace_partitions(spark, table, rows, ["revenue_date"], [(day,) for day in days])
    return read_revenue_table(spark, table)


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.approx_daily_buyers(purchases_table(spark, folder))


# Reference SQL (DuckDB dialect) over tables registered under their own names; the test
# suite compares each job above (with default parameters) with its statement.

_COUNTED = "(SELECT DISTINCT ON (txn_id) * FROM purchases)"
_KNOWN = "(SELECT DISTINCT user_id FROM shop_users)"

DAILY_REVENUE_SQL = f"""
WITH t AS (SELECT user_id, sum(value) AS s FROM {_COUNTED} WHERE purchase_date = DATE '2024-01-15' GROUP BY 1)
SELECT u.user_id, CAST(coalesce(t.s, 0) AS BIGINT) AS total_revenue, DATE '2024-01-15' AS revenue_date
FROM {_KNOWN} u LEFT JOIN t USING (user_id)
"""

DAILY_REVENUE_SHARD_SQL = f"""
WITH t AS (SELECT user_id, sum(value) AS s FROM {_COUNTED} WHERE purchase_date = DATE '2024-01-15' GROUP BY 1)
SELECT u.user_id, CAST(coalesce(t.s, 0) AS BIGINT) AS total_revenue, DATE '2024-01-15' AS revenue_date
FROM {_KNOWN} u LEFT JOIN t USING (user_id)
WHERE u.user_id BETWEEN 0 AND 3332
"""

USER_KEY_SHARDS_SQL = f"""
SELECT user_id, CAST(((user_id + 1) * 3 - 1) // 10000 AS INTEGER) AS shard
FROM {_KNOWN} WHERE user_id >= 0 AND user_id < 10000
"""

SHARD_COVERAGE_CHECK_SQL = f"""
WITH s AS (SELECT CAST(i AS INTEGER) AS shard, CAST(10000 * i // 3 AS BIGINT) AS lo,
                  CAST(10000 * (i + 1) // 3 - 1 AS BIGINT) AS hi FROM range(3) r(i))
SELECT s.shard, s.lo, s.hi, CAST(count(u.user_id) AS BIGINT) AS users
FROM s LEFT JOIN {_KNOWN} u ON u.user_id BETWEEN s.lo AND s.hi
GROUP BY 1, 2, 3
"""

PARALLEL_KEY_RANGE_READ_SQL = "SELECT user_id, username, created_at FROM shop_users"

REVENUE_BACKFILL_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE)
           AS revenue_date FROM purchases),
t AS (SELECT user_id, purchase_date AS revenue_date, sum(value) AS s FROM {_COUNTED} GROUP BY 1, 2)
SELECT u.user_id, CAST(coalesce(t.s, 0) AS BIGINT) AS total_revenue, d.revenue_date
FROM {_KNOWN} u CROSS JOIN d LEFT JOIN t ON t.user_id = u.user_id AND t.revenue_date = d.revenue_date
"""

GENERATE_USERS_SQL = """
SELECT CAST(i AS BIGINT) AS user_id, 'user' || CAST(i AS VARCHAR) AS username,
       TIMESTAMP '2000-01-01 00:00:00' AS created_at
FROM range(10000) r(i)
"""

_DRAW = "(('0x' || substr(md5(concat_ws(':', '42', '2024-01-15', {parts})), 1, 8))::BIGINT)"

GENERATE_PURCHASES_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
k AS (SELECT user_id, {_DRAW.format(parts="CAST(user_id AS VARCHAR), 'count'")} % 11 AS n FROM u),
p AS (SELECT user_id, unnest(range(n)) AS p FROM k)
SELECT CAST(user_id * 10 + p + 1 AS BIGINT) AS txn_id, user_id,
       CAST(1 + {_DRAW.format(parts="CAST(user_id AS VARCHAR), CAST(p AS VARCHAR)")} % 1000 AS BIGINT) AS value,
       DATE '2024-01-15' AS purchase_date
FROM p
"""

ORPHAN_PURCHASES_SQL = f"""
SELECT DISTINCT txn_id, user_id, value, purchase_date FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM {_KNOWN} u WHERE u.user_id = p.user_id)
"""

DUPLICATE_PURCHASES_SQL = """
SELECT txn_id, count(*) AS copies FROM purchases GROUP BY 1 HAVING count(*) > 1
"""

USER_DUPLICATES_SQL = """
SELECT user_id, count(*) AS copies, count(DISTINCT {'u': username, 'c': created_at}) AS variants
FROM shop_users GROUP BY 1 HAVING count(*) > 1
"""

REVENUE_HISTORY_CONFLICTS_SQL = """
SELECT user_id, revenue_date, count(*) AS copies, count(DISTINCT total_revenue) AS distinct_totals,
       min(total_revenue) AS min_total, max(total_revenue) AS max_total
FROM revenue_history GROUP BY 1, 2 HAVING count(*) > 1
"""

DAILY_PURCHASE_TOTALS_SQL = f"""
SELECT purchase_date, count(*) AS purchases, CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM {_COUNTED} GROUP BY 1
"""

_KNOWN_DAILY = f"""(SELECT user_id, purchase_date, CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue
  FROM {_COUNTED} WHERE user_id IN (SELECT user_id FROM shop_users) GROUP BY 1, 2)"""

ROLLING_7DAY_REVENUE_SQL = f"""
SELECT user_id, purchase_date, revenue AS day_revenue,
       CAST(sum(revenue) OVER (PARTITION BY user_id ORDER BY purchase_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS revenue_7d
FROM {_KNOWN_DAILY}
"""

TOP_SPENDERS_PER_DAY_SQL = f"""
SELECT * FROM (
  SELECT purchase_date, CAST(row_number() OVER (PARTITION BY purchase_date ORDER BY revenue DESC, user_id) AS INTEGER)
         AS rank, user_id, revenue
  FROM {_KNOWN_DAILY}
) WHERE rank <= 10
"""

USERS_WITHOUT_PURCHASES_SQL = f"""
SELECT user_id FROM {_KNOWN} u WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = u.user_id)
"""

APPEND_DAILY_REVENUE_SQL = f"""
SELECT user_id, total_revenue, revenue_date FROM revenue_history
UNION ALL
SELECT * FROM ({DAILY_REVENUE_SQL})
"""

REPLACE_REVENUE_DAY_SQL = f"""
SELECT user_id, total_revenue, revenue_date FROM revenue_history WHERE revenue_date <> DATE '2024-01-15'
UNION ALL
SELECT * FROM ({DAILY_REVENUE_SQL})
"""

UPSERT_DAILY_REVENUE_SQL = f"""
WITH n AS ({DAILY_REVENUE_SQL})
SELECT h.user_id, h.total_revenue, h.revenue_date FROM revenue_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.user_id = h.user_id AND n.revenue_date = h.revenue_date)
UNION ALL
SELECT * FROM n
"""

DAILY_REVENUE_RUN_SQL = f"""
SELECT user_id, total_revenue, revenue_date FROM revenue_history
UNION ALL
SELECT * FROM ({DAILY_REVENUE_SQL}) WHERE user_id >= 0 AND user_id < 10000
"""

REPAIR_REVENUE_HISTORY_SQL = f"""
WITH t AS (SELECT user_id, purchase_date AS revenue_date, coalesce(sum(value), 0) AS s
           FROM (SELECT DISTINCT ON (txn_id) * FROM past_purchases) WHERE user_id IN (SELECT user_id FROM shop_users)
           GROUP BY 1, 2),
totals AS (SELECT revenue_date, total_revenue AS stored, 0 AS bought FROM revenue_history
           UNION ALL SELECT revenue_date, 0, s FROM t),
wrong AS (SELECT revenue_date FROM totals GROUP BY 1 HAVING sum(stored) <> sum(bought))
SELECT user_id, total_revenue, revenue_date FROM revenue_history WHERE revenue_date NOT IN (SELECT * FROM wrong)
UNION ALL
SELECT u.user_id, CAST(coalesce(t.s, 0) AS BIGINT), w.revenue_date
FROM {_KNOWN} u CROSS JOIN wrong w LEFT JOIN t ON t.user_id = u.user_id AND t.revenue_date = w.revenue_date
"""

STREAMING_DAILY_REVENUE_SQL = f"""
SELECT user_id, purchase_date, CAST(coalesce(sum(value), 0) AS BIGINT) AS total_revenue
FROM {_COUNTED} GROUP BY 1, 2
"""

BUYER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', purchase_date) AS DATE) AS week
  FROM (SELECT user_id, purchase_date FROM purchases UNION ALL SELECT user_id, purchase_date FROM past_purchases)
  WHERE user_id IN (SELECT user_id FROM shop_users)),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users, count(*) AS buyers,
       count(*) / cohort_users AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""
