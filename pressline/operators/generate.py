"""Load-test generators for the revenue job: users of any size and reproducible purchases.

Draws are hashes of (seed, day, user, position), not ``rand()``, so the generated rows do
not depend on how Spark splits the work and can be recomputed after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Every generated user is created at this instant (UTC).
USER_CREATED_AT = "2000-01-01 00:00:00"
USERNAME_PREFIX = "user"
MAX_PURCHASES_PER_USER = 10
MAX_PURCHASE_VALUE = 1000


def generate_users(spark: SparkSession, n: int = 10_000) -> DataFrame:
    """Users ``0 .. n-1`` named ``user<id>``, all created at 2000-01-01 00:00:00 UTC."""
    created = F.to_timestamp(F.lit(USER_CREATED_AT + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return spark.range(n).select(
        F.col("id").alias("user_id"),
        F.concat(F.lit(USERNAME_PREFIX), F.col("id").cast("string")).alias("username"),
        created.alias("created_at"),
    )


def uniform_draw(seed: int, day: str, parts: list[Column], low: int, high: int) -> Column:
    """A uniform integer in ``[low, high]`` from the MD5 of ``seed:day:parts...``.

    The first 32 bits of the digest are taken as an unsigned integer, so any engine with
    MD5 can reproduce the draw.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(day), *[p.cast("string") for p in parts])
    bits = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return (F.lit(low) + F.pmod(bits, F.lit(high - low + 1))).cast("long")


def generate_purchases(users: DataFrame, day: str, seed: int) -> DataFrame:
    """For each distinct user, 0 to 10 purchases worth 1 to 1000 on ``day``.

    Purchase ``p`` of user ``u`` has ``txn_id = 10*u + p + 1``: unique within a day and
    computed in place, without a global numbering step.
    """
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    k = uniform_draw(seed, day, [F.col("user_id"), F.lit("count")], 0, MAX_PURCHASES_PER_USER)
    fanned = ids.select("user_id", F.posexplode(F.array_repeat(F.lit(0), k.cast("int"))).alias("p", "_z"))
    return fanned.select(
        (F.col("user_id") * 10 + F.col("p") + 1).cast("long").alias("txn_id"),
        "user_id",
        uniform_draw(seed, day, [F.col("user_id"), F.col("p")], 1, MAX_PURCHASE_VALUE).alias("value"),
        F.lit(day).cast("date").alias("purchase_date"),
    )


def new_purchases(users: DataFrame, purchases: DataFrame, day: str, seed: int) -> DataFrame:
    """``generate_purchases`` with ``txn_id`` values above all those of ``purchases``.

    The ids follow the order of the users, so they don't depend on how the work is split.
    """
    made = generate_purchases(users, day, seed)
    lowest = users.agg(F.min("user_id")).first()[0] or 0
    highest = purchases.agg(F.max("txn_id")).first()[0] or 0
    return made.withColumn("txn_id", F.col("txn_id") - F.lit(10 * lowest) + F.lit(highest))
