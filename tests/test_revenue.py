"""Revenue rules on hand-worked rows, shard laws and generator reproducibility."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pressline.operators import generate, revenue
from pressline.plans import revenue as plans
from pressline.schemas import PURCHASES_SCHEMA, REVENUE_SCHEMA, USERS_SCHEMA
from pressline.sources import partitioned
from pressline.sources.key_ranges import read_key_range_slices, slice_predicates

DAY = "2024-01-15"
D15, D14 = dt.date(2024, 1, 15), dt.date(2024, 1, 14)


@pytest.fixture(scope="module")
def users(spark):
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(0, "a", t), (1, "b", t), (2, "c", t), (2, "C ", None)], USERS_SCHEMA
    )


@pytest.fixture(scope="module")
def purchases(spark):
    return spark.createDataFrame(
        [(1, 0, 10, D15), (2, 0, 5, D15), (2, 0, 5, D15), (3, 1, 7, D14), (4, 2, 3, D15), (5, 9, 100, D15),
         (6, 1, None, D15)],
        PURCHASES_SCHEMA,
    )


def test_daily_revenue_zero_fills_and_ignores_unknown(users, purchases):
    got = {r["user_id"]: r["total_revenue"] for r in revenue.daily_revenue(users, purchases, DAY).collect()}
    assert got == {0: 15, 1: 0, 2: 3}


def test_shard_bounds_cover_key_space_exactly():
    for count in (1, 3, 7, 139):
        bounds = [revenue.key_range(i, count, 10_000) for i in range(count)]
        assert bounds[0][0] == 0 and bounds[-1][1] == 9_999
        assert all(b[0] == a[1] + 1 for a, b in zip(bounds, bounds[1:]))
    assert [revenue.key_range(i, 3) for i in range(3)] == [(0, 3332), (3333, 6665), (6666, 9999)]


def test_shard_of_matches_ranges(spark):
    ids = spark.range(10_000).withColumnRenamed("id", "user_id")
    for count in (3, 139):
        got = ids.select("user_id", revenue.shard_of(F.col("user_id"), count).alias("s")).collect()
        for r in got[::97] + got[-2:]:
            lo, hi = revenue.key_range(r["s"], count)
            assert lo <= r["user_id"] <= hi


def test_shards_union_to_daily_revenue(spark, users, purchases):
    whole = sorted(revenue.daily_revenue(users, purchases, DAY).collect())
    parts = []
    for i in range(3):
        parts += revenue.daily_revenue_shard(users, purchases, i, 3, DAY, key_space=3).collect()
    assert sorted(parts) == whole


def test_key_range_slices_keep_every_row(spark):
    rows = [(None, "n"), (-5, "low"), (0, "a"), (3, "b"), (3, "b"), (50, "c"), (10_000, "high")]
    df = spark.createDataFrame(rows, "user_id long, username string")
    for n in (1, 2, 4, 9):
        assert len(slice_predicates("user_id", 0, 10, n)) == n
        assert sorted(read_key_range_slices(df, "user_id", 0, 10, n).collect(), key=str) == sorted(
            df.collect(), key=str
        )


def test_generated_purchases_do_not_depend_on_partitioning(spark):
    users = generate.generate_users(spark, 500)
    a = generate.generate_purchases(users.repartition(1), DAY, 7)
    b = generate.generate_purchases(users.repartition(13), DAY, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.count("*").alias("n"), F.avg("value").alias("v"), F.countDistinct("txn_id").alias("t")).first()
    assert stats["n"] == stats["t"]
    assert 4.0 < stats["n"] / 500 < 6.0 and 440 < stats["v"] < 560


def test_generated_users(spark):
    rows = generate.generate_users(spark, 3).collect()
    assert [r["username"] for r in rows] == ["user0", "user1", "user2"]
    assert rows[0]["created_at"] == dt.datetime(2000, 1, 1)


def test_replace_day_is_idempotent_and_upsert_merges(spark, users, purchases, scratch):
    import uuid

    from pressline.plans.revenue import create_revenue_table

    history = spark.createDataFrame(
        [(0, 1, D14), (0, 9, D15), (0, 9, D15), (7, 4, D15)], "user_id long, total_revenue long, revenue_date date"
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rev_tests LOCATION '{scratch}/db'")
    table = f"rev_tests.r_{uuid.uuid4().hex[:8]}"
    create_revenue_table(spark, table, f"{scratch}/rev")
    partitioned.append(spark, table, history)

    def rows():
        return sorted(spark.table(table).select("user_id", "total_revenue", "revenue_date").collect())

    day_rows = revenue.daily_revenue(users, purchases, DAY)
    partitioned.merge_by_key(spark, table, day_rows, ["user_id", "revenue_date"], ["revenue_date"])
    once = rows()
    assert once == sorted([(0, 1, D14), (7, 4, D15), (0, 15, D15), (1, 0, D15), (2, 3, D15)])
    partitioned.merge_by_key(spark, table, day_rows, ["user_id", "revenue_date"], ["revenue_date"])
    assert rows() == once
    for _ in range(2):
        partitioned.replace_partitions(spark, table, day_rows, ["revenue_date"])
    assert rows() == sorted([(0, 1, D14), (0, 15, D15), (1, 0, D15), (2, 3, D15)])


def test_reports_on_odd_rows(spark, users, purchases):
    assert {r["txn_id"]: r["copies"] for r in revenue.duplicate_purchases(purchases).collect()} == {2: 2}
    assert [tuple(r) for r in revenue.user_duplicates(users).collect()] == [(2, 2, 2)]
    assert [r["txn_id"] for r in revenue.orphan_purchases(users, purchases).collect()] == [5]
    totals = {r["purchase_date"]: tuple(r)[1:] for r in revenue.daily_purchase_totals(purchases).collect()}
    assert totals[D15] == (5, 118, 4)
    top = revenue.top_spenders_per_day(users, purchases).where(F.col("purchase_date") == D15).collect()
    assert [(r["rank"], r["user_id"], r["revenue"]) for r in top] == [(1, 0, 15), (2, 2, 3), (3, 1, 0)]


def test_rolling_window_spans_seven_calendar_days(spark, users):
    rows = [(i, 0, 1, dt.date(2024, 1, d)) for i, d in enumerate([1, 2, 7, 8, 20], start=1)]
    roll = revenue.rolling_7day_revenue(users, spark.createDataFrame(rows, PURCHASES_SCHEMA)).collect()
    assert {r["purchase_date"].day: r["revenue_7d"] for r in roll} == {1: 1, 2: 2, 7: 3, 8: 3, 20: 1}


def test_backfill_fills_every_day(spark, users, purchases):
    back = revenue.revenue_backfill(users, purchases)
    assert back.count() == 3 * 2
    got = {(r["user_id"], r["revenue_date"]): r["total_revenue"] for r in back.collect()}
    assert got[(1, D14)] == 7 and got[(0, D15)] == 15 and got[(2, D14)] == 0


def test_shard_and_day_filters_reach_the_scans(spark, sf001):
    from pressline.plans import revenue as jobs

    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = jobs.daily_revenue_shard(spark, sf001, 1, 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    for scan in scans:
        pushed = scan.split("PushedFilters: [")[1].split("]")[0]
        assert "GreaterThanOrEqual(user_id,3333)" in pushed and "LessThanOrEqual(user_id,6665)" in pushed
    assert any("EqualTo(purchase_date,2024-01-15)" in s for s in scans)


@pytest.fixture
def new_table(spark, scratch):
    """Creates an empty catalog table of a schema and gives its name."""
    import uuid

    def create(schema, partition_by=()):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_tests LOCATION '{scratch}/db'")
        name = f"shop_tests.t_{uuid.uuid4().hex[:8]}"
        partitioned.create_table(spark, name, schema, f"{scratch}/{name}", partition_by)
        return name

    return create


def test_repair_replaces_only_wrong_days(spark, users, purchases, scratch, new_table):
    from pressline.plans import revenue as jobs

    users.write.parquet(f"{scratch}/shop_users.parquet")
    purchases.write.parquet(f"{scratch}/past_purchases.parquet")
    table = new_table(REVENUE_SCHEMA, ["revenue_date"])
    old = dt.date(2023, 12, 1)
    # The 14th adds up, though to another user; the 15th is missing; nothing was bought on the old day.
    stored = [(0, 7, D14), (0, 0, D14), (0, 0, D14), (1, 9, old)]
    partitioned.append(spark, table, spark.createDataFrame(stored, REVENUE_SCHEMA))
    expected = sorted([*stored[:3], (0, 15, D15), (1, 0, D15), (2, 3, D15), (0, 0, old), (1, 0, old), (2, 0, old)])
    for _ in range(2):
        assert sorted(map(tuple, jobs.repair_revenue_history_in(spark, scratch, table).collect())) == expected


def test_generated_purchases_are_added_under_new_ids(spark, purchases, scratch, new_table):
    from pressline.plans import revenue as jobs

    ids = spark.createDataFrame([(-3, "a", None), (0, "b", None), (0, "b", None), (9_000_000_000_000, "c", None)], USERS_SCHEMA)
    ids.write.parquet(f"{scratch}/shop_users.parquet")
    table = new_table(PURCHASES_SCHEMA)
    partitioned.append(spark, table, purchases)
    rows = [tuple(row) for row in jobs.append_generated_purchases_to(spark, scratch, table, DAY).collect()]
    made = list(rows)
    for row in purchases.collect():
        made.remove(tuple(row))
    assert made and len({row[0] for row in made}) == len(made) and min(row[0] for row in made) > 6
    assert all(1 <= row[2] <= 1000 and row[3] == D15 for row in made)


def test_shard_tasks_run_together_and_again(spark, users, purchases, scratch):
    from pressline.plans import revenue as jobs

    users.write.parquet(f"{scratch}/shop_users.parquet")
    purchases.write.parquet(f"{scratch}/purchases.parquet")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shard_tests LOCATION '{scratch}/db'")
    jobs.create_revenue_table(spark, "shard_tests.revenue", f"{scratch}/revenue", by_shard=True)
    for _ in range(2):
        rows = jobs.daily_revenue_run_into(spark, scratch, "shard_tests.revenue", DAY, count=12, key_space=12).collect()
        assert sorted(map(tuple, rows)) == [(0, 15, D15), (1, 0, D15), (2, 3, D15)]


def test_forecast_rests_on_earlier_purchases_only(spark, users):
    day = dt.date(2024, 1, 24)
    # Made-up sums of user 0 in the last four weeks: 10, 20, 90, 0.
    rows = [(1, 0, 10, day), (2, 0, 20, day - dt.timedelta(7)), (3, 0, 90, day - dt.timedelta(20)), (3, 0, 90, day - dt.timedelta(20)),
            (4, 0, 999, day - dt.timedelta(28)), (5, 1, None, day), (6, 9, 50, day)]
    ahead = [(7, 0, 5, day + dt.timedelta(1)), (8, 0, 6, day + dt.timedelta(7)), (9, 0, 7, day + dt.timedelta(8)), (1, 0, 1, day + dt.timedelta(2))]
    before = revenue.user_revenue_forecast(users, spark.createDataFrame(rows, PURCHASES_SCHEMA), str(day))
    after = revenue.user_revenue_forecast(users, spark.createDataFrame(ahead + rows, PURCHASES_SCHEMA), str(day))
    assert {tuple(r) for r in before.collect()} == {(0, 15.0, 0), (1, 0.0, 0), (2, 0.0, 0)}
    assert {tuple(r) for r in after.collect()} == {(0, 15.0, 12), (1, 0.0, 0), (2, 0.0, 0)}
    assert tuple(revenue.forecast_error(after).first()) == (3, 3.0)


@pytest.mark.parametrize("size,bound", [("sf0.01", 0.75), ("sf0.1", 0.5)])
def test_forecast_beats_the_mean(spark, data_root, size, bound):
    got = plans.user_revenue_forecast(spark, f"{data_root}/{size}").collect()
    mean = sum(r["actual_revenue"] for r in got) / len(got)
    error = sum(abs(r["forecast_revenue"] - r["actual_revenue"]) for r in got)
    assert error <= bound * sum(abs(mean - r["actual_revenue"]) for r in got)
