"""Hand-worked cases for table maintenance, schema inference, exact arithmetic and trend reports."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pressline.functions.times import parse_instant, utc_date
from pressline.operators import  revenue
from pressline.operators.graph import pagerank
from pressline.plans import ingest
from pressline.sources import json_export, partitioned, raw_lines
from pressline.sources.tables import read_articles

DAY = dt.date(2024, 1, 15)


def made(spark, scratch, name, schema, by):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rules LOCATION '{scratch}/db'")
    partitioned.create_table(spark, f"rules.{name}", schema, f"{scratch}/{name}", by)
    return f"rules.{name}"


def test_null_keys_merge_into_one_row(spark, scratch):
    schema = "site string, n long, day date"
    rows = lambda *given: spark.createDataFrame(given, schema)
    table = made(spark, scratch, "sites", rows((None, 1, DAY)).schema, ["day"])
    for n in (3, 6):
        partitioned.merge_by_key(spark, table, rows((None, n, DAY), ("b", n, DAY)), ["site", "day"], ["day"])
    assert sorted((r.site or "", r.n) for r in spark.table(table).collect()) == [("", 6), ("b", 6)]


def test_a_merge_may_touch_many_partitions(spark, scratch):
    days = spark.range(1500).select("id", F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("day"))
    table = made(spark, scratch, "many", days.schema, ["day"])
    partitioned.merge_by_key(spark, table, days.coalesce(1), ["id", "day"], ["day"])
    assert spark.table(table).count() == 1500


def test_replacing_a_day_without_rows_empties_it(spark, scratch):
    rows = spark.createDataFrame([(1, DAY), (2, DAY + dt.timedelta(1))], "id long, day date")
    table = made(spark, scratch, "emptied", rows.schema, ["day"])
    partitioned.replace_partitions(spark, table, rows, ["day"])
    partitioned.replace_partitions(spark, table, rows.limit(0), ["day"], [("2024-01-15",)])
    assert [r.id for r in spark.table(table).collect()] == [2]


def test_inferred_types(spark, scratch):
    # Lines made up for the test.
    lines = [
        '{"url": "a", "URL": 1, "empty": {}, "n": 12345678901234567890, "m": 1, "list": [], "none": null}',
        '{"m": 1.5, "mix": 1, "deep": [[{"x": true}]]}', '{"mix": "a", "deep": null}', "[1]",
    ]
    schema, other = ingest.infer_schema(spark, spark.createDataFrame([(x,) for x in lines], "line string"), scratch)
    assert other and dict(raw_lines.schema_paths(schema)) == {
        "url": "string", "URL": "bigint", "empty": "struct<>", "n": "bigint", "m": "double", "list": "array<string>",
        "none": "string", "mix": "string", "deep": "array<array<struct<x:boolean>>>", "deep.x": "boolean",
    }


def test_drift_goes_on_below_a_mistyped_field():
    _, drift = raw_lines.check_line('{"author": {"name": "x"}, "entities": [{"persons": [{"name": 5}]}]}')
    assert drift == [
        ("author", "mistyped"), ("author.name", "unknown"), ("entities", "mistyped"), ("entities.persons.name", "mistyped"),
    ]


def test_exports_write_no_empty_file(spark, scratch):
    one = spark.createDataFrame([(1, None)], "id long, name string")
    json_export.write_json_lines(one, scratch + "/lines")
    json_export.write_json_arrays(one, scratch + "/arrays")
    for folder in ("lines", "arrays"):
        files = [f for f in os.listdir(f"{scratch}/{folder}") if f.startswith("part-")]
        assert len(files) == 1
        with open(f"{scratch}/{folder}/{files[0]}") as file:
            assert json.load(file) in ({"id": 1, "name": None}, [{"id": 1, "name": None}])


def test_exact_shards_days_and_strict_times(spark):
    space = 10**17
    keys = [space // 3 - 1, space // 3, space - 1]
    df = spark.createDataFrame([(k,) for k in keys], "k long").select(revenue.shard_of(F.col("k"), 3, space).alias("s"))
    assert [r.s for r in df.collect()] == [next(i for i in range(3) if revenue.key_range(i, 3, space)[0] <= k <= revenue.key_range(i, 3, space)[1]) for k in keys]
    times = spark.createDataFrame([("9999-12-31T23:59:59.999999Z",), ("1969-12-31T23:59:59Z",), ("2018-01-03\n",)], "t string")
    assert [str(r.d) for r in times.select(utc_date(parse_instant("t")).alias("d")).collect()] == ["9999-12-31", "1969-12-31", "None"]


def test_unsettled_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="converged"):
        pagerank(spark, edges, max_iter=3)


def article(uuid, day, author="ann", persons=(), site="s", hosts=(), crawled="2018-02-01T00:00:00Z"):
    people = [{"name": name} for name in persons]
    return json.dumps({
        "uuid": uuid, "published": day, "crawled": crawled, "author": author, "url": "u", "entities": {"persons": people},
        "thread": {"site": site}, "external_links": [f"http://{host}/x" for host in hosts],
    })


def test_reconciliation_flags_days_that_differ(spark):
    users = spark.createDataFrame([(1,), (1,), (2,)], "user_id long")
    bought = [(1, 1, 5, DAY), (1, 1, 5, DAY), (2, 2, None, DAY), (3, 9, 7, DAY), (4, 9, 7, dt.date(2024, 1, 17))]
    purchases = spark.createDataFrame(bought, "txn_id long, user_id long, value long, purchase_date date")
    stored = spark.createDataFrame([(1, 5, DAY), (2, 4, dt.date(2024, 1, 16))], "user_id long, total_revenue long, revenue_date date")
    got = sorted(tuple(r)[1:] for r in revenue.revenue_reconciliation(users, purchases, stored).collect())
    assert got == [(0, 0, False), (4, 0, True), (5, 5, False)]
