"""Replacing tables and exports while others read them, and writing only what a change touches."""

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from pressline.operators import layout
from pressline.plans import ingest
from pressline.schemas import ARTICLE_SCHEMA
from pressline.sources import json_export, partitioned
from pressline.streaming import jobs
from tests.articles_fixture import golden_df


@pytest.fixture
def database(spark, scratch):
    name = "publishing_" + os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    return name


def test_readers_never_miss_a_table_that_is_laid_out_again(spark, scratch, database):
    day = dt.datetime(2024, 1, 1)
    source, target = "publishing_source", f"{database}.by_day"
    spark.createDataFrame([(k, day) for k in range(10)], "id long, ts timestamp").createOrReplaceTempView(source)
    meta = layout.TableMetadata(comment="batches", properties={"team": "x"})
    layout.relayout_table(spark, source, target, f"{scratch}/d", "ts", ["id"], meta)
    counts, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            try:
                counts.append(spark.table(target).count())
            except Exception as error:
                counts.append(repr(error))

    reader = threading.Thread(target=read)
    reader.start()
    for size in (20, 30, 40):
        spark.createDataFrame([(k, day) for k in range(size)], "id long, ts timestamp").createOrReplaceTempView(source)
        layout.relayout_table(spark, source, target, f"{scratch}/d", "ts", ["id"], meta)
    stop.set()
    reader.join()
    assert counts == sorted(counts) and {*counts} <= {10, 20, 30, 40}
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()}
    assert described["Comment"] == "batches"
    assert spark.table(target).count() == 40


def test_staging_and_exports_replace_what_was_there(spark, scratch, database):
    folder = f"{scratch}/tables"
    golden_df(spark).write.parquet(f"{folder}/articles.parquet")
    for _ in range(2):
        assert ingest.stage_articles_by_day(spark, folder, f"{database}.staged").count() == 6
        assert ingest.export_articles_json_lines(spark, folder, path=f"{scratch}/lines").count() == 6
        arrays = ingest.export_articles_json_arrays(spark, folder, 3, path=f"{scratch}/arrays")
        assert sum(r["records"] for r in arrays.collect()) == 6
    assert len(os.listdir(f"{scratch}/lines/versions")) == 2
    json_export.write_version(golden_df(spark).limit(2), f"{scratch}/lines", json_export.write_json_lines)
    assert spark.read.text(json_export.current_version(spark, f"{scratch}/lines")).count() == 2
    with pytest.raises(FileNotFoundError):
        json_export.current_version(spark, f"{scratch}/nothing")


def part_files(spark, table):
    files = spark.table(table).select("part", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {(r["part"], r["file"]) for r in files}


def test_merging_one_article_writes_one_part(spark, scratch, database):
    table = f"{database}.articles"
    rows = golden_df(spark).limit(1).drop("uuid").crossJoin(spark.range(60).select(F.col("id").cast("string").alias("uuid")))
    ingest.current_article_table(spark, rows.select(*ARTICLE_SCHEMA.fieldNames()), table, f"{scratch}/t", parts=7)
    before = part_files(spark, table)
    new = spark.table(table).where("uuid = '5'").withColumn("text", F.lit("new")).withColumns({"source_file": F.lit("f"), "line_no": F.lit(1)})
    ingest.upsert_records(spark, table, new)
    assert len({part for part, _ in before}) == 7
    assert len({part for part, _ in before - part_files(spark, table)}) == 1
    assert spark.table(table).count() == 60
    assert [r["uuid"] for r in spark.table(table).where("text = 'new'").collect()] == ["5"]


def test_a_batch_with_one_name_writes_one_part(spark, scratch, database):
    table, source = f"{database}.mentions", f"{scratch}/source"

    def add(names):
        person = F.struct(F.col("name"), F.lit(None).cast("string").alias("sentiment"))
        rows = spark.createDataFrame([(name,) for name in names], "name string")
        empty = golden_df(spark).limit(1).select("entities").schema["entities"].dataType
        rows = rows.select(F.from_json(F.to_json(F.struct(F.array(person).alias("persons"))), empty).alias("entities"))
        rows.coalesce(1).write.mode("append").parquet(source)
        jobs.start_mention_counts(spark, source, table, f"{scratch}/r", f"{scratch}/c").awaitTermination()

    add([f"name {k}" for k in range(60)])
    before = part_files(spark, table)
    add(["name 3", None])
    add(["name 3"])
    after = part_files(spark, table)
    add(["name 3"])
    assert len({part for part, _ in before}) == 8
    assert len({part for part, _ in after - part_files(spark, table)}) == 1
    counts = {r["person"]: r["mentioned_count"] for r in spark.table(table).collect()}
    assert (counts["name 3"], counts[None], counts["name 4"], len(counts)) == (4, 1, 1, 61)


def test_partition_values_with_special_characters(spark, scratch, database):
    table, values = f"{database}.odd", ["plain", "a:b", "x/y", "50%", "a b+c", "ü", "%3A", None]
    partitioned.create_table(spark, table, spark.createDataFrame([], "n long, kind string").schema, f"{scratch}/odd", ["kind"])
    for n in (1, 2):
        partitioned.replace_partitions(spark, table, spark.createDataFrame([(n, v) for v in values], "n long, kind string"), ["kind"])
        assert sorted(spark.table(table).collect(), key=str) == sorted([(n, v) for v in values], key=lambda r: f"Row(n={r[0]}, kind={r[1]!r})")
