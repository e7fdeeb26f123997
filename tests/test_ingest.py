"""Raw-line validation, quarantine law, schema inference, drift and JSON export round trips."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkConf
from pyspark.sql import functions as F

from pressline.plans import ingest
from pressline.schemas import ARTICLE_SCHEMA
from pressline.session import one_per_executor
from pressline.sources import json_export, raw_lines
from pressline.sources.tables import read_article_lines
from tests.articles_fixture import GOLDEN, golden_df

GOOD = json.dumps(GOLDEN[0])


# The malformed and mistyped lines below are made up for the test.
@pytest.mark.parametrize(
    "line,status",
    [
        (GOOD, "valid"),
        ("", "malformed"),
        (GOOD[:40], "malformed"),
        (GOOD + " x", "malformed"),
        ("[1]", "malformed"),
        ("5", "malformed"),
        ('{"author": 5}', "type_mismatch"),
        ('{"thread": {"domain_rank": "7"}}', "type_mismatch"),
        ('{"thread": {"spam_score": "n/a"}}', "type_mismatch"),
        ('{"thread": {"spam_score": 3}}', "valid"),
        ('{"ord_in_thread": 1.5}', "type_mismatch"),
        ('{"entities": {"persons": [{"name": 1}]}}', "type_mismatch"),
        ('{"extra": {"a": [1]}, "uuid": null}', "valid"),
        ('{"external_links": [null, "x"]}', "valid"),
        ('{"external_links": "x"}', "type_mismatch"),
    ],
)
def test_check_line(line, status):
    assert raw_lines.check_line(line)[0] == status


def test_drift_paths():
    _, drift = raw_lines.check_line('{"extra": {"a": [{"b": 1}]}, "entities": {"persons": [{"name": "x", "z": 1}]}}')
    assert set(drift) == {
        ("extra", "unknown"), ("extra.a", "unknown"), ("extra.a.b", "unknown"), ("entities.persons.z", "unknown")
    }


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f1", i + 1, line) for i, line in enumerate(rows)], "source_file string, line_no long, line string"
    )


def test_ingest_law_and_nested_round_trip(spark, scratch):
    # the truncated and mistyped lines are made up for the test
    rows = [json.dumps(a) for a in GOLDEN] + ["", GOOD[:50], '{"thread": {"domain_rank": "7"}}', GOOD]
    stored = ingest.ingest_lines(spark, _lines(spark, rows), f"{scratch}/t", f"{scratch}/q")
    assert stored.count() == 7
    assert spark.read.parquet(f"{scratch}/q").count() == 3
    back = stored.select(*ARTICLE_SCHEMA.fieldNames())
    expect = golden_df(spark).unionByName(golden_df(spark).limit(1))
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_quarantine_reasons(spark):
    # lines made up for the test: empty, two objects on one line, a mistyped field
    rows = ["", '{"a": 1} {"b": 2}', '{"thread": {"spam_score": "n/a"}}', GOOD]
    got = {r["line_no"]: r["reason"] for r in raw_lines.quarantined(raw_lines.classify_lines(_lines(spark, rows))).collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "type_mismatch"}


def test_infer_schema_merges_types(spark, scratch):
    rows = ['{"a": 1, "b": "x", "c": []}', '{"a": 2.5, "b": 3, "d": {"z": null}}', "not json"]
    inferred, other = ingest.infer_schema(spark, _lines(spark, rows), scratch)
    paths = dict(raw_lines.schema_paths(inferred))
    assert other
    assert paths == {"a": "double", "b": "string", "c": "array<string>", "d": "struct<z:string>", "d.z": "string"}


def test_json_lines_round_trip(spark, scratch):
    arts = golden_df(spark)
    json_export.write_json_lines(arts, f"{scratch}/jl", 3)
    files = [f for f in __import__("os").listdir(f"{scratch}/jl") if f.endswith(".json")]
    assert 1 <= len(files) <= 3
    back = spark.read.schema(ARTICLE_SCHEMA).json(f"{scratch}/jl")
    assert back.exceptAll(arts).count() == 0 and arts.exceptAll(back).count() == 0
    assert spark.read.text(f"{scratch}/jl").where(F.col("value").contains('"highlightText":""')).count() == 6


def test_json_arrays_each_file_parses(spark, scratch):
    arts = golden_df(spark)
    json_export.write_json_arrays(arts, f"{scratch}/ja", 4)
    files = json_export.read_json_array_files(spark, f"{scratch}/ja").collect()
    assert 1 <= len(files) <= 4 and sum(f["records"] for f in files) == 6
    objs = [o for f in files for o in json.loads(f["content"])]
    back = spark.createDataFrame([(json.dumps(o),) for o in objs], "j string").select(
        F.from_json("j", ARTICLE_SCHEMA).alias("r")
    ).select("r.*")
    assert back.exceptAll(arts).count() == 0 and arts.exceptAll(back).count() == 0


def test_json_array_files_are_joined_from_pieces_one_per_executor(spark, scratch, monkeypatch):
    # Texts made up for the test: they hold what stands between two objects.
    rows = spark.range(300).select("id", F.lit("é\n,\n{").alias("text"))
    json_export.write_json_arrays(rows, f"{scratch}/ja", 3)
    asked = []
    monkeypatch.setattr(json_export, "one_per_executor", asked.append)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
        got = json_export.read_json_array_files(spark, f"{scratch}/ja").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert asked == [spark]
    assert sorted(r["content"] for r in got) == sorted(p.read_text() for p in Path(f"{scratch}/ja").glob("part-*"))
    assert [r["records"] for r in got] == [len(json.loads(r["content"])) for r in got]


def test_tasks_with_large_values_take_most_of_an_executor(spark):
    def cluster(**conf):
        settings = SparkConf(loadDefaults=False).setAll([(f"spark.{k.replace('_', '.')}", v) for k, v in conf.items()])
        return SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077", getConf=lambda: settings))

    assert [one_per_executor(cluster(executor_cores=n)).taskResources["cpus"].amount for n in "1245"] == [1, 2, 3, 3]
    assert one_per_executor(cluster(default_parallelism="9")) is None
    assert one_per_executor(spark) is None


def test_read_json_with_fixed_schema_round_trips(spark, scratch):
    from pressline.sources.json_files import infer_json_schema, read_json

    arts = golden_df(spark)
    json_export.write_json_lines(arts, f"{scratch}/j", 2)
    back = read_json(spark, f"{scratch}/j")
    assert back.exceptAll(arts).count() == 0 and arts.exceptAll(back).count() == 0
    inferred = infer_json_schema(spark, f"{scratch}/j")
    assert inferred["thread"].dataType["social"].dataType["stumbledupon"].dataType.simpleString() == (
        "struct<shares:bigint>"
    )


def test_staging_leaves_the_article_schema_alone(spark, scratch):
    from pressline.schemas import ARTICLE_FIELDS

    before = list(ARTICLE_SCHEMA.fieldNames())
    ingest.stage_by_day(golden_df(spark), f"{scratch}/s")
    ingest.stage_articles_by_day(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").count()
    assert ARTICLE_SCHEMA.fieldNames() == before == ARTICLE_FIELDS


def _expected_record(obj):
    """Flat record columns of a parsed JSON article, computed in plain Python."""
    def get(d, *path):
        for p in path:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
        return d

    def num(v):
        return None if v is None else float(v)

    thread_fields = ["uuid", "url", "site", "site_full", "site_section", "section_title", "site_type", "country",
                     "title", "title_full", "main_image", "published", "domain_rank", "participants_count",
                     "replies_count", "performance_score"]
    row = [get(obj, k) for k in ["uuid", "url", "author", "title", "text", "language", "published", "crawled",
                                  "ord_in_thread", "highlightText", "highlightTitle"]]
    row += [get(obj, "thread", f) for f in thread_fields] + [num(get(obj, "thread", "spam_score"))]
    row += [get(obj, "thread", "social", n, leaf) for n, leaf in [
        ("facebook", "comments"), ("facebook", "likes"), ("facebook", "shares"), ("gplus", "shares"),
        ("linkedin", "shares"), ("pinterest", "shares"), ("stumbledupon", "shares"), ("vk", "shares")]]
    return tuple(row)


def test_ingested_values_equal_a_plain_python_parse(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {(r[0], r[1]): tuple(r[2:]) for r in ingest.ingest_article_lines(spark, folder).collect()}
    lines = read_article_lines(spark, folder).collect()
    expected = {}
    for r in lines:
        status, _ = raw_lines.check_line(r["line"])
        if status == raw_lines.VALID:
            expected[(r["source_file"], r["line_no"])] = _expected_record(json.loads(r["line"]))
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == row


def test_ingest_appends_to_existing_tables(spark, scratch):
    rows = [json.dumps(a) for a in GOLDEN] + ["{"]
    for _ in range(2):
        stored = ingest.ingest_lines(spark, _lines(spark, rows), f"{scratch}/t", f"{scratch}/q")
    assert stored.count() == 12 and spark.read.parquet(f"{scratch}/q").count() == 2


def test_inference_with_no_object_line(spark, scratch):
    inferred, other = ingest.infer_schema(spark, _lines(spark, ["", "[1]", "x"]), scratch)
    assert other and len(inferred.fields) == 0


def test_raw_reports_skip_bad_lines_and_equal_the_reports_of_the_records(spark, scratch):
    from pressline.plans.news import report_table
    from tests.articles_fixture import LEXICON, article

    record = lambda k, name: article(
        f"u{k}", "s.com", f"http://s.com/{k}", "A", [(name, "positive")], [], [], ["http://x.org/1"], (k, 0, 0, 0, 0, 0), "good"
    )
    records = [record(1, "Ann Lee"), record(2, "Lee"), record(2, "Lee")]
    with open(f"{scratch}/crawl.json", "w") as file:
        file.write("\n".join([*map(json.dumps, records), "{broken", ""]))
    lexicon = spark.createDataFrame(LEXICON, "word string, polarity double")
    lexicon.write.parquet(f"{scratch}/sentiment_lexicon.parquet")
    got = {tuple(row) for row in ingest.raw_news_reports(spark, scratch).collect()}
    assert got == {tuple(row) for row in report_table(spark.createDataFrame(records, ARTICLE_SCHEMA), lexicon).collect()}
    assert {row for row in got if row[0] != "sentiment"} == {
        ("authors", 1, None, None, 1.0),
        ("mentions", 1, "Lee", None, 2.0),
        ("mentions", 2, "Ann Lee", None, 1.0),
        ("merged_mentions", 1, "Ann Lee", None, 3.0),
        ("links", 1, "x.org", "s.com", 3.0),
        ("most_shared", 1, "http://s.com/2", "s.com", 4.0),
        ("least_shared", 1, "http://s.com/1", "s.com", 1.0),
    }
