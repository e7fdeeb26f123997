"""Ingesting raw article lines, staging and exporting the article table.

Written tables go under the session's shared work folder; each job returns what it wrote,
read back, so the result is what a later reader of the table sees.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.functions.records import record_columns
from pressline.functions.times import parse_instant, utc_date
from pressline.operators import news
from pressline.operators.news import LONG_MAX, current_articles, published_at
from pressline.operators.news import unparsed_published_dates as flagged_dates
from pressline.plans.news import report_table
from pressline.schemas import ARTICLE_FIELDS, ARTICLE_SCHEMA
from pressline.session import run_dir, work_dir
from pressline.sources import json_export, raw_lines
from pressline.sources.partitioned import (
    create_table,
    drop_external_table,
    key_part,
    publish_view,
    replace_partitions,
    table_parts,
)
from pressline.sources.tables import read_article_lines, read_articles, read_lexicon

#: Parts of a new article table.
ARTICLE_PARTS = 16
LINE_KEY = ["source_file", "line_no"]


def flat_ingested(records: DataFrame) -> DataFrame:
    """Flat record columns of ingested records, keyed by file and line."""
    return records.select(*LINE_KEY, *record_columns())


def _rows_in(spark: SparkSession, path: str) -> int:
    """Rows of the Parquet table at ``path``; 0 when it does not exist yet."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validate raw lines, append valid records to ``table`` and invalid lines to ``quarantine``.

    The lines are classified once (kept in memory and on disk for the two writes).  After
    writing, the rows added to the two tables must add up to the input lines.
    Returns the article table.
    """
    before = _rows_in(spark, table) + _rows_in(spark, quarantine)
    classified = raw_lines.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw_lines.parse_records(classified).write.mode("append").parquet(table)
        raw_lines.quarantined(classified).write.mode("append").parquet(quarantine)
        total = classified.count()
    finally:
        classified.unpersist()
    added = _rows_in(spark, table) + _rows_in(spark, quarantine) - before
    if added != total:
        raise RuntimeError("valid plus quarantined lines do not add up to the input lines")
    return spark.read.parquet(table)


def ingest_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw lines as flat records, after writing the article table and the quarantine."""
    out = run_dir(spark, "ingest_article_lines")
    stored = ingest_lines(spark, read_article_lines(spark, folder), f"{out}/articles", f"{out}/quarantine")
    return flat_ingested(stored)


def raw_news_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All news reports over the valid raw lines, from the article table that these are written to."""
    out = run_dir(spark, "raw_news_reports")
    stored = ingest_lines(spark, read_article_lines(spark, folder), f"{out}/articles", f"{out}/quarantine")
    return report_table(stored, read_lexicon(spark, folder))


def article_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each post, from the article table and the valid raw lines."""
    lines = raw_lines.parse_records(raw_lines.classify_lines(read_article_lines(spark, folder)))
    return news.article_history(read_articles(spark, folder), flat_ingested(lines))


def corrupt_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that fail validation, with the reason."""
    return raw_lines.quarantined(raw_lines.classify_lines(read_article_lines(spark, folder)))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per unknown or mistyped field path."""
    return raw_lines.drift_report(raw_lines.classify_lines(read_article_lines(spark, folder)))


def infer_schema(spark: SparkSession, lines: DataFrame, workdir: str) -> tuple[T.StructType, bool]:
    """The merged schema over the lines that are JSON objects, and whether any line is not one.

    Every line is read.  The tasks reduce the lines to the kinds of value seen at each field;
    only these distinct pairs reach the driver.  The schema is saved as JSON text.
    """
    kinds = {(tuple(json.loads(row["place"])), row["kind"]) for row in raw_lines.field_kinds(lines).collect()}
    objects = kinds - {((), raw_lines.MALFORMED)}
    merged = raw_lines.merged_type(objects) if objects else T.StructType([])
    spark.createDataFrame([(merged.json(),)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{workdir}/schema"
    )
    return merged, ((), raw_lines.MALFORMED) in kinds


def infer_article_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One row per field path of the merged schema of all raw lines."""
    inferred, has_other = infer_schema(spark, read_article_lines(spark, folder), run_dir(spark, "infer_article_schema"))
    rows = raw_lines.schema_paths(inferred)
    if has_other:
        rows.append(("_corrupt_record", "string"))
    return spark.createDataFrame(rows, "path string, data_type string")


def stage_by_day(articles: DataFrame, path: str) -> None:
    """Write the nested records partitioned by UTC publication date (NULL in its own partition).

    ``path`` must not exist yet; a re-run stages into a new folder instead of appending.
    """
    dated = articles.withColumn("published_date", utc_date(published_at())).hint("rebalance", "published_date")
    dated.write.mode("errorifexists").partitionBy("published_date").parquet(path)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create database ``name`` under the shared work folder unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_dir(spark).rstrip('/')}/catalog/{name}.db'")


def stage_articles_by_day(spark: SparkSession, folder: str, table: str = "news.articles_by_day") -> DataFrame:
    """Make the articles the whole content of ``table``, by day, and read its flat record columns.

    ``table`` is a view of the copy staged last, so a re-run replaces its content in one step.
    """
    ensure_database(spark, table.split(".")[0])
    version = f"{table}__{uuid.uuid4().hex[:12]}"
    out = run_dir(spark, "stage_articles_by_day") + "/articles"
    stage_by_day(read_articles(spark, folder), out)
    schema = T.StructType([*ARTICLE_SCHEMA.fields, T.StructField("published_date", T.DateType())])
    create_table(spark, version, schema, out, ["published_date"])
    spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
    publish_view(spark, table, version)
    return spark.table(table).select(*record_columns(), "published_date")


def unparsed_published_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Records with an unreadable ``published``, written to a quarantine table and read back."""
    out = run_dir(spark, "unparsed_published_dates") + "/quarantine"
    flagged_dates(read_articles(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_articles_json_lines(spark: SparkSession, folder: str, num_files: int = 8, path: str | None = None) -> DataFrame:
    """Replace the export at ``path`` by every article row as a JSON line, and read the lines."""
    path = path or f"{work_dir(spark)}/exports/articles_json_lines"
    out = json_export.write_version(read_articles(spark, folder), path, json_export.write_json_lines, num_files)
    return spark.read.text(out).select(F.col("value").alias("json"))


def export_articles_json_arrays(spark: SparkSession, folder: str, num_files: int = 8, path: str | None = None) -> DataFrame:
    """Replace the export at ``path`` by files of JSON arrays: the number of records and the content of each."""
    path = path or f"{work_dir(spark)}/exports/articles_json_arrays"
    out = json_export.write_version(read_articles(spark, folder), path, json_export.write_json_arrays, num_files)
    return json_export.read_json_array_files(spark, out)


def upsert_records(spark: SparkSession, table: str, incoming: DataFrame) -> DataFrame:
    """Merge incoming article records into catalog table ``table`` by uuid.

    Per uuid the record with the latest ``crawled`` instant wins (NULL or unreadable
    lowest); on a tie an incoming record beats the stored one, and among incoming records
    the larger (source_file, line_no) wins.  Only the parts of the table that have an
    incoming uuid are read and written again.  Each switches in one metadata step, and a re-run
    after a stop gives the same table.
    """
    parts = table_parts(spark, table, ARTICLE_PARTS)
    new = incoming.where(F.col("uuid").isNotNull()).select(
        *ARTICLE_FIELDS, key_part(["uuid"], parts).alias("part"), F.lit(1).alias("_incoming"), "source_file", "line_no"
    )
    touched = [row["part"] for row in new.select("part").distinct().collect()]
    current = spark.table(table).where(F.col("part").isin(touched)).select(
        *ARTICLE_FIELDS,
        "part",
        F.lit(0).alias("_incoming"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
    )
    both = current.unionByName(new).withColumn("_crawled", parse_instant("crawled"))
    crawled_micros = F.coalesce(F.unix_micros(F.col("_crawled")), F.lit(-LONG_MAX - 1))
    rec = F.struct(*ARTICLE_FIELDS)
    pick = F.max(F.struct(crawled_micros.alias("k"), "_incoming", "source_file", "line_no", rec.alias("rec")))
    merged = both.groupBy("part", "uuid").agg(pick.alias("p")).select("p.rec.*", "part")
    replace_partitions(spark, table, merged, ["part"])
    return spark.table(table)


def upsert_article_lines_into(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Merge the valid raw lines into article table ``table``; invalid lines go to a quarantine."""
    out = run_dir(spark, "upsert_article_lines")
    classified = raw_lines.classify_lines(read_article_lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw_lines.quarantined(classified).write.mode("append").parquet(f"{out}/quarantine")
        incoming = raw_lines.parse_records(classified)
        merged = upsert_records(spark, table, incoming)
    finally:
        classified.unpersist()
    return merged.select(*record_columns())


def current_article_table(spark: SparkSession, articles: DataFrame, table: str, location: str, parts: int = ARTICLE_PARTS) -> None:
    """Create catalog table ``table`` holding one current record per uuid of ``articles``.

    It is split into ``parts`` by a hash of the uuid; choose as many as keep a part at a few
    files, because a merge writes whole parts.
    """
    schema = T.StructType([*ARTICLE_SCHEMA.fields, T.StructField("part", T.IntegerType())])
    drop_external_table(spark, table)
    create_table(spark, table, schema, f"{location.rstrip('/')}/{uuid.uuid4().hex}", ["part"])
    rows = current_articles(articles).withColumn("part", key_part(["uuid"], table_parts(spark, table, parts)))
    replace_partitions(spark, table, rows, ["part"])
