"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.schemas import ARTICLE_SCHEMA
from pressline.sources.json_files import read_json


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; with a schema, only those columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article records, always read with the fixed nested schema (never inferred).

    A folder without an ``articles.parquet`` is taken as a crawl's folder of ``*.json`` files, one
    record per line.
    """
    try:
        return read_table(spark, folder, "articles", ARTICLE_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_json(spark, f"{folder.rstrip('/')}/*.json", ARTICLE_SCHEMA)


def read_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw article lines: ``source_file, line_no, line``.

    A folder without an ``article_lines.parquet`` is taken as a crawl's folder of ``*.json`` files,
    whose lines have no number.
    """
    try:
        return read_table(spark, folder, "article_lines")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.read.text(f"{folder.rstrip('/')}/*.json", lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )


def read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_lexicon")
