"""Streaming jobs run over a data folder until the input is drained, then read back.

Each run keeps its checkpoint under a fresh folder of the shared work folder and its
results in catalog tables of database ``streams`` named for the run.  The same
``start_*`` functions of ``pressline.streaming.jobs`` run continuously when started with
``available_now=False``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pressline.functions.records import record_columns
from pressline.session import run_dir, work_dir
from pressline.streaming import jobs

DATABASE = "streams"


def table_glob(folder: str, name: str) -> str:
    """A glob naming exactly ``<folder>/<name>.parquet`` (file streams need a pattern or folder)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run(spark: SparkSession, job: str) -> tuple[str, str]:
    """(table name prefix, folder) for one run of ``job``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{work_dir(spark).rstrip('/')}/catalog/streams.db'")
    return f"{DATABASE}.{job}_{uuid.uuid4().hex[:12]}", run_dir(spark, job)


def streaming_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    table, out = _run(spark, "streaming_mention_counts")
    _drain(jobs.start_mention_counts(spark, table_glob(folder, "articles"), table, f"{out}/result", f"{out}/checkpoint"))
    return spark.table(table).drop("part")


def streaming_site_shares(spark: SparkSession, folder: str) -> DataFrame:
    table, out = _run(spark, "streaming_site_shares")
    _drain(jobs.start_site_shares(spark, table_glob(folder, "articles"), table, f"{out}/result", f"{out}/checkpoint"))
    return spark.table(table).drop("part")


def streaming_hourly_site_counts(spark: SparkSession, folder: str) -> DataFrame:
    table, out = _run(spark, "streaming_hourly_site_counts")
    _drain(
        jobs.start_hourly_site_counts(
            spark, table_glob(folder, "articles"), table, f"{out}/result", f"{out}/checkpoint"
        )
    )
    return spark.table(table).select("domain", "window_start", "records")


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    table, out = _run(spark, "streaming_daily_revenue")
    _drain(jobs.start_daily_revenue(spark, table_glob(folder, "purchases"), table, f"{out}/result", f"{out}/checkpoint"))
    return spark.table(table).select("user_id", "purchase_date", "total_revenue")


def streaming_article_ingest(spark: SparkSession, folder: str) -> DataFrame:
    table, out = _run(spark, "streaming_article_ingest")
    _drain(
        jobs.start_article_ingest(
            spark, table_glob(folder, "article_lines"), table, f"{table}_quarantine", out, f"{out}/checkpoint"
        )
    )
    return spark.table(table).select("source_file", "line_no", *record_columns())
