"""Streaming jobs: mention counts, site shares, hourly site counts, daily revenue, raw-line ingest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pressline.functions.social import record_shares
from pressline.functions.times import utc_date
from pressline.operators.news import published_at
from pressline.schemas import ARTICLE_SCHEMA, PURCHASES_SCHEMA
from pressline.sources import partitioned, raw_lines

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a glob) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _merge_result(table: str, location: str, keys: list[str], partition_col: str):
    """Sink that merges each batch's changed keys into the partitions of ``table`` they touch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partitioned.create_table(spark, table, batch.schema, location, [partition_col])
        partitioned.merge_by_key(spark, table, batch, keys, [partition_col])

    return sink


def _start_update(
    agg: DataFrame,
    table: str,
    location: str,
    checkpoint: str,
    available_now: bool,
    name: str,
    keys: list[str],
    partition_col: str,
) -> StreamingQuery:
    """Run ``agg`` in update mode, merging each batch's changed keys into the result table."""
    partitioned.create_table(agg.sparkSession, table, agg.schema, location, [partition_col])
    writer = (
        agg.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(_merge_result(table, location, keys, partition_col))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _start_by_key(
    agg: DataFrame, table: str, location: str, checkpoint: str, available_now: bool, name: str, key: str, parts: int
) -> StreamingQuery:
    """Run ``agg`` in update mode, with a result table split into ``parts`` by a hash of ``key``.

    A batch writes only the parts again that hold a key it changed.
    """
    schema = T.StructType([*agg.schema.fields, T.StructField("part", T.IntegerType())])
    partitioned.create_table(agg.sparkSession, table, schema, location, ["part"])
    parts = partitioned.table_parts(agg.sparkSession, table, parts)
    placed = agg.withColumn("part", partitioned.key_part([key], parts))
    return _start_update(placed, table, location, checkpoint, available_now, name, [key, "part"], "part")


def mention_counts_stream(articles: DataFrame) -> DataFrame:
    """Running person mention counts (elements, NULL names as one group)."""
    return (
        articles.select(F.explode("entities.persons").alias("e"))
        .groupBy(F.col("e.name").alias("person"))
        .agg(F.count(F.lit(1)).alias("mentioned_count"))
    )


def site_shares_stream(articles: DataFrame) -> DataFrame:
    """Running records and summed shares per site."""
    return articles.groupBy(F.col("thread.site").alias("domain")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(record_shares()).cast("long").alias("total_shares")
    )


def hourly_site_counts_stream(articles: DataFrame) -> DataFrame:
    """Running records per site and UTC publication hour.

    No watermark is set: a post published long ago still updates its hour whenever it
    arrives, so window state is kept for every (site, hour) seen.
    """
    ts = published_at()
    return (
        articles.where(ts.isNotNull())
        .groupBy(F.col("thread.site").alias("domain"), F.window(ts, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "domain",
            F.col("w.start").alias("window_start"),
            "records",
            utc_date(F.col("w.start")).alias("window_day"),
        )
    )


def daily_revenue_stream(purchases: DataFrame) -> DataFrame:
    """Running revenue per (user, purchase day); a re-sent ``txn_id`` counts once, late days update."""
    return (
        purchases.dropDuplicates(["txn_id"])
        .groupBy("user_id", "purchase_date")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total_revenue"))
    )


def start_mention_counts(
    spark, source, table, location, checkpoint, available_now=True, max_files_per_trigger=None, parts=8
):
    """Person mention counts kept in catalog table ``table`` (data under ``location``), in ``parts`` by name."""
    stream = read_stream(spark, source, ARTICLE_SCHEMA, max_files_per_trigger)
    return _start_by_key(mention_counts_stream(stream), table, location, checkpoint, available_now, "mention_counts", "person", parts)


def start_site_shares(
    spark, source, table, location, checkpoint, available_now=True, max_files_per_trigger=None, parts=8
):
    """Records and shares per site kept in catalog table ``table``, in ``parts`` by site."""
    stream = read_stream(spark, source, ARTICLE_SCHEMA, max_files_per_trigger)
    return _start_by_key(site_shares_stream(stream), table, location, checkpoint, available_now, "site_shares", "domain", parts)


def start_hourly_site_counts(
    spark, source, table, location, checkpoint, available_now=True, max_files_per_trigger=None
):
    """Hourly counts merged into catalog table ``table``, partitioned by the window's UTC day."""
    stream = read_stream(spark, source, ARTICLE_SCHEMA, max_files_per_trigger)
    return _start_update(
        hourly_site_counts_stream(stream), table, location, checkpoint, available_now, "hourly_site_counts",
        ["domain", "window_start", "window_day"], "window_day",
    )


def start_daily_revenue(spark, source, table, location, checkpoint, available_now=True, max_files_per_trigger=None):
    """Per-user daily revenue merged into catalog table ``table``, partitioned by purchase date."""
    stream = read_stream(spark, source, PURCHASES_SCHEMA, max_files_per_trigger)
    return _start_update(
        daily_revenue_stream(stream), table, location, checkpoint, available_now, "daily_revenue",
        ["user_id", "purchase_date"], "purchase_date",
    )


def _ingest_batch(table: str, quarantine: str, location: str):
    """Write one micro-batch: valid records and quarantined lines, each as partition ``batch_id=<id>``.

    A replayed batch replaces its own partition, so every line is stored exactly once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = raw_lines.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for rows, name in (
                (raw_lines.parse_records(classified), table),
                (raw_lines.quarantined(classified), quarantine),
            ):
                rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
                partitioned.create_table(spark, name, rows.schema, f"{location}/{name.split('.')[-1]}", ["batch_id"])
                partitioned.replace_partitions(spark, name, rows, ["batch_id"])
        finally:
            classified.unpersist()

    return sink


def start_article_ingest(
    spark, source, table, quarantine, location, checkpoint, available_now=True, max_files_per_trigger=None
) -> StreamingQuery:
    """Stream raw article lines into catalog tables ``table`` and ``quarantine``, exactly once per line."""
    batch_id = T.StructField("batch_id", T.LongType())
    records = T.StructType([*LINES_SCHEMA.fields[:2], *ARTICLE_SCHEMA.fields, batch_id])
    held = T.StructType([*LINES_SCHEMA.fields, T.StructField("reason", T.StringType()), batch_id])
    for name, schema in ((table, records), (quarantine, held)):
        partitioned.create_table(spark, name, schema, f"{location}/{name.split('.')[-1]}", ["batch_id"])
    stream = read_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    writer = (
        stream.writeStream.queryName("article_ingest")
        .foreachBatch(_ingest_batch(table, quarantine, location))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
