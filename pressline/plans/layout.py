"""Re-layout jobs for ``brew_batches`` and its catalog description.

The catalog tables describe several tables; the one re-laid here is schema ``brewing``,
table ``brew_batches``.  The source is registered as a temporary view over the Parquet
file, and the re-laid table is created as ``brewing.brew_batches_by_day`` in the session
catalog, with its data under the shared work folder.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.operators import layout
from pressline.session import run_dir, work_dir
from pressline.sources.tables import read_table

DESCRIBED_SCHEMA = "brewing"
DESCRIBED_TABLE = "brew_batches"
SOURCE_VIEW = "brew_batches"
TARGET_TABLE = "brewing.brew_batches_by_day"
PARTITION_COLUMN = "brew_date"
DAY_COLUMN = "brew_day"
CLUSTER_COLUMNS = ["location"]
DEFAULT_DAY = "2023-06-15"


def relayout_column_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Column definitions of the described table, in column order."""
    return layout.column_definitions(
        read_table(spark, folder, "catalog_columns"),
        read_table(spark, folder, "catalog_field_paths"),
        DESCRIBED_SCHEMA,
        DESCRIBED_TABLE,
    )


def relayout_table_options(spark: SparkSession, folder: str) -> DataFrame:
    """Options of the described table."""
    return layout.table_options(read_table(spark, folder, "catalog_table_options"), DESCRIBED_SCHEMA, DESCRIBED_TABLE)


def _ensure_database(spark: SparkSession, name: str) -> None:
    location = f"{work_dir(spark).rstrip('/')}/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def relayout_brew_batches(
    spark: SparkSession, folder: str, source: str = SOURCE_VIEW, target: str = TARGET_TABLE
) -> DataFrame:
    """Re-lay ``brew_batches`` out by brew day, clustered by location, with its metadata."""
    read_table(spark, folder, "brew_batches").createOrReplaceTempView(SOURCE_VIEW)
    if "." in target:
        _ensure_database(spark, target.split(".")[0])
    meta = layout.TableMetadata.from_catalog(
        relayout_column_definitions(spark, folder), relayout_table_options(spark, folder)
    )
    return layout.relayout_table(
        spark,
        source,
        target,
        run_dir(spark, "relayout_brew_batches"),
        PARTITION_COLUMN,
        CLUSTER_COLUMNS,
        meta,
        DAY_COLUMN,
    )


def brew_batches_for_day_in(spark: SparkSession, table: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One brew day's batches from re-laid table ``table``; only that day's partition is scanned."""
    return spark.table(table).where(F.col(DAY_COLUMN) == F.lit(day).cast("date"))


def relayout_verify_of(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Row and partition check of re-laid table ``table`` against its source."""
    source = read_table(spark, folder, "brew_batches")
    return layout.verify_relayout(source, spark.table(table).select(*source.columns, DAY_COLUMN), DAY_COLUMN)


def daily_location_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, volume and mean quality per brew day and location."""
    return layout.daily_location_volume(read_table(spark, folder, "brew_batches"), PARTITION_COLUMN)



# Reference SQL (DuckDB dialect) over tables registered under their own names; the test
# suite compares each job above with its statement.

RELAYOUT_COLUMN_DEFINITIONS_SQL = """
SELECT c.ordinal_position, c.column_name, c.data_type, c.column_default, f.description, f.rounding_mode
FROM catalog_columns c
LEFT JOIN (SELECT DISTINCT ON (column_name) * FROM catalog_field_paths
           WHERE table_schema = 'brewing' AND table_name = 'brew_batches') f USING (column_name)
WHERE c.table_schema = 'brewing' AND c.table_name = 'brew_batches'
"""

RELAYOUT_TABLE_OPTIONS_SQL = """
SELECT option_name, option_value FROM catalog_table_options
WHERE table_schema = 'brewing' AND table_name = 'brew_batches'
"""

DAILY_LOCATION_VOLUME_SQL = """
SELECT CAST(timezone('UTC', brew_date) AS DATE) AS brew_day, location, count(*) AS batches,
       sum(volume_liters) AS volume_liters, avg(quality_score) AS mean_quality
FROM brew_batches GROUP BY 1, 2
"""

BREW_BATCHES_FOR_DAY_SQL = """
SELECT *, CAST(timezone('UTC', brew_date) AS DATE) AS brew_day FROM brew_batches
WHERE CAST(timezone('UTC', brew_date) AS DATE) = DATE '2023-06-15'
"""

RELAYOUT_VERIFY_SQL = """
SELECT count(*) AS source_rows, count(*) AS target_rows, CAST(0 AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS extra_rows,
       count(DISTINCT CAST(timezone('UTC', brew_date) AS DATE))
         + max(CASE WHEN brew_date IS NULL THEN 1 ELSE 0 END) AS partitions
FROM brew_batches
"""

RELAYOUT_BREW_BATCHES_SQL = """
SELECT *, CAST(timezone('UTC', brew_date) AS DATE) AS brew_day FROM brew_batches
"""
