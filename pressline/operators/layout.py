"""Re-laying a table out by day: partitioned by the date of a timestamp, clustered by columns.

The rewrite keeps the table's metadata: column descriptions become column comments,
column default expressions become column defaults, the table's options become table
properties and its ``description`` option becomes the table comment.  Spark has no
per-column rounding mode, so rounding modes travel as ``rounding_mode.<column>``
properties.

Publishing follows write, verify, swap: the data goes to a fresh folder, the row count of
the new table is checked against the source's, a new catalog table is created over it with its partitions
registered, and only then does it replace the old target, which stays readable until
that moment.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.functions.times import utc_date
from pressline.sources.partitioned import drop_external_table, publish_view, refuse_table

# Table property names Spark reserves for itself; options with these names are kept
# under an ``option.`` prefix instead.
RESERVED_PROPERTIES = {"comment", "location", "provider", "owner", "external", "is_managed_location"}


def column_definitions(columns: DataFrame, field_paths: DataFrame, schema: str, table: str) -> DataFrame:
    """Column definitions of ``schema.table`` with descriptions and rounding modes, in column order."""
    mine = (F.col("table_schema") == schema) & (F.col("table_name") == table)
    desc = field_paths.where(mine).select("column_name", "description", "rounding_mode").dropDuplicates(["column_name"])
    return (
        columns.where(mine)
        .join(desc, "column_name", "left")
        .select("ordinal_position", "column_name", "data_type", "column_default", "description", "rounding_mode")
        .orderBy("ordinal_position")
    )


def table_options(options: DataFrame, schema: str, table: str) -> DataFrame:
    """Name/value options of ``schema.table``."""
    mine = (F.col("table_schema") == schema) & (F.col("table_name") == table)
    return options.where(mine).select("option_name", "option_value")


def literal_text(value: str | None) -> str | None:
    """The text of a quoted string literal (``"x"`` or ``'x'``); other literals unchanged."""
    if value is None:
        return None
    v = value.strip()
    if len(v) >= 2 and v[0] == v[-1] and v[0] in "\"'":
        inner = v[1:-1]
        return inner.replace("\\" + v[0], v[0]).replace("\\\\", "\\")
    return v


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


@dataclass
class TableMetadata:
    """What travels from the source table's catalog entry to the re-laid table."""

    comments: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)
    rounding_modes: dict[str, str] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)
    comment: str | None = None

    @classmethod
    def from_catalog(cls, column_defs: DataFrame | None, options: DataFrame | None) -> "TableMetadata":
        """Collect one table's metadata rows (a handful per column and option)."""
        meta = cls()
        for r in column_defs.collect() if column_defs is not None else []:
            if r["description"] is not None:
                meta.comments[r["column_name"]] = r["description"]
            if r["column_default"] is not None and r["column_default"].strip().upper() != "NULL":
                meta.defaults[r["column_name"]] = r["column_default"]
            if r["rounding_mode"] is not None:
                meta.rounding_modes[r["column_name"]] = r["rounding_mode"]
        for r in options.collect() if options is not None else []:
            name = r["option_name"]
            key = f"option.{name}" if name.lower() in RESERVED_PROPERTIES else name
            meta.properties[key] = r["option_value"]
            if name == "description":
                meta.comment = literal_text(r["option_value"])
        for col, mode in meta.rounding_modes.items():
            meta.properties[f"rounding_mode.{col}"] = mode
        return meta


def _name_parts(name: str, current_db: str) -> list[str]:
    parts = [p.strip("`").lower() for p in name.split(".")]
    return [current_db.lower(), *parts] if len(parts) == 1 else parts


def same_table(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two table names resolve to the same catalog entry."""
    db = spark.catalog.currentDatabase()
    return _name_parts(a, db) == _name_parts(b, db)


def laid_out(
    source: DataFrame, partition_col: str, day_col: str, cluster_cols: list[str]
) -> DataFrame:
    """Source rows plus the UTC day, brought together by day and sorted by (day, cluster columns).

    Rebalancing lets Spark size the writing tasks: small days share one, a large day is split
    over several.  Sorting within partitions makes each written file sorted by the cluster
    columns, so Parquet min/max statistics skip files.
    """
    data = source.withColumn(day_col, utc_date(partition_col))
    return data.hint("rebalance", day_col).sortWithinPartitions(day_col, *cluster_cols)


def relayout_table(
    spark: SparkSession,
    source: str,
    target: str,
    location: str,
    partition_col: str,
    cluster_cols: list[str],
    metadata: TableMetadata | None = None,
    day_col: str | None = None,
) -> DataFrame:
    """Rewrite table ``source`` as ``target``, partitioned by the UTC day of ``partition_col``.

    ``location`` is the folder for the new table's data (a fresh subfolder is used per
    run).  Fails before changing anything when ``source`` and ``target`` name the same
    table or when the written row count differs from the source.

    Each run makes a table of its own, ``<target>__<version>``, and ``target`` is a view of the
    newest complete one, so a reader never finds it missing.  Returns the new table.
    """
    if same_table(spark, source, target):
        raise ValueError(f"target {target!r} must differ from source {source!r}")
    refuse_table(spark, target)
    meta = metadata or TableMetadata()
    day_col = day_col or f"{partition_col.split('_')[0]}_day"
    src = spark.table(source)
    data_path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    laid = laid_out(src, partition_col, day_col, cluster_cols)
    laid.write.mode("errorifexists").partitionBy(day_col).parquet(data_path)

    schema = T.StructType([*src.schema.fields, T.StructField(day_col, T.DateType())])
    version = f"{target}__{uuid.uuid4().hex[:12]}"
    _create_table(spark, version, schema, data_path, day_col, meta, with_defaults=True)
    spark.sql(f"ALTER TABLE {quote_name(version)} RECOVER PARTITIONS")
    written = spark.table(version).count()
    expected = src.count()
    if written != expected:
        drop_external_table(spark, version)
        raise RuntimeError(f"re-laid table has {written} rows, source has {expected}; target left unchanged")
    defaults = {f"default.{column}": value for column, value in meta.defaults.items()}
    publish_view(spark, target, version, meta.comment, meta.properties | defaults)
    return spark.table(target)


def _create_table(spark, name, schema, path, day_col, meta: TableMetadata, with_defaults: bool) -> None:
    cols = []
    for f in schema.fields:
        col = f"{quote_name(f.name)} {f.dataType.simpleString()}"
        if with_defaults and f.name in meta.defaults:
            col += f" DEFAULT {meta.defaults[f.name]}"
        if f.name in meta.comments:
            col += f" COMMENT {sql_string(meta.comments[f.name])}"
        cols.append(col)
    props = dict(meta.properties)
    if not with_defaults:
        props.update({f"default.{c}": v for c, v in meta.defaults.items()})
    ddl = f"CREATE TABLE {quote_name(name)} ({', '.join(cols)}) USING parquet PARTITIONED BY ({quote_name(day_col)})"
    ddl += f" LOCATION {sql_string(path)}"
    if meta.comment is not None:
        ddl += f" COMMENT {sql_string(meta.comment)}"
    if props:
        ddl += " TBLPROPERTIES (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items()) + ")"
    try:
        spark.sql(ddl)
    except AnalysisException:
        # A default written for another engine that Spark cannot parse or type is kept as
        # a ``default.<column>`` table property instead of a column default.
        if not with_defaults:
            raise
        _create_table(spark, name, schema, path, day_col, meta, with_defaults=False)


def verify_relayout(source: DataFrame, target: DataFrame, day_col: str) -> DataFrame:
    """Row counts, multiset differences and partition count of a re-laid table.

    Both sides are counted per distinct row in one aggregate (NULL equal to NULL), so
    the comparison costs a single shuffle whatever the duplicates.
    """
    cols = source.columns
    s = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    per_row = s.unionByName(t).groupBy(*cols).agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    stats = per_row.select(
        "s",
        "t",
        F.greatest(F.col("s") - F.col("t"), F.lit(0)).alias("missing"),
        F.greatest(F.col("t") - F.col("s"), F.lit(0)).alias("extra"),
        F.lit(0).alias("day"),
    )
    days = target.select(day_col).distinct().select(
        *[F.lit(0).alias(c) for c in ("s", "t", "missing", "extra")], F.lit(1).alias("day")
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return stats.unionByName(days).agg(
        total("s").alias("source_rows"),
        total("t").alias("target_rows"),
        total("missing").alias("missing_rows"),
        total("extra").alias("extra_rows"),
        total("day").alias("partitions"),
    )


def daily_location_volume(batches: DataFrame, time_col: str = "brew_date") -> DataFrame:
    """Batches, volume and mean quality per (UTC brew day, location)."""
    return batches.groupBy(utc_date(time_col).alias("brew_day"), "location").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("volume_liters").alias("volume_liters"),
        F.avg("quality_score").alias("mean_quality"),
    )
