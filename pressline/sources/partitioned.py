"""Maintaining partitioned catalog tables: append, replace partitions, merge by key.

Tables are external Parquet tables whose partitions are tracked by the session catalog.
Nothing here deletes files.  Replacing partitions writes the new rows into a fresh
version folder under the table's location and then points each replaced partition at its
new folder, one metadata step per partition.  Until that switch readers see the old rows,
after it the new ones, and a job stopped half-way leaves every partition whole, so a
re-run is safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.session import work_dir

VERSIONS = "_versions"


def _quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create external Parquet table ``name`` at ``location`` unless it exists."""
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})"
    spark.sql(ddl + f" LOCATION {_literal(location)}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def append(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append the rows to ``table`` in one commit; nothing existing is changed."""
    columns = spark.table(table).columns
    df.select(*columns).write.insertInto(table)


def _version_folder(spark: SparkSession, table: str) -> str:
    """A fresh folder under the table's root (the location it was created with)."""
    root = table_location(spark, table).split(f"/{VERSIONS}/")[0].rstrip("/")
    return f"{root}/{VERSIONS}/{uuid.uuid4().hex}"


def _partition_spec(partition_by: Sequence[str], values: Sequence) -> str:
    return ", ".join(f"{_quote(c)} = {'null' if v is None else _literal(v)}" for c, v in zip(partition_by, values, strict=True))


def replace_partitions(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str],
    replaced: Sequence[Sequence] = (),
) -> None:
    """Make the rows of ``df`` the whole content of every partition they fall in.

    ``replaced`` names partitions that are replaced even if ``df`` has no rows for them; these
    leave the table.  Other partitions stay untouched.  Re-running with the same rows gives
    the same table.  ``df`` is computed once.  The values of the written partitions are read
    from the new files' folder names, one row for each partition.
    """
    columns = spark.table(table).columns
    folder = _version_folder(spark, table)
    df.select(*columns).write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    written = spark.read.schema(spark.table(table).schema).parquet(folder)
    place = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_place")
    # Spark escapes special characters in folder names, so these are taken from the written files.
    found = {tuple(row)[:-1]: unquote(row["_place"]) for row in written.select(*partition_by, place).distinct().collect()}
    partitions = f"SHOW PARTITIONS {_quote(table)}"
    known = {row["partition"] for row in spark.sql(partitions).collect()}
    added = []
    for values in sorted(found, key=str):
        spec = _partition_spec(partition_by, values)
        path = found[values]
        if "/".join(path.split("/")[-len(partition_by) :]) in known:
            spark.sql(f"ALTER TABLE {_quote(table)} PARTITION ({spec}) SET LOCATION {_literal(path)}")
        else:
            added.append(f"PARTITION ({spec}) LOCATION {_literal(path)}")
    if added:
        spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS {' '.join(added)}")
    for values in {tuple(map(str, values)) for values in replaced} - {tuple(map(str, row)) for row in found}:
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION ({_partition_spec(partition_by, values)})")
    spark.sql(f"REFRESH TABLE {_quote(table)}")


def merge_by_key(
    spark: SparkSession,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
) -> None:
    """Upsert ``incoming`` into ``table`` by ``keys``, rewriting only the partitions it touches.

    In those partitions, stored rows whose key is incoming are replaced by the incoming
    row and the others are kept, repeats included.  NULL keys equal each other.  ``incoming``
    holds full values, not increments, so merging the same rows twice leaves the same table.
    The keys must include the partition columns.  ``incoming`` is checkpointed, so that it is
    computed once.
    """
    work_dir(spark)
    incoming = incoming.checkpoint()
    current = spark.table(table)

    def same(other: DataFrame, columns: Sequence[str]) -> Column:
        return reduce(and_, (current[c].eqNullSafe(other[f"_{c}"]) for c in columns))

    touched = incoming.select(*(F.col(c).alias(f"_{c}") for c in partition_by)).distinct()
    replaced = incoming.select(*(F.col(c).alias(f"_{c}") for c in keys)).distinct()
    kept = current.join(touched, same(touched, partition_by), "left_semi").join(replaced, same(replaced, keys), "left_anti")
    replace_partitions(spark, table, kept.unionByName(incoming.select(*current.columns)), partition_by)


def key_part(keys: Sequence[str], parts: int) -> Column:
    """Number of the part, out of ``parts``, that a row belongs to by its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def table_parts(spark: SparkSession, table: str, parts: int) -> int:
    """How many parts ``table`` was made with; a table without that note gets it now.

    The number must never change, as it decides where the row of a key is.
    """
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}
    if "parts" not in found:
        spark.sql(f"ALTER TABLE {_quote(table)} SET TBLPROPERTIES ('parts' = '{int(parts)}')")
    return int(found.get("parts", parts))


def refuse_table(spark: SparkSession, name: str) -> None:
    """Fail if ``name`` is a table, whose place a view can't take: its data might go with it."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} is a table; rename it before a view can take its place")


def publish_view(spark: SparkSession, name: str, version: str, comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Let view ``name`` show table ``version`` from now on.

    An existing view is switched in one catalog step, so a reader sees the old table or the new
    one and never misses it.  Earlier versions keep their catalog entries and files, for readers
    that have begun.
    """
    refuse_table(spark, name)
    query = f"AS SELECT * FROM {_quote(version)}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {_quote(name)} {query}")
    else:
        about = f" COMMENT {_literal(comment)}" if comment is not None else ""
        spark.sql(f"CREATE VIEW {_quote(name)}{about} {query}")
    described = {**(properties or {}), **({"comment": comment} if comment is not None else {})}
    if described:
        spark.sql(f"ALTER VIEW {_quote(name)} SET TBLPROPERTIES ({', '.join(f'{_literal(k)} = {_literal(v)}' for k, v in described.items())})")


def replace_table(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Make ``df`` the whole content of unpartitioned ``table`` (write a version, then switch)."""
    folder = _version_folder(spark, table)
    df.select(*spark.table(table).columns).write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION {_literal(folder)}")
    spark.sql(f"REFRESH TABLE {_quote(table)}")


def external_table_exists(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` is in the catalog.

    A managed table's files belong to the catalog and would be deleted with it, so such a
    table is refused.
    """
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its data")
    return True


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Remove catalog entry ``name`` if it exists; its data files stay where they are."""
    if not external_table_exists(spark, name):
        return
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
