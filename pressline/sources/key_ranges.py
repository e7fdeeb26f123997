"""Reading a table in parallel key-range slices, from a database or from files.

The bounds only decide how the read is split, never what is read: the first slice also
takes keys below ``lower`` and NULL keys, the last slice keys at or above ``upper``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def slice_bounds(lower: int, upper: int, slices: int) -> list[int]:
    """The ``slices - 1`` inner split points between ``lower`` and ``upper`` (exact integers)."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if upper < lower:
        raise ValueError("upper must not be below lower")
    return [lower + (upper - lower) * i // slices for i in range(1, slices)]


def slice_predicates(key: str, lower: int, upper: int, slices: int) -> list[str]:
    """SQL predicates of the slices; together they select every row exactly once."""
    inner = slice_bounds(lower, upper, slices)
    if not inner:
        return ["1 = 1"]
    k = f"`{key}`"
    preds = [f"{k} < {inner[0]} OR {k} IS NULL"]
    preds += [f"{k} >= {a} AND {k} < {b}" for a, b in zip(inner, inner[1:])]
    preds.append(f"{k} >= {inner[-1]}")
    return preds


def read_key_range_slices(df: DataFrame, key: str, lower: int, upper: int, slices: int) -> DataFrame:
    """``df`` read as the union of ``slices`` key-range scans.

    Each slice is its own scan with its range pushed down to the source, so for Parquet
    every slice skips the row groups outside its range.
    """
    parts = [df.where(F.expr(p)) for p in slice_predicates(key, lower, upper, slices)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict | None = None,
) -> DataFrame:
    """A database table read in ``slices`` parallel key-range queries."""
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=properties or {},
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table in batched inserts (each task commits its own rows)."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties or {})
