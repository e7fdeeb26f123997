"""Reading JSON-lines files: with the fixed article schema, or inferring one merged schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pressline.schemas import ARTICLE_SCHEMA


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = ARTICLE_SCHEMA) -> DataFrame:
    """Scan JSON-lines files (a file, folder or glob) with ``schema``; pass None to infer one.

    Lines that do not parse are kept as all-NULL rows (Spark's permissive mode); use
    ``pressline.plans.ingest`` to validate and quarantine raw lines instead.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("samplingRatio", "1.0").json(path)


def infer_json_schema(spark: SparkSession, path: str) -> T.StructType:
    """One schema merged over every record of the files, by Spark's distributed inference."""
    return spark.read.option("samplingRatio", "1.0").json(path).schema


def schema_to_json(schema: T.StructType) -> str:
    """The schema serialised as JSON text (``StructType.fromJson`` reads it back)."""
    return schema.json()
