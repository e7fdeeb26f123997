"""Exporting records as JSON files: compact JSON lines, or one indented JSON array per file.

Both exports write every field with nested names kept and NULL fields as ``null``, and
parse back to the same rows.  The output folder must not exist yet: a run never appends
to, and never deletes, an earlier export.

``write_version`` keeps an export that is written again and again: each run adds a folder of its
own and a line that names it.  The newest line tells which folder is current.
"""

from __future__ import annotations

import io
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.session import one_per_executor

# The array bracketing runs in Python workers; shipping this module's functions by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_OPTIONS = {"ignoreNullFields": "false"}

#: What stands between two objects of an array file.  Strings have their line breaks escaped.
_BETWEEN = "\n,\n"


def _dealt(df: DataFrame, num_files: int) -> DataFrame:
    """The rows in at most ``num_files`` partitions, of which the first has rows if there are any.

    Spark writes a file for the first partition even when it is empty, and for no other empty one.
    """
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    return numbered.repartitionByRange(num_files, "_row").drop("_row")


def write_json_lines(df: DataFrame, path: str, num_files: int = 8) -> None:
    """One compact JSON object per line, in at most ``num_files`` non-empty files."""
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    _dealt(df, num_files).write.mode("errorifexists").options(**_JSON_OPTIONS).json(path)


def _bracket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn one partition's indented objects into the lines of one JSON array.

    The partition streams through batch by batch: ``[`` opens the first object, each
    later object follows a ``,`` and ``]`` closes the array after the last one.
    """
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        before = pa.array(["[\n" if first else ",\n"] + [",\n"] * (batch.num_rows - 1))
        yield pa.record_batch({"value": pc.binary_join_element_wise(before, batch.column("obj"), "")})
        first = False
    if not first:
        yield pa.record_batch({"value": pa.array(["]"])})


def write_json_arrays(df: DataFrame, path: str, num_files: int = 8) -> None:
    """Indented JSON arrays, one array document per file, at most ``num_files`` files.

    Each partition becomes one file written by one task as a stream of lines, so no
    file's content is ever gathered in memory.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    objs = df.select(F.to_json(F.struct(*df.columns), {**_JSON_OPTIONS, "pretty": "true"}).alias("obj"))
    lines = _dealt(objs, num_files).mapInArrow(
        _bracket_batches, T.StructType([T.StructField("value", T.StringType())])
    )
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def _newest(spark: SparkSession, path: str) -> Row | None:
    try:
        lines = spark.read.schema("number long, folder string").json(f"{path}/current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return lines.orderBy(F.desc("number"), "folder").first()


def write_version(df: DataFrame, path: str, write: Callable[[DataFrame, str, int], None], num_files: int = 8) -> str:
    """Write ``df`` as the new current version of the export at ``path``, and return its folder.

    ``write`` is one of the two functions above.  The new version counts only once it is complete;
    earlier ones stay for readers that have begun.
    """
    folder = uuid.uuid4().hex
    write(df, f"{path}/versions/{folder}", num_files)
    newest = _newest(df.sparkSession, path)
    line = df.sparkSession.createDataFrame([(newest["number"] + 1 if newest else 1, folder)], "number long, folder string")
    line.coalesce(1).write.mode("append").json(f"{path}/current")
    return f"{path}/versions/{folder}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the current version of the export at ``path``."""
    newest = _newest(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no complete export at {path}")
    return f"{path}/versions/{newest['folder']}"


def _whole_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join one partition's pieces, which are those of one file, to a single value."""
    records, text = 0, io.BytesIO()
    for batch in batches:
        for piece in batch.column("value").cast(pa.binary()).to_pylist():
            if records:
                text.write(_BETWEEN.encode())
            text.write(piece)
            records += 1
    if records:
        content = pa.py_buffer(text.getbuffer())
        ends = pa.array([0, content.size], pa.int32()).buffers()[1]
        yield pa.record_batch({"records": pa.array([records]), "content": pa.StringArray.from_buffers(1, ends, content)})


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """``records, content`` for every array file written by ``write_json_arrays``.

    The files are read object by object.  Each is joined in a task of its own, and on a cluster an
    executor holds one file at a time.
    """
    lines = spark.read.text(path, lineSep=_BETWEEN)
    number = r"part-(\d+)[^/]*$"
    files = 1 + max((int(re.search(number, name)[1]) for name in lines.inputFiles()), default=0)
    pieces = lines.select(
        F.regexp_extract("_metadata.file_name", number, 1).cast("int").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    placed = pieces.repartitionById(files, "file").sortWithinPartitions("start", "place").select("value")
    return placed.mapInArrow(_whole_file, "records long, content string", profile=one_per_executor(spark))
