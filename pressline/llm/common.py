"""Helpers shared by the text operators."""

from __future__ import annotations

import pickle
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pressline.session import run_dir, work_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder of the shared work folder and read it back.

    Cuts the lineage with a copy that every executor can read again.
    """
    path = run_dir(df.sparkSession, job) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a table of a few numbers per document."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def text_slices(batches: Iterator[pa.RecordBatch], column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``limit`` bytes.

    A longer text makes a slice of its own; it is never cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def per_worker(key: object, make: Callable[[], object]) -> object:
    """``make()``, called once in each Python worker process and kept for its later tasks."""
    kept = sys.modules.setdefault("_pressline_worker", types.ModuleType("_pressline_worker")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


class Sent:
    """A broadcast value that brings the code of its classes along, as workers don't have this package."""

    def __init__(self, spark: SparkSession, value: object):
        self._data = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def __getstate__(self) -> dict:
        return {"_data": self._data}

    @property
    def value(self):
        """The value, unpickled once in each task."""
        if "_value" not in self.__dict__:
            self._value = pickle.loads(self._data.value)
        return self._value
