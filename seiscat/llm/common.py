"""Helpers shared by the text operators: inputs, batches and written tables."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.session import bound_python_batches, new_work_dir
from seiscat.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
BATCH_CHARS = 4_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    bound_python_batches(spark)
    return read_table(spark, tables_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the shared root and read it back.

    Later steps then start from files that every executor can read, whatever
    happens to the executors that made them.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stretches(rows: int) -> Column:
    """Numbers stretches of at most ``rows`` rows of a table read from Parquet, in
    the order in which its rows were written."""
    file = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("long")
    return F.shiftleft(file, 36) + F.floor(F.col("_metadata.row_index") / rows)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches so that each part holds a bounded amount of text.

    A null text becomes an empty one. One text is never cut, however long.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > BATCH_CHARS:
                part = batch.slice(first, i - first)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                first, held = i, 0
            held += size
        part = batch.slice(first)
        yield part, [t or "" for t in part.column(column).to_pylist()]


def kept_in_worker(key: object, make: Callable[[], object]) -> object:
    """A value that is costly to build, built once per Python worker.

    Task functions are unpickled anew for every task, so the value is kept in
    a module of its own that lives as long as the worker process.
    """
    holder = sys.modules.setdefault("_seiscat_worker", types.ModuleType("_seiscat_worker"))
    if getattr(holder, "key", None) != key:
        holder.key, holder.value = key, make()
    return holder.value
