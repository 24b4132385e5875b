"""Helpers that several operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tickwise.session import checkpoint_dir, setting

# Texts that a task passes to Python at once; both sides hold them in memory.
BATCH_BYTES = "4m"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_folder(spark: SparkSession, name: str):
    """A new path in the shared folder whose files are deleted at the end."""
    folder = new_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage like a checkpoint, keeps the columns prunable and
    survives lost executors.  Shuffle files of the write are removed as soon as it
    has ended, as nothing reads them again.
    """
    path = new_folder(df.sparkSession, name)
    spark = df.sparkSession
    with (
        setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES),
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int, rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each piece of at most ``rows`` rows.

    A row is never cut, so one very long text makes a piece of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        piece = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // most
        full = np.diff(np.arange(batch.num_rows) // rows)
        edges = [0, *(np.flatnonzero(np.diff(piece) | full) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def filled(texts: pa.Array) -> pa.Array:
    """Texts with missing ones as empty strings."""
    return pc.fill_null(texts, "")


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URL, and the path on it; for tasks that read or write files themselves."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder
