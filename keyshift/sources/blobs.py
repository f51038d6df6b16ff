"""Reading stored files named by attachment keys from a file root.

Files are opened on the executors, never on the driver, through ``pyarrow.fs``,
which reaches local or shared mounts and Hadoop-compatible stores alike.  The
root must be visible to every executor.

A migration first checks the files that its rows name, without reading them, and
reads contents only into the rows that it loads, where these lie.  So file
contents are neither joined nor shuffled.

Spark's ``binaryFile`` source is not used: it skips empty files and names
starting with ``_`` or ``.``, which are ordinary names here.  Keys that would
leave the root are rejected in the plan and never opened.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.operators.files import leaves_root

BLOB_SCHEMA = T.StructType([
    T.StructField("store_fname", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])
CHECK_SCHEMA = "store_fname string, size long, error string"

# Output batches are cut once they hold this many bytes of file content.
MAX_BATCH_BYTES = 64 * 1024 * 1024


def locate(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or path, and its path there."""
    filesystem, base = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", root)) if ":/" in root else (fs.LocalFileSystem(), root)
    return filesystem, base.rstrip("/")


def _opener(root: str) -> Callable[[str], pa.NativeFile]:
    """A function that opens the file of a key."""
    filesystem, base = locate(root)

    def opened(key: str) -> pa.NativeFile:
        # A '..' is resolved by name, so that no link on the way can lead out of the root.
        return filesystem.open_input_file(f"{base}/{posixpath.normpath(key) if '..' in key.split('/') else key}")

    return opened


def _problem(error: OSError) -> str:
    return "missing" if isinstance(error, FileNotFoundError) else "unreadable"


def _reader(root: str, max_batch_bytes: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = _opener(root)
        for batch in batches:
            names, contents, errors, held = [], [], [], 0
            for key in batch["store_fname"]:
                data, err = None, None
                try:
                    with opened(key) as f:
                        data = f.read()
                except OSError as e:
                    err = _problem(e)
                names.append(key)
                contents.append(data)
                errors.append(err)
                held += len(data) if data else 0
                if held >= max_batch_bytes:
                    yield pd.DataFrame({"store_fname": names, "content": contents, "error": errors})
                    names, contents, errors, held = [], [], [], 0
            if names:
                yield pd.DataFrame({"store_fname": names, "content": contents, "error": errors})

    return read


def read_blobs(keys: DataFrame, root: str, key_col: str = "store_fname",
               max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """One row per distinct non-NULL key: ``store_fname, content, error``.

    ``error`` is NULL for a file read (empty files give empty content),
    ``outside_root`` for a key that would leave ``root`` (not opened),
    ``missing`` when no file has exactly that name, and ``unreadable`` for
    other read failures.  Unreadable files are not fatal.
    """
    distinct = keys.select(F.col(key_col).alias("store_fname")).filter(
        F.col("store_fname").isNotNull()
    ).distinct()
    escaping = leaves_root(F.col("store_fname"))
    refused = distinct.filter(escaping).select(
        "store_fname", F.lit(None).cast("binary").alias("content"), F.lit("outside_root").alias("error")
    )
    inside = distinct.filter(~escaping)
    read = inside.mapInPandas(_reader(root, max_batch_bytes), BLOB_SCHEMA)
    return read.unionByName(refused)


def check_blobs(keys: DataFrame, root: str, key_col: str = "store_fname") -> DataFrame:
    """One row per distinct non-NULL key: ``store_fname, size, error``, as ``read_blobs`` but without reading."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = _opener(root)
        for batch in batches:
            sizes, errors = [], []
            for key, leaves in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                size, error = None, "outside_root" if leaves else None
                if not leaves:
                    try:
                        with opened(key) as f:
                            size = f.size()
                    except OSError as e:
                        error = _problem(e)
                sizes.append(size)
                errors.append(error)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(errors, pa.string())], ["store_fname", "size", "error"]
            )

    key = F.col(key_col)
    return keys.select(key.alias("store_fname")).filter(key.isNotNull()).distinct().select(
        "store_fname", leaves_root(F.col("store_fname")).alias("leaves")
    ).mapInArrow(check, CHECK_SCHEMA)


def add_contents(rows: DataFrame, root: str, key_col: str = "store_fname", out_col: str = "content",
                 max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """``rows`` with the bytes of the file that each names, read by the task that holds the row.

    Every row must name a file that ``check_blobs`` found; one that has vanished
    since fails the task.  Within a task, a file that many rows share is read once.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField(out_col, T.BinaryType())])
    at = rows.columns.index(key_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, last, data = _opener(root), None, b""
        for batch in batches:
            contents, first, held = [], 0, 0
            for i, key in enumerate(batch.column(at).to_pylist()):
                if key != last:
                    with opened(key) as f:
                        last, data = key, f.read()
                contents.append(data)
                held += len(data)
                if held >= max_batch_bytes or i == batch.num_rows - 1:
                    part = batch.slice(first, i + 1 - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], schema.fieldNames())
                    contents, first, held = [], i + 1, 0

    return rows.sortWithinPartitions(key_col).mapInArrow(read, schema)
