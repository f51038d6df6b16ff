"""Files that tasks write and read themselves, in a folder that all executors share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from keyshift.session import checkpoint_dir


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def new_folder(spark: SparkSession, label: str) -> str:
    """The URI of a folder of this run's own, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/keyshift-{label}/{uuid.uuid4().hex}"


@contextmanager
def written_whole(uri: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only once it is complete.

    A task that fails, or runs twice, leaves no half-written file there.
    """
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    own = f"{path}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(own) as out:
        yield out
    store.move(own, path)
