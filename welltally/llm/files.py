"""Files that tasks write and read directly, on storage all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from welltally.session import stage_root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the cluster's shared checkpoint folder."""
    root = stage_root(spark)
    if root.startswith("file:/") and not root.startswith("file://"):
        root = "file://" + root[len("file:") :]
    return f"{root}/welltally/{label}-{uuid.uuid4().hex}"


def create(folder: str, suffix: str) -> tuple[str, object]:
    """Open a new file under ``folder`` for writing and return (path, stream).

    The name is unique to this attempt, so a task that is run again never
    touches the file of an earlier attempt; only files named in the manifest
    that the job keeps count.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_input(path: str):
    """Open a file for random access."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)
