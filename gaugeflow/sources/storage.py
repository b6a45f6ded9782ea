"""Looks at folders through Spark's file systems, so that they work for any store."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


@contextmanager
def change_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder for the rows of a change, removed when the change is done; it stays if that fails."""
    path = f"{parent}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    yield path
    mark_done(spark, path)
    remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    folder, store = _located(spark, path)
    store.delete(folder, True)


def mark_done(spark: SparkSession, change: str) -> None:
    """Note beside the folder of a change that it is done."""
    note, store = _located(spark, f"{change}-done")
    store.create(note).close()


def unfinished_changes(spark: SparkSession, parent: str) -> list[str]:
    """Folders of changes that were written in full but not marked as done."""
    names = children(spark, parent)
    left = [f"{parent}/{n}" for n in names if not n.endswith("-done") and f"{n}-done" not in names]
    return [path for path in left if "_SUCCESS" in children(spark, path)]


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if the folder does not exist. Other faults raise."""
    folder, store = _located(spark, path)
    if not store.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in store.listStatus(folder))


def holds_rows(spark: SparkSession, path: str) -> bool:
    """Whether a folder has files or partitions that a committed write left."""
    return any(name[0] not in "._" or "=" in name for name in children(spark, path))
