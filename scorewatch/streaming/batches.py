"""Folders that streams write, one for each micro-batch.

A folder is named after its batch and counts once its write has committed. A
batch that is replayed after a failure finds its folder and writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from scorewatch.sources.tables import _fs


def new_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"


def _batch_id(folder: str) -> int:
    return int(folder.rsplit("/batch=", 1)[1].split("-")[0])


def _committed(spark: SparkSession, folder: str) -> bool:
    fs, mark = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(mark)


def _folders(spark: SparkSession, root: str, name: str) -> list[str]:
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/{name}")
    return sorted(f"{root.rstrip('/')}/{s.getPath().getName()}" for s in fs.globStatus(pattern) or [])


def folder_of(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed folder of a batch, or None."""
    return next((f for f in _folders(spark, root, f"batch={batch_id:012d}-*") if _committed(spark, f)), None)


def newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Id and folder of the latest committed batch; -1 and None before the first."""
    for folder in reversed(_folders(spark, root, "batch=*")):
        if _committed(spark, folder):
            return _batch_id(folder), folder
    return -1, None


def committed(spark: SparkSession, root: str) -> list[str]:
    """One committed folder of each batch, in their order."""
    found: dict[int, str] = {}
    for folder in _folders(spark, root, "batch=*"):
        if _batch_id(folder) not in found and _committed(spark, folder):
            found[_batch_id(folder)] = folder
    return list(found.values())
