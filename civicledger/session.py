"""Session helpers: where jobs keep stored tables and checkpoints."""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables, staging and streaming checkpoints.

    It is the folder named by `spark.checkpoint.dir` (or set on the context
    with `setCheckpointDir`). On a cluster it must point at shared storage; a
    local session without it gets a private temporary folder (local mode runs
    on one machine, so that is safe).
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicledger-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def store_path(spark: SparkSession, name: str, *scope: str) -> str:
    """Folder of a stored table, separated per input scope (such as a source folder)."""
    tag = hashlib.sha1("|".join(scope).encode()).hexdigest()[:12] if scope else "default"
    return f"{work_dir(spark)}/civicledger/{name}/{tag}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (`<folder>/<name>.parquet`).

    A table in one row group is scanned by one task. Where that is too few, set
    `spark.civicledger.scanPartitions` to the number of partitions that rows are
    dealt into after the scan; by default they stay where the scan has them.
    """
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    partitions = spark.conf.get("spark.civicledger.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared work folder for data that this process needs while it runs.

    What is written there is deleted when the process ends, or before that by
    `delete_folder` or at the end of `staging`.
    """
    path = f"{work_dir(spark)}/civicledger/_staged/{name}-{uuid.uuid4().hex}"
    if not _made:
        atexit.register(_delete_all)
    _made[path] = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    getattr(_scope, "folders", []).append(path)
    return path


_made: dict[str, tuple] = {}
_scope = threading.local()


@contextmanager
def staging() -> Iterator[None]:
    """Delete the folders that this thread got from `new_folder` or `cut_lineage` inside the block when it ends.

    For steps that repeat in a long-lived session, such as batches of a stream.
    DataFrames over these folders can't be read afterwards, so store results first."""
    outer, _scope.folders = getattr(_scope, "folders", []), []
    try:
        yield
    finally:
        for path in _scope.folders:
            if path in _made:
                delete_folder(path)
        _scope.folders = outer


def delete_folder(path: str) -> None:
    """Delete a folder that `new_folder` gave to this process; other paths are refused."""
    jvm, conf = _made.pop(path)
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(conf).delete(target, True)


def _delete_all() -> None:
    for path in list(_made):
        try:
            delete_folder(path)
        except Exception:  # the JVM may have ended first
            _made.pop(path, None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a staged table in the shared work folder and continue from that table.

    The result survives lost executors and no longer depends on its sources
    (so a job may overwrite a table it read). Unlike `DataFrame.checkpoint`,
    the rows can be scanned with column pruning and filters.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
