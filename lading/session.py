"""Session helpers: shared work folders and file-system access.

Jobs that must cut lineage or keep state write to a folder under the
cluster's shared ``spark.checkpoint.dir``. When the session has none (a
local run), a fresh local folder is created and registered once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


class NoSharedFolder(RuntimeError):
    """A cluster session has no ``spark.checkpoint.dir`` for job state."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, taken from ``spark.checkpoint.dir``.

    Only a local session (master ``local...``) without the setting gets a
    fresh temporary folder; on a cluster a machine-local folder would not be
    seen by other executors or survive the loss of this one, so the setting
    is required there.
    """
    root = spark.conf.get(_ROOT_KEY, None) or spark.sparkContext.getConf().get(_ROOT_KEY, None)
    if not root:
        # Set by an earlier call: the setting itself is fixed once a session runs.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise NoSharedFolder(f"set {_ROOT_KEY} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="lading-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lading/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for a job's intermediate tables, deleted when the job ends."""
    path = fresh_dir(spark, name)
    try:
        yield path
    finally:
        delete_own(spark, path)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written once to a new shared folder and read again from there.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks and nothing before the write runs twice. The table lies in
    ``folder`` if given, such as that of ``scratch``.
    """
    path = f"{folder}/{name}" if folder else fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, with its folder if need be; fails if it exists."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in the folder ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
