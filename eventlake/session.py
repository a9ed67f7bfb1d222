"""Session-level helpers: where tables live and where a job may write scratch output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, checkpoints and materialized intermediates.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh temporary folder, so that tests and laptops work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work root that keeps its name across runs (for resumable jobs)."""
    return f"{work_root(spark)}/{name}"


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use these settings of the session for a while, then restore its own."""
    old = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` for a while, computed before anything reads them.

    Jobs that start together would each compute the rows that aren't kept yet.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


#: A task keeps the files of up to so many folders open, so it needn't sort (and spill) its rows by folder.
OPEN_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-directories of ``path`` (a metadata call, no Spark job)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def newest_finished(spark: SparkSession, root: str) -> str | None:
    """Name of the sub-folder of ``root`` whose job finished last, or None."""
    fs, pattern = hadoop_fs(spark, f"{root.rstrip('/')}/*/_SUCCESS")
    done = [(st.getModificationTime(), st.getPath().getParent().getName()) for st in fs.globStatus(pattern) or []]
    return max(done)[1] if done else None


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    return path[5:] if path.startswith("file:") else path


__all__ = [
    "table_path", "read_table", "work_root", "new_work_dir", "stable_work_dir",
    "configured", "stored", "OPEN_FOLDERS", "hadoop_fs", "path_exists", "list_dir_names", "newest_finished", "local_path"
]
