"""Persistence for intermediate results, and file system utilities.

There are three ways to persist a result that is read more than once, all of which tolerate
executor loss:

* :func:`cached`, if it is needed only while the job runs;
* :func:`checkpoint`, if the DataFrame returned by the job still depends on it;
* :func:`materialize`, if Spark should know its size before a join, or read only parts of it.

Paths go through Hadoop's FileSystem API, so any URI scheme the cluster can read is supported.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Falls back to a local temporary directory only in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluicebox-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark)}/sluicebox/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. Spark recomputes lost partitions."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage. This is cheaper than Parquet for nested rows."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Spark then knows its actual size, so a later join broadcasts it only when it is small, and can
    split skewed partitions when it is not.
    """
    path = make_unique_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of immediate subdirectories that have a ``_SUCCESS`` marker."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file, such as a schema or a run report."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_files(spark: SparkSession, pattern: str) -> list[str]:
    """Read the small files written by :func:`write_text` that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    contents = []
    for status in fs.globStatus(glob_path) or []:
        with closing(fs.open(status.getPath())) as stream:
            contents.append(bytes(stream.readAllBytes()).decode())
    return contents


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
