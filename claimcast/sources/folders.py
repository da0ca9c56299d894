"""Hadoop file system utilities for scratch directories and atomic writes."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="claimcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_scratch_dir(df.sparkSession)
    return df.checkpoint()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Streams produce thousands of commits, so fetch the listing from the JVM as a single string.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists, to avoid overwriting earlier output."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` if the block succeeds.

    On file systems with atomic directory renames, readers never see partial output.
    """
    raise_if_exists(spark, path)
    fs, target = _resolve_hadoop_path(spark, path)
    parent = qualified_path(spark, path).rpartition("/")[0]
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    _, staging = _resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        raise_if_exists(spark, path)
        if not fs.rename(staging, target):
            raise OSError(f"Could not publish {staging_path} as {path}")
    except Exception:
        fs.delete(staging, True)
        raise


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
