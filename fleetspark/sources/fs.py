"""Small filesystem helpers on the Hadoop FileSystem the session uses, so the
same code works on local disk, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, as a marker."""
    fs, p = _fs_path(spark, path)
    fs.createNewFile(p)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, as Spark's file listings print it."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def open_input(uri: str):
    """Open a file for reading on an executor with pyarrow's filesystems.

    ``uri`` is a path as Spark's file listings print it (not percent-encoded).
    """
    from urllib.parse import quote

    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        if path.startswith("//"):
            path = path[2:]
        return pafs.LocalFileSystem().open_input_file(path)
    scheme, rest = uri.split(":", 1)
    filesystem, path = pafs.FileSystem.from_uri(scheme + ":" + quote(rest, safe="/:@"))
    return filesystem.open_input_file(path)


def _ship() -> None:
    from fleetspark.functions.shipping import ship_by_value

    ship_by_value(__name__)


_ship()
