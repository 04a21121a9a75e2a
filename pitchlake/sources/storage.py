"""File system helpers built on the Hadoop FileSystem API, since PySpark has no equivalent."""

import posixpath
import re

from py4j.java_gateway import JavaObject
from pyarrow import ArrowInvalid
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_same_location(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths resolve to the same location."""
    return _resolve_physical_path(spark, path).equals(
        _resolve_physical_path(spark, other_path)
    )


def list_matching_names(spark: SparkSession, glob: str) -> list[str]:
    """Return the sorted basenames of all paths matching a glob pattern."""
    fs, pattern = _resolve(spark, glob)
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or ())


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as an output location that reruns may overwrite, and return it.

    The first call creates an empty, hidden marker file next to it, before any write can fail.
    An existing path without a marker is not a previous output and raises ``FileExistsError``.
    """
    fs, hadoop_path = _resolve(spark, path)
    marker_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f".{hadoop_path.getName()}.output"
    )
    if not fs.exists(marker_path):
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} is not an earlier output; choose another folder"
            )
        fs.create(marker_path).close()
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories created by the current job."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def resolve_arrow_filesystem(spark: SparkSession, root: str) -> tuple[FileSystem, str]:
    """Resolve the Spark path ``root`` to an Arrow file system and path for use in tasks.

    Paths without a scheme use Hadoop's default file system, and ViewFS mounts are resolved.
    Raises ``ValueError`` if Arrow does not support the scheme.
    """
    uri = _resolve_physical_path(spark, root).toUri()
    if uri.getScheme() == "file":
        return LocalFileSystem(), uri.getPath()
    try:
        return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri.toASCIIString()))
    except ArrowInvalid as error:
        raise ValueError(
            f"tasks cannot open single files under {uri.toString()}"
        ) from error


def _resolve_physical_path(spark: SparkSession, path: str) -> JavaObject:
    fs, hadoop_path = _resolve(spark, path)
    base_path = fs.makeQualified(hadoop_path)
    missing_suffix = "."
    if base_path.toUri().getScheme() != "viewfs":
        return base_path
    while not fs.exists(base_path):
        base_path, missing_suffix = base_path.getParent(), posixpath.join(
            base_path.getName(), missing_suffix
        )
    return spark._jvm.org.apache.hadoop.fs.Path(
        fs.resolvePath(base_path), missing_suffix
    )


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
