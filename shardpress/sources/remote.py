"""Files on shared storage, opened by Python code in tasks.

Spark resolves a path without a scheme on the cluster's default filesystem, while Python would
take it for a folder of the machine it runs on. Paths are therefore completed once, by Spark's
own rules, before they are sent to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from shardpress.session import ship_package


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, as Spark's own readers and writers resolve it."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return str(filesystem.makeQualified(hadoop_path).toString())


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists. Of several callers at once, one gets True."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    try:
        return bool(filesystem.createNewFile(hadoop_path))
    except Py4JJavaError:
        if filesystem.exists(hadoop_path):
            return False
        raise


def open_folder(address: str, create: bool = False) -> tuple[pafs.FileSystem, str]:
    """The filesystem of a full address, and the folder's path on it."""
    filesystem, folder = pafs.FileSystem.from_uri(address)
    if create:
        filesystem.create_dir(folder, recursive=True)
    return filesystem, folder.rstrip("/")


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Files in a folder: relative (the path below it), path, file_name, length and modified.

    Only metadata is read, by one task, and empty files count too. A folder that doesn't exist
    has no files. As for Spark's own readers, names that start with ``_`` or ``.`` are hidden,
    whether of files or of folders."""
    ship_package(spark)

    def listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                filesystem, root = open_folder(address)
                infos = filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True, recursive=recursive))
                files = [(f.path[len(root) + 1:], f) for f in infos if f.is_file]
                files = [(below, f) for below, f in files if not any(n[:1] in "_." for n in below.split("/"))]
                yield pa.RecordBatch.from_arrays([
                    pa.array([below for below, _ in files], pa.string()),
                    pa.array([f.path for _, f in files], pa.string()),
                    pa.array([f.base_name for _, f in files], pa.string()),
                    pa.array([f.size for _, f in files], pa.int64()),
                    pa.array([f.mtime for _, f in files], pa.timestamp("us", "UTC"))],
                    names=["relative", "path", "file_name", "length", "modified"])

    folder = spark.createDataFrame([(full_address(spark, path),)], "folder string")
    return folder.mapInArrow(listing, "relative string, path string, file_name string, length long, modified timestamp")
