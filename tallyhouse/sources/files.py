"""File utilities for any Hadoop-compatible file system, such as HDFS or S3."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_NAMES_PER_TASK = 5_000


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the file or folder at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, percent-encoded URI."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including empty ones, formatted as in ``_metadata``.

    This builds a DataFrame from ``rows.inputFiles()`` in the JVM to avoid one Py4J call per file.
    """
    spark = rows.sparkSession
    scala_uris = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        rows._jdf.inputFiles()
    )
    java_uris = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava(
        scala_uris
    )
    uris_rdd = spark._jsc.parallelize(
        java_uris, java_uris.size() // _NAMES_PER_TASK + 1
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(uris_rdd.rdd(), encoder).toDF(), spark
    )
    # URIs without a host have three slashes in the listing but only one in scan metadata.
    return listing_df.selectExpr("replace(value, ':///', ':/') AS uri")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a UTF-8 text file; see :func:`create`."""
    create(spark, folder, name, text.encode())


def create(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    _, target_path = _get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name}")


class TemporaryFolder:
    """A uniquely named folder that is deleted by :meth:`discard` or on application exit.

    A ``nested`` folder is created lazily on first write and deleted along with its parent.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, nested: bool = False
    ) -> None:
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._path = _get_fs_and_path(spark, self.location)
        if not nested:
            self._system.mkdirs(self._path)
            self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
