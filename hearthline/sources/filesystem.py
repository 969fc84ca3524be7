"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """File system metadata for a path."""

    is_folder: bool
    size: int
    modified_ms: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def status(spark: SparkSession, path: str) -> FileStatus:
    """Return the status of ``path``, which must exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return _to_file_status(fs.getFileStatus(hadoop_path))


def list_entries(spark: SparkSession, path: str) -> dict[str, FileStatus]:
    """Map full path to status for an existing file, or for each entry of an existing directory, sorted by path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return dict(
        sorted(
            (entry.getPath().toString(), _to_file_status(entry))
            for entry in fs.listStatus(hadoop_path)
        )
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first ``size`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_text_atomic`."""
    return read_first_bytes(spark, path, status(spark, path).size).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers see either the old content or the complete new content."""
    temp_path = f"{path}.{uuid.uuid4().hex[:12]}.draft"
    write_file(spark, temp_path, text.encode())
    replace(spark, temp_path, path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must be either a new path or an existing file to overwrite."""
    (fs, source_path), target_path = _resolve_filesystem(spark, source), _hadoop_path(
        spark, target
    )
    if not fs.rename(source_path, target_path):
        # HDFS can rename over an existing file only through the newer FileContext API.
        fs_package = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
        options[0] = fs_package.Options.Rename.OVERWRITE
        fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, failing if ``target`` already exists."""
    fs, target_path = _resolve_filesystem(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"Could not rename {source} to {target}")


class OwnedFolder:
    """A directory created by the current run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._resolved = _resolve_filesystem(spark, path)
        if self._system.exists(self._resolved):
            raise FileExistsError(path)
        self._system.mkdirs(self._resolved)

    def discard(self) -> None:
        """Recursively delete the directory and its contents."""
        self._system.delete(self._resolved, True)


def _to_file_status(hadoop_status) -> FileStatus:
    return FileStatus(
        hadoop_status.isDirectory(),
        hadoop_status.getLen(),
        hadoop_status.getModificationTime(),
    )


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
