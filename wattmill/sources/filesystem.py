"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they accept any path that Spark does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that PyArrow's file systems accept."""
    fs, hadoop_path = _open(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def move_entries(spark: SparkSession, source: str, folder: str) -> None:
    """Move the visible entries of `source` into `folder`."""
    for entry in list(iter_visible_names(spark, source)):
        fs, hadoop_path = _open(spark, join(source, entry))
        if not fs.rename(hadoop_path, _open(spark, join(folder, entry))[1]):
            raise OSError(f"could not move {entry} into {folder}")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in `folder` that Spark does not treat as hidden. A missing folder yields nothing."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, to be read back with `read_text_file`."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.writeUTF(text)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the text written by `write_text_file`, or an empty string if the file is missing or empty."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path) or not size(spark, path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readUTF()


class OwnedFolder:
    """A new folder with a random name. Only the run that created it can delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._system, self._location = _open(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)

    def discard_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
