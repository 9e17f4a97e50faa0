"""Path operations and small text file I/O on any file system available to the Spark session."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Hadoop keeps a checksum file next to each local file, but cannot build its path if the file name has a colon.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so the path is read literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A directory on local disk, a distributed file system or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._at(name))

    def is_empty(self) -> bool:
        """Return whether this path is an empty directory. The path must exist."""
        return not self._files.listStatusIterator(self._at("")).hasNext()

    def create(self, name: str = "") -> None:
        """Create the directory, or a subdirectory, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/_SUCCESS``."""
        matches = self._files.globStatus(
            self._new_path(f"{escape_glob_path(self.path)}/{pattern}")
        )
        return sorted(
            entry.getPath().toString()[len(self.path) + 1 :] for entry in matches or ()
        )

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subdirectories."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(""))
            if entry.isDirectory()
        ]

    def walk(self, skip: Callable[[str], object]) -> Iterator[str]:
        """Yield the relative paths of all files, including hidden ones, pruning subdirectories matched by ``skip``."""
        pending_dirs = [""]
        while pending_dirs:
            parent = pending_dirs.pop()
            for entry in self._files.listStatus(self._at(parent)):
                name = posixpath.join(parent, entry.getPath().getName())
                if not entry.isDirectory():
                    yield name
                elif not skip(name):
                    pending_dirs.append(name)

    def copy_in(self, path: str, name: str) -> None:
        """Atomically copy a file from any file system to ``name``, which must not already exist."""
        hadoop = self._jvm.org.apache.hadoop
        source = self._new_path(path)
        temp_name = f"_draft-{uuid.uuid4().hex}"
        conf = hadoop.conf.Configuration(self._files.getConf())
        for option, value in NO_CHECKSUM_FILES.items():
            conf.set(option, value)
        hadoop.fs.FileUtil.copy(
            source.getFileSystem(conf),
            source,
            self._files,
            self._at(temp_name),
            False,
            conf,
        )
        self.create(posixpath.dirname(name))
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        source = self._at(name)
        target = self._at(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(source, target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def read_note(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> str:
        """Atomically create a small text file and return its path."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
        return f"{self.path}/{name}"


class ManagedFolder(Folder):
    """A new directory under ``parent``, owned by this instance. Only the owner may delete its contents."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        validate_relative_path(name)
        self._files.delete(self._at(name), True)


def create_success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that adds a ``_SUCCESS`` marker on commit, regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def create_safe_writer(
    df: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrameWriter:
    """Create a writer for ``path`` that only overwrites the complete or partial output of a previous write."""
    if mode == "overwrite":
        folder = Folder(df.sparkSession, path)
        if (
            folder.exists()
            and not folder.glob("{_SUCCESS,_temporary}")
            and not folder.is_empty()
        ):
            raise FileExistsError(
                f"{path} holds files that are not the output of an earlier run"
            )
    return (
        create_success_marker_writer(df)
        .mode(mode)
        .option("partitionOverwriteMode", "static")
    )


def validate_relative_path(name: str) -> None:
    """Reject absolute paths and ``..`` segments to prevent path traversal."""
    if name.startswith("/") or ".." in name.split("/"):
        raise ValueError(f"{name!r} does not name an entry inside the folder")
