"""A minimal Hadoop FileSystem wrapper for any file system that Spark can write to."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, in an object store or on a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def child(self, relative_path: str) -> str:
        """Return the absolute URI of a path inside this directory."""
        return f"{self.uri}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._make_path(self._path, relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        entries = self._files.listStatus(self._make_path(self._path, relative_path))
        return [entry.getPath().getName() for entry in entries]

    def with_files(self, relative_path: str) -> set[str]:
        """Recursively list the subdirectories that contain files, relative to the given path."""
        dirs_with_files, stack = set(), [""]
        while stack:
            path = stack.pop()
            for entry in self._files.listStatus(
                self._make_path(self._path, relative_path + path)
            ):
                if entry.isDirectory():
                    stack.append(f"{path}/{entry.getPath().getName()}")
                elif path:
                    dirs_with_files.add(path.removeprefix("/"))
        return dirs_with_files

    def stamp(self, relative_path: str) -> str:
        """Return a fingerprint of a file's size and modification time, for change detection."""
        status = self._files.getFileStatus(self._make_path(self._path, relative_path))
        return f"{status.getLen()}-{status.getModificationTime()}"

    def is_file(self, relative_path: str) -> bool:
        """Return whether a path is a file rather than a directory."""
        return self._files.getFileStatus(
            self._make_path(self._path, relative_path)
        ).isFile()

    def read(self, relative_path: str) -> str:
        """Read a small text file."""
        with closing(
            self._files.open(self._make_path(self._path, relative_path))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, relative_path: str, text: str) -> None:
        """Write a small text file."""
        with closing(
            self._files.create(self._make_path(self._path, relative_path))
        ) as stream:
            stream.write(text.encode())

    def make(self, relative_path: str) -> str:
        """Create a subdirectory if it does not exist and return its URI."""
        self._files.mkdirs(self._make_path(self._path, relative_path))
        return self.child(relative_path)

    def touch(self, relative_path: str) -> None:
        """Create an empty file, which is atomic on every file system."""
        self._files.create(self._make_path(self._path, relative_path)).close()

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        uri = self.make(name)
        self._files.deleteOnExit(self._make_path(self._path, name))
        return uri
