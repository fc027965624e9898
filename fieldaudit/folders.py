"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._api = getattr(self._gateway.jvm, "org.apache.hadoop.fs")
        self._new_path = self._api.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._new_path(self.path).getFileSystem(self._settings)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark reports file paths."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        prefix_length = len(self.qualified()) + 1
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().toString()[prefix_length:] for match in matches)

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        with self.staging_area() as staging_dir:
            with closing(
                self._files.create(self._child(f"{staging_dir}/text"))
            ) as stream:
                stream.write(text.encode())
            self.publish(f"{staging_dir}/text", name)

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    @contextmanager
    def staging_area(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging directory, and delete the directory on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def new_temporary_path(self, prefix: str) -> str:
        """Create a unique temporary subdirectory and return its path. It is deleted on application exit."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._new_path(path))
        self._files.deleteOnExit(self._new_path(path))
        return path

    def publish(self, staged_name: str, target_name: str) -> None:
        """Atomically rename a staged file to its final name, overwriting any existing file."""
        source = self._child(staged_name)
        target = self._child(target_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            options = self._gateway.new_array(self._api.Options.Rename, 1)
            options[0] = self._api.Options.Rename.OVERWRITE
            context = self._api.FileContext.getFileContext(
                self._files.getUri(), self._settings
            )
            context.rename(source, target, options)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")
