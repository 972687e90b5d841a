"""Basic file operations for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    name: str
    is_file: bool
    bytes: int
    modified_millis: int


class HadoopDirectory:
    """A directory on a Hadoop file system. All names are relative to it, and it does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._hadoop_class("fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(self._settings)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(subdir))
        )

    def entries(self) -> list[FileStatus]:
        """List the directory's entries, sorted by name. Unlike Spark's readers, this includes zero-byte files."""
        statuses = self._fs.listStatus(self._resolve("."))
        return sorted(
            FileStatus(
                s.getPath().getName(), s.isFile(), s.getLen(), s.getModificationTime()
            )
            for s in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with self._create(name) as stream:
            stream.write(text.encode())

    def concatenate(
        self,
        name: str,
        prefix: str,
        part_paths: list[str],
        suffix: str,
        skip_bytes: int = 0,
    ) -> None:
        """Stream ``part_paths`` into a new file, skipping the first ``skip_bytes`` of the first non-empty part."""
        with self._create(name) as target:
            target.write(prefix.encode())
            for part_path in map(self._hadoop_path, part_paths):
                source_fs = part_path.getFileSystem(self._settings)
                if source_fs.getFileStatus(part_path).getLen() == 0:
                    continue
                source = source_fs.open(part_path)
                try:
                    source.seek(skip_bytes)
                    self._hadoop_class("io.IOUtils").copyBytes(
                        source, target, self._settings, False
                    )
                finally:
                    source.close()
                skip_bytes = 0
            target.write(suffix.encode())

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a file unless the destination exists, and return whether the rename succeeded."""
        return not self.exists(new_name) and self._fs.rename(
            self._resolve(name), self._resolve(new_name)
        )

    def publish(self, temp_name: str, final_name: str) -> None:
        """Atomically rename a completed file over its destination, so readers see either the old or new content."""
        source, target = (
            self._fs.makeQualified(self._resolve(name))
            for name in (temp_name, final_name)
        )
        context = self._hadoop_class("fs.FileContext").getFileContext(
            target.toUri(), self._settings
        )
        overwrite = self._hadoop_class("fs.Options$Rename").OVERWRITE
        options = self._jvm.java.lang.reflect.Array.newInstance(overwrite.getClass(), 1)
        options[0] = overwrite
        context.rename(source, target, options)

    @contextmanager
    def _create(self, name: str) -> Iterator[Any]:
        stream = self._fs.create(self._resolve(name), False)
        try:
            yield stream
        finally:
            stream.close()

    def _resolve(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")
