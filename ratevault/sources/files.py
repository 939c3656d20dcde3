"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(self, file_system: JavaObject, path: JavaObject) -> None:
        self._fs, self._path = file_system, path

    @staticmethod
    def at(
        spark: SparkSession, location: str, options: Mapping[str, str] | None = None
    ) -> SharedPath:
        """Resolve ``location`` as Spark's readers would with these ``options``, which may include credentials."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for name, value in (options or {}).items():
            hadoop_conf.set(name, value)
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        file_system = path.getFileSystem(hadoop_conf)
        return SharedPath(file_system, file_system.makeQualified(path))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._fs, self._path.suffix(f"/{name}"))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a file; an existing one is never overwritten."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_if_free(self, target: SharedPath) -> bool:
        """Rename this directory to ``target``, or return False if another writer has already created it."""
        if target.exists():
            return False
        self._fs.mkdirs(target._path.getParent())
        renamed = self._fs.rename(self._path, target._path)
        # Race condition: if the target was created after the check above, Hadoop moves the directory *into* it.
        nested_path = target / self._path.getName()
        if nested_path.exists():
            self._fs.rename(nested_path._path, self._path)
            return False
        if not renamed and not target.exists():
            raise OSError(f"cannot rename {self} to {target}")
        return renamed


class ManagedFolder(SharedPath):
    """A directory with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, parent: SharedPath) -> None:
        super().__init__(parent._fs, (parent / uuid4().hex)._path)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete this directory, or only ``child`` if given."""
        self._fs.delete((self / child)._path if child else self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory when the application exits."""
        # Hadoop's deleteOnExit only registers paths that exist.
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
