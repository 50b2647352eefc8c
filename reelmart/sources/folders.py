"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers match it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A Hadoop file system directory, which need not exist yet. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = self._fs.makeQualified(self._to_path(path)).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self / name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._to_path(self / name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._to_path(self / name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching ``pattern``, fetched from the JVM in a single call."""
        statuses = self._fs.globStatus(self._to_path(f"{literal(self.path)}/{pattern}"))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.removeprefix(f"{self.path}/") for path in joined_paths.split("\0")]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._to_path(self / name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str, draft: str) -> None:
        """Create a new file atomically by writing the temporary file ``draft`` and renaming it."""
        self.write_bytes(draft, text.encode())
        source = self._to_path(self / draft)
        target = self._to_path(self / name)
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(self / name)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories this application created."""
        self._fs.delete(self._to_path(self.path), True)

    def remove_on_exit(self) -> None:
        """Delete the directory on exit. Use only on directories this application just created."""
        self._fs.deleteOnExit(self._to_path(self.path))
