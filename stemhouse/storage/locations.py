"""Directory listings and marker files on any file system that Spark can access."""

import re

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        path = self._java("org.apache.hadoop.fs.Path")(str(uri))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def escaped_uri(self) -> str:
        """Return the percent-encoded URI with Hadoop mounts resolved, for other libraries."""
        path = self._files.resolvePath(self._path) if self.exists() else self._path
        return path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if missing."""
        if not self.exists():
            return []
        # Concatenate in the JVM: fetching thousands of entries one by one takes seconds.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def holds(self, glob: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        escaped_base = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)
        pattern = self._java("org.apache.hadoop.fs.Path")(f"{escaped_base}/{glob}")
        return bool(self._files.globStatus(pattern))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def numbered(self, column: str) -> set[int]:
        """Return the integer partition values of the `<column>=<value>` subdirectories."""
        prefix = f"{column}="
        return {
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        }

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.draft")
        stream = self._files.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
