"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute, percent-encoded URI to a PyArrow file system and path for use in a Python task."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Location:
    """A file or directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)
        if self._fs.getUri().getScheme() == "file":
            # Bypass checksum files so that a local rename is a single atomic operation.
            self._fs = self._fs.getRawFileSystem()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def draft(self) -> "Location":
        """Return a unique temporary path in this directory that Spark and most other readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Return the URIs matching this path as a glob. Raises ``FileNotFoundError`` if there are none."""
        if self.exists():
            return [self.uri]
        matched_paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._fs.globStatus(self._path)
        )
        if not matched_paths:
            raise FileNotFoundError(f"Nothing is at {self}.")
        return [path.toUri().toASCIIString() for path in matched_paths]

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(self._fs.listStatus(self._path))
        return sorted(
            name
            for name in (path.getName() for path in paths)
            if not name.startswith(("_", "."))
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, text: str) -> None:
        """Create a small file containing ``text``. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def _hadoop(self, name: str):
        return getattr(self._spark.sparkContext._jvm, f"org.apache.hadoop.{name}")
