"""A minimal Hadoop FileSystem wrapper that works on any storage Spark can read."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop file system. Supports listing, reading and writing, but not deletion."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self.resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self.resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        fs, path = self.resolve()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def touch(self) -> None:
        """Create an empty file at this path. Fails if the path already exists."""
        fs, path = self.resolve()
        fs.create(path, False).close()

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, overwriting any existing file."""
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
