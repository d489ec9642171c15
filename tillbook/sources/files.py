"""Small-file I/O on any file system Spark is configured for: local, HDFS or object storage."""

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. Errors other than "not found" are never swallowed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise FileExistsError(str(self))
