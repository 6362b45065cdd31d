"""File and directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class SharedPath:
    """A wrapper around a Hadoop path, which PySpark does not expose."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """List the directory's entries (empty if missing), fetching all names in one JVM call."""
        if not self.exists() or not len(
            statuses := self._file_system.listStatus(self._path)
        ):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths_str = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{paths_str[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def create(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri()} to {target.uri()}.")
