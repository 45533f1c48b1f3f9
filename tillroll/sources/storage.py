"""File system operations that the DataFrame API lacks, implemented with Spark's own Hadoop client."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Storage:
    """A wrapper for a path's Hadoop file system. Supports metadata lookups and folder creation, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._client.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._client.mkdirs(self._path(path))

    def size_in_bytes(self, path: str) -> int:
        """Return the total size of all files under a path."""
        return self._client.getContentSummary(self._path(path)).getLength()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at a path."""
        return self._client.exists(self._path(path))

    def find_descending(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern, in descending lexicographic order."""
        statuses = self._client.globStatus(self._path(pattern)) or []
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().toString()
