"""File and directory helpers built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which other programs can resolve without Spark's config."""
        return self._system.makeQualified(self._at("")).toUri().toString().rstrip("/")

    def create(self, *, temporary: bool = False) -> None:
        """Create the directory, failing if it exists. If ``temporary``, delete it on exit."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        self._system.mkdirs(self._at(""))
        if temporary:
            self._system.deleteOnExit(self._at(""))

    def make(self, name: str) -> None:
        """Create the subdirectory ``name`` if it doesn't exist."""
        self._system.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        """Return whether the directory itself, or the entry ``name`` in it, exists."""
        return self._system.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        if not (statuses := self._system.globStatus(self._at(pattern))):
            return []
        # Fetch all paths in one call, since a JVM round trip costs more than listing a file.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = len(pattern.split("/"))
        return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last :meth:`glob` match, or None if nothing matches."""
        return max(self.glob(pattern), default=None)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Does nothing if ``target`` already exists."""
        target_path = self._at(target)
        if not self._system.exists(target_path):
            self._system.mkdirs(target_path.getParent())
            if not self._system.rename(self._at(source), target_path):
                raise OSError(f"can't move {self.path}/{source} to {target}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._system.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
