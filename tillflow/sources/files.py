"""Hadoop file system operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession

_SEPARATOR = "\r\n"


class FileSystem:
    """The Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Join the paths in the JVM, because fetching each one takes several Py4J calls.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
        )
        return joined.split(_SEPARATOR)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_if_absent(self, source: str, target: str) -> bool:
        """Rename a folder the caller just created. Return False if ``target`` already exists."""
        source_path = self._path(source)
        target_path = self._path(target)
        if self._fs.exists(target_path):
            return False
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")
        # If a concurrent writer created the target, Hadoop nested the source in it. Move it back.
        nested_path = self._path(target_path, source_path.getName())
        return not (
            self._fs.exists(nested_path) and self._fs.rename(nested_path, source_path)
        )

    def remove_own(self, path: str) -> None:
        """Delete a path recursively. Use only on paths that the caller created in this run."""
        self._fs.delete(self._path(path), True)
