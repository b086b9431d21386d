"""List and rename directories on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopStorage:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def names(self, path: str) -> Iterator[str]:
        """Yield data file and partition names in ``path``, if it exists; a file yields its name."""
        if self.exists(path):
            statuses = self._files.listStatusIterator(self._path(path))
            while statuses.hasNext():
                if not (name := statuses.next().getPath().getName()).startswith(
                    ("_", ".")
                ):
                    yield name

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not rename {source} to {target}.")

    def move_files(self, source: str, target: str) -> None:
        """Move any data files from the ``source`` directory into ``target``."""
        if self.exists(target):
            for name in list(self.names(source)):
                self.rename(f"{source}/{name}", f"{target}/{name}")
        elif any(self.names(source)):
            self.rename(source, target)
