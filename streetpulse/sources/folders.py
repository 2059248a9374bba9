"""A minimal wrapper around the Hadoop FileSystem API, for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(self.path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_second(self, pattern: str) -> int:
        """Return the latest modification time of paths matching a glob, in epoch seconds, or 0 if none match."""
        return max(
            (status.getModificationTime() // 1000 for status in self._glob(pattern)),
            default=0,
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename_to(self, target: "Folder") -> None:
        """Move this folder to ``target`` with a single rename. The target must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        self.path, self._path = target.path, target._path

    def _glob(self, pattern: str) -> list:
        return list(
            self._files.globStatus(self._new_path(f"{self.path}/{pattern}")) or []
        )


class NewFolder(Folder):
    """A uniquely named folder created by this process. Only managed folders support writes and deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._new_path(f"{self.path}/{name}"), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def date_in_order(self, names: list[str], start_mtime: int) -> None:
        """Set increasing modification times from ``start_mtime`` (epoch seconds) so streams read the files in order."""
        for mtime, name in enumerate(names, start_mtime):
            path = self._new_path(f"{self.path}/{name}")
            self._files.setTimes(path, mtime * 1000, -1)
            if (
                mtime == start_mtime
                and self._files.getFileStatus(path).getModificationTime()
                != mtime * 1000
            ):
                raise OSError(
                    f"the file system of {self.path} cannot set modification times"
                )

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
