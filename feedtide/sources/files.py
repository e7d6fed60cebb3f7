"""Path utilities for any file system that Spark can access."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

# Controls whether Spark adds a _SUCCESS marker to the output folder after a complete write.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Folders created by this process. Nothing outside them is ever deleted.
_OWNED_FOLDERS: set[str] = set()


class SharedPath:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(self._settings)
        self.location = location

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file rather than a folder."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups listed in this Parquet file's footer."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(self._path, self._settings)
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return reader.getRowGroups().size()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match ``pattern``."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [match.getPath().toString() for match in matches]

    def names(self, pattern: str) -> list[str]:
        """Return the first path component, relative to this folder, of each ``glob`` match."""
        return [path.split("/")[-1 - pattern.count("/")] for path in self.glob(pattern)]

    def set_time(self, mtime_ms: int) -> None:
        """Set the file's modification time, in epoch milliseconds."""
        self._files.setTimes(self._path, mtime_ms, -1)

    def rename(self, destination: str) -> None:
        """Rename this file to ``destination``, which must not already exist."""
        target = SharedPath(self._spark, destination)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.location} to {destination}")

    def create(self, text: str = "") -> None:
        """Atomically create a file containing ``text``. The file must not already exist."""
        folder, _, name = self.location.rpartition("/")
        temp_file = SharedPath(self._spark, f"{folder}/_{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_file._path, False)) as output_stream:
            output_stream.write(text.encode())
        temp_file.rename(self.location)

    def text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._files.open(self._path)) as input_stream:
            return input_stream.readAllBytes().decode()

    def remembered(self, default_factory: Callable[[], int]) -> int:
        """Return the integer in this file, creating it from ``default_factory()`` if missing."""
        if not self.exists():
            self.create(f"{default_factory()}\n")
        return int(self.text())

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._files.mkdirs(self._path)

    def make_own_folder(self) -> None:
        """Create this folder and register it as owned, allowing ``remove_if_own`` to delete it.

        Only use this for paths generated by the library. An existing folder is not registered.
        """
        if not self.exists():
            self.make_folder()
            _OWNED_FOLDERS.add(self.location)

    def remove_if_own(self) -> bool:
        """Delete this folder if this process created it or its parent. Return True if deleted."""
        if _OWNED_FOLDERS.isdisjoint([self.location, self.location.rpartition("/")[0]]):
            return False
        _OWNED_FOLDERS.discard(self.location)
        return self._files.delete(self._path, True)
