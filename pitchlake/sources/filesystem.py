"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache, partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from pitchlake.session import (
    FINE_GRAINED_TASKS,
    new_workspace_path,
    with_default_settings,
)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to balance work on many small files across its cores.

    By default, Spark launches one task per folder listed and one per 32 files read, but writes
    hundreds of small day partitions in a single task.
    """
    cores = spark.sparkContext.defaultParallelism
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores
    }
    return with_default_settings(spark, {**FINE_GRAINED_TASKS, **listing_settings})


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a streaming reader that accepts files of any age.

    Moved and restored files keep their modification time, and by default Spark skips files more
    than a week old.
    """
    return spark.readStream.option("maxFileAge", f"{2**31}d")


class Folder:
    """A folder on any file system that Spark is configured for. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_class = cache(partial(getattr, spark._jvm))
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._filesystem = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = (
            self._filesystem.makeQualified(root_path).toString().rstrip("/")
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def arrow_uri(self) -> str:
        """Return the folder's URI in the format PyArrow expects."""
        return self._at("").toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        return self._filesystem.exists(self._at(name))

    def children(self, name: str = "") -> set[str]:
        """Return the names of a subfolder's direct children, or an empty set if it is missing."""
        if not self.exists(name):
            return set()
        # Fetch all paths from the JVM as one string; a Py4J call per entry is far slower.
        parent = self._at(name)
        entries = self._filesystem.listStatus(parent)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return set(f",{listing}".split(f",{parent.toString()}/")[1:])

    def find(
        self, include: Callable[[str], bool], exclude: Callable[[str], bool]
    ) -> list[str]:
        """Recursively collect the full paths of entries whose base name satisfies ``include``.

        Folders are listed in parallel, and only matching paths are retained. ``exclude``
        identifies other names that are known to be files, so they are not traversed.
        """

        def scan_folder(folder: str) -> tuple[list[str], list[str]]:
            matched, to_scan = [], []
            for name in self.children(folder):
                if include(name):
                    matched.append(f"{self.path}{folder}/{name}")
                elif not exclude(name):
                    to_scan.append(f"{folder}/{name}")
            return matched, to_scan

        paths, current_level = [], [""]
        with ThreadPoolExecutor() as pool:
            while current_level:
                results = list(pool.map(scan_folder, current_level))
                paths += [path for matched, _ in results for path in matched]
                current_level = [name for _, to_scan in results for name in to_scan]
        return paths

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._filesystem.getContentSummary(self._at(name)).getLength()

    def modified_at(self, path: str) -> int:
        """Return the modification time of the file at a full path, in epoch milliseconds."""
        return self._filesystem.getFileStatus(
            self._hadoop_path(path)
        ).getModificationTime()

    def create(self, name: str = "") -> None:
        """Create a subfolder and any missing parents."""
        self._filesystem.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder. ``target`` must not already exist."""
        if not self._filesystem.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {source} to {target} in {self.path}.")

    def move_all(self, names: Iterable[str], source: str, target: str) -> None:
        """Move ``names`` from one subfolder to another, merging folders that exist in both.

        Files that already exist in the target are skipped. Moves run in parallel because object
        stores implement rename as a copy.
        """

        def move_or_merge(name: str, target_exists: bool) -> None:
            if not target_exists:
                self.move(f"{source}/{name}", f"{target}/{name}")
                return
            target_children = self.children(f"{target}/{name}")
            for child in self.children(f"{source}/{name}"):
                move_or_merge(f"{name}/{child}", child in target_children)

        self.create(target)
        existing_names = self.children(target)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: move_or_merge(name, name in existing_names), names
                )
            )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Folder"]:
        """Yield a temporary folder under the shared folder and delete it recursively on exit."""
        folder = cls(spark, new_workspace_path(spark))
        folder.create()
        try:
            yield folder
        finally:
            folder._filesystem.delete(folder._at(""), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._filesystem.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._filesystem.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
