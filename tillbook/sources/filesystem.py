"""Folder metadata operations, using the same Hadoop FileSystem as Spark."""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Partition values in key order. Each value is a nullable integer.
Partition = tuple[int | None, ...]

# Spark's placeholder for a null partition value in folder names and listings.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_CALLS = 16


class Folder:
    """A folder on any file system. Methods take and return paths relative to its root and never delete data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._files.makeQualified(root).toString().rstrip("/")

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path, for use with Spark's readers and writers."""
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._entry(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        matches = self._files.globStatus(self._entry(pattern))
        if not matches:
            return []
        # Join the paths in the JVM, because fetching them individually takes several Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path[len(self.root) + 1 :] for path in joined.split("\0"))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target path must not exist yet."""
        destination = self._entry(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._entry(source), destination):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def write_text(self, relative_path: str, text: str) -> None:
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._entry(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._entry(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def partition_folders(
        self, keys: Sequence[str], under: str = ""
    ) -> dict[Partition, list[str]]:
        """Map each partition to its ``key=value`` folders. ``month=01`` and ``month=1`` are the same partition."""
        return _group_by_partition(
            self.glob("/".join(filter(None, [under, *(f"{key}=*" for key in keys)]))),
            under,
        )

    def find_partitions(
        self, keys: Sequence[str], partitions: Collection[Partition]
    ) -> dict[Partition, list[str]]:
        """Like :meth:`partition_folders`, but prune the listing to the given ``partitions`` at each level."""
        folders = [""]
        for depth, key in enumerate(keys, start=1):
            prefixes = {partition[:depth] for partition in partitions}
            children = (
                child
                for parent in folders
                for child in self.glob(f"{parent}/{key}=*".lstrip("/"))
            )
            folders = [
                folder for folder in children if parse_partition(folder) in prefixes
            ]
        return _group_by_partition(folders)

    def _entry(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))


def parse_partition(name: str) -> Partition:
    """The values in a name like ``year=2024/month=01/day=5``."""
    values = [part.partition("=")[2] for part in name.split("/")]
    return tuple(
        None if value == NULL_PARTITION_VALUE else int(value) for value in values
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def parallel_map[T, R](func: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Run file system calls concurrently. On object stores, each call has high latency and a rename is a copy."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def _group_by_partition(
    folders: Iterable[str], under: str = ""
) -> dict[Partition, list[str]]:
    grouped = defaultdict(list)
    for folder in folders:
        grouped[parse_partition(folder.removeprefix(under).lstrip("/"))].append(folder)
    return dict(grouped)
