"""Distributed file listing and per-file inspection.

Spark's readers list a directory on a single node, skip some file names, apply one schema to all files and scan them
in full. These helpers use PyArrow on the executors instead, to list every file or read only a header or footer.
"""

import io
import json
import sys
from collections.abc import Callable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.sources.filesystem import Folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Probe = Callable[[arrow_fs.FileSystem, str], str]

HEALTHY = "healthy"
NO_ROWS = "no_rows"
CORRUPT = "corrupt"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_BYTES = 64 * 1024
_ROWS_PER_BATCH = 10_000
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|gz|lz4|zst)\z"
_ENTRY_SCHEMA = "file_path string, bytes bigint, modified_micros bigint"


def first_line(storage: arrow_fs.FileSystem, path: str) -> str:
    """Read the entire first line of a UTF-8 file, without the line terminator. Supports compressed files."""
    chunks = []
    with storage.open_input_stream(path, compression="detect") as file:
        while chunk := file.read(_READ_BYTES):
            text, newline, _ = chunk.partition(b"\n")
            chunks.append(text)
            if newline:
                break
    return b"".join(chunks).removesuffix(b"\r").decode(errors="replace")


def column_types(storage: arrow_fs.FileSystem, path: str) -> str:
    """Read a Parquet footer and return a JSON object mapping column names to Spark types."""
    schema = pq.read_schema(path, filesystem=storage)
    return json.dumps(
        {field.name: from_arrow_type(field.type).simpleString() for field in schema}
    )


def parquet_health(storage: arrow_fs.FileSystem, path: str) -> str:
    """Classify a Parquet file as ``HEALTHY``, ``NO_ROWS`` or ``CORRUPT`` by trying to decode its first row."""
    with storage.open_input_file(path) as file:
        try:
            batches = pq.ParquetFile(file, buffer_size=_READ_BYTES).iter_batches(
                1, use_threads=False
            )
            return HEALTHY if any(batch.num_rows for batch in batches) else NO_ROWS
        except (pa.ArrowInvalid, OSError) as error:
            # An errno indicates a storage failure rather than a corrupt file, so let Spark retry the task.
            if getattr(error, "errno", None) is not None:
                raise
            return CORRUPT


def probe_files(
    files_df: DataFrame, folder: str, probe: Probe, output_column: str
) -> DataFrame:
    """Run ``probe`` on each ``file_path`` under ``folder`` and add its string result as ``output_column``."""
    spark = files_df.sparkSession
    uri = to_arrow_uri(spark, folder)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            results = [
                probe(storage, f"{root}/{path}")
                for path in batch["file_path"].to_pylist()
            ]
            yield batch.append_column(
                output_column, pa.array(results, batch["file_path"].type)
            )

    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return repartitioned_df.mapInArrow(
        probe_batches,
        StructType([*files_df.schema, StructField(output_column, StringType())]),
    )


def walk_files(
    spark: SparkSession, folder: str, hidden_folders: bool = False
) -> DataFrame:
    """List ``file_path``, ``bytes`` and ``modified_micros`` for all files under ``folder``, even hidden or empty ones.

    A single task lists the top two levels (year and month), and the directories it finds are distributed across
    the executors. Directories starting with a dot or an underscore are skipped unless ``hidden_folders`` is true.
    The ``.crc`` sidecar files that Hadoop writes on local disks are excluded.
    """
    uri = to_arrow_uri(spark, folder)

    def make_walker(
        max_depth: float,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            storage, root = arrow_fs.FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["bytes"].is_valid())
                for path in (
                    batch["file_path"].filter(batch["bytes"].is_null()).to_pylist()
                ):
                    for entries in batched(
                        _walk_entries(storage, root, path, max_depth, hidden_folders),
                        _ROWS_PER_BATCH,
                    ):
                        yield pa.RecordBatch.from_pylist(list(entries), batch.schema)

        return walk

    root_df = (
        spark.range(1, numPartitions=1)
        .selectExpr("'' AS file_path")
        .to(StructType.fromDDL(_ENTRY_SCHEMA))
    )
    entries_df = root_df.mapInArrow(make_walker(2), _ENTRY_SCHEMA).repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return entries_df.mapInArrow(make_walker(float("inf")), _ENTRY_SCHEMA)


def _walk_entries(
    storage: arrow_fs.FileSystem,
    root: str,
    path: str,
    max_depth: float,
    hidden_folders: bool,
) -> Iterator[dict]:
    """Yield the files up to ``max_depth`` below ``path``, plus the directories at that depth, which have no size."""
    children = storage.get_file_info(arrow_fs.FileSelector(f"{root}/{path}"))
    checksum_names = {f".{child.base_name}.crc" for child in children}
    for child in children:
        child_path = f"{path}/{child.base_name}".lstrip("/")
        if child.is_file:
            if child.base_name not in checksum_names:
                yield {
                    "file_path": child_path,
                    "bytes": child.size,
                    "modified_micros": child.mtime_ns // 10**6 * 1000,
                }
        elif hidden_folders or not child.base_name.startswith((".", "_")):
            if max_depth > 1:
                yield from _walk_entries(
                    storage, root, child_path, max_depth - 1, hidden_folders
                )
            else:
                yield {"file_path": child_path}


def read_file_lines(files_df: DataFrame, folder: str) -> DataFrame:
    """Read all lines of the listed files, even hidden ones, as ``file_path``, ``split``, ``serial`` and ``value``.

    Uncompressed files are divided into splits, as in Spark's own scans. ``split`` is the starting byte offset of
    the line's split, and ``serial`` is the zero-based line index within that split.
    """
    spark = files_df.sparkSession
    uri = to_arrow_uri(spark, folder)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, start, end in zip(*batch.to_pydict().values()):
                for lines in batched(
                    enumerate(
                        _read_lines_in_range(storage, f"{root}/{path}", start, end)
                    ),
                    _ROWS_PER_BATCH,
                ):
                    columns = [[path] * len(lines), [start] * len(lines), *zip(*lines)]
                    yield pa.record_batch(
                        columns, names=["file_path", "split", "serial", "value"]
                    )

    split_size = F.when(
        F.col("file_path").rlike(_COMPRESSED_SUFFIX_PATTERN), 2**62
    ).otherwise(split_bytes)
    splits_df = files_df.select(
        "file_path",
        F.explode(F.sequence(F.lit(0), F.col("bytes"), split_size)).alias("split"),
    )
    ranges_df = splits_df.withColumn("end", F.col("split") + split_size).repartition(
        spark.sparkContext.defaultParallelism
    )
    return ranges_df.mapInArrow(
        read_splits, "file_path string, split bigint, serial bigint, value string"
    )


def _read_lines_in_range(
    storage: arrow_fs.FileSystem, path: str, start: int, end: int
) -> Iterator[str]:
    """Yield the lines that start within the byte range ``[start, end)``."""
    stream = (
        storage.open_input_file(path)
        if start
        else storage.open_input_stream(path, compression="detect")
    )
    with io.BufferedReader(stream, _READ_BYTES) as file:
        position = file.seek(start - 1) + len(file.readline()) if start else 0
        while position < end and (line := file.readline()):
            position += len(line)
            yield line.removesuffix(b"\n").decode(errors="replace")


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert the Spark path ``folder`` to an Arrow filesystem URI."""
    scheme, _, location = Folder(spark, folder).root.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
