"""Read and write partitioned, Snappy-compressed Parquet datasets."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.measures import row_count
from tillbook.functions.text import named
from tillbook.schema import PARTITION_KEYS
from tillbook.session import CODEGEN_SETTINGS, default_settings
from tillbook.sources.filesystem import Folder, Partition, escape_glob
from tillbook.sources.listing import has_suffix, list_files, build_suffix_exclusion_glob
from tillbook.workspace import collect_bounded, parquet_writer

# Suffixes of the marker files that writers create alongside the data.
MARKER_ENDINGS = ("_SUCCESS", ".crc", "_metadata")
# Exceeds the number of daily partitions possible with four-digit years.
MAX_PARTITIONS = 4_000_000

# Spark sorts each write task's rows by partition key unless it can keep a writer open per partition.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Bounds on shuffle bytes per write task. The upper bound produces Parquet files of about 200 MB.
_MIN_TASK_BYTES = 4 * 2**20
_MAX_TASK_BYTES = 512 * 2**20
_SHUFFLED_PER_STORED_BYTE = 2
# An in-memory sort or aggregation needs 20 to 60 times the data's size in Parquet.
_STORED_BYTES_PER_TASK = 4 * 2**20
_MAX_TASKS = 50_000
_UNKNOWN_BYTES = 2**63 - 1


def write_partitioned(
    rows: DataFrame,
    folder: str,
    partition_keys: Sequence[str] = PARTITION_KEYS,
    append: bool = True,
) -> int:
    """Write ``rows`` to Hive-style ``key=value`` partitions and return the row count.

    If ``append`` is false, the folder must not exist. Rebalancing produces one file per small partition and splits
    large partitions across tasks. The row count is observed during the write to avoid a second pass.
    """
    observation = Observation()
    rebalanced_df = rebalance(rows, partition_keys).observe(
        observation, row_count().alias("rows")
    )
    with tune_shuffle_partitions(rows), default_settings(
        rows.sparkSession, UNSORTED_WRITES
    ):
        parquet_writer(rebalanced_df).partitionBy(*partition_keys).save(
            folder, mode="append" if append else "errorifexists"
        )
    return observation.get["rows"]


def rebalance(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and split skewed partitions. Execute within :func:`tune_shuffle_partitions`."""
    return rows.hint(
        "rebalance",
        max(
            estimate_shuffle_partitions(rows),
            _get_shuffle_partitions(rows.sparkSession),
        ),
        *keys,
    )


def tune_shuffle_partitions(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager that maximises the shuffle partition size for ``rows`` while keeping all cores busy.

    Opening a file costs far more than writing a few rows, so even small inputs are distributed across the cores.
    AQE partition coalescing is disabled for large inputs, because a task with many keys has to sort its rows.
    """
    spark = rows.sparkSession
    bytes_per_core = (
        _SHUFFLED_PER_STORED_BYTE
        * _estimate_input_bytes(rows)
        // spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    is_large = (
        _get_source_file_bytes(rows)
        > _STORED_BYTES_PER_TASK * spark.sparkContext.defaultParallelism
    )
    return default_settings(
        spark,
        {
            **CODEGEN_SETTINGS,
            **(
                {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
                if is_large
                else {}
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        },
    )


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the number of shuffle partitions needed to sort or aggregate ``rows`` with little memory per task.

    The estimate is based on source file size and falls back to the session setting if the size is unknown.
    """
    spark = rows.sparkSession
    source_bytes = _get_source_file_bytes(rows)
    num_tasks = (
        min(source_bytes // _STORED_BYTES_PER_TASK + 1, _MAX_TASKS)
        if source_bytes
        else _get_shuffle_partitions(spark)
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def read_processed(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read a partitioned Parquet dataset, skipping marker files.

    Without ``schema``, the schemas of all file footers are merged, so newer columns are null for older files.
    With ``schema``, inference is skipped and a missing folder yields an empty DataFrame.
    """
    reader = _data_reader(spark)
    if schema is None:
        return reader.parquet(folder, mergeSchema=True)
    if not Folder(spark, folder).exists():
        return empty_table(spark, schema)
    return reader.schema(schema).parquet(folder).select(*map(named, schema.names))


def read_files(
    spark: SparkSession, folder: str, paths: Sequence[str], merge_schemas: bool = False
) -> DataFrame:
    """Read the given files or partitions of a dataset, including its partition columns.

    The schema is inferred from one file, or from all of them if ``merge_schemas`` is true.
    """
    base_folder = Folder(spark, folder)
    with limit_listing_parallelism(spark):
        reader = _data_reader(spark).options(
            basePath=base_folder.root, mergeSchema=merge_schemas
        )
        return reader.parquet(*(escape_glob(base_folder.path(path)) for path in paths))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that :func:`read_processed` reads."""
    return list_files(spark, folder).filter(~has_suffix(MARKER_ENDINGS))


def get_distinct_partitions(
    rows: DataFrame, partition_keys: Sequence[str]
) -> list[Partition]:
    """Collect the distinct partition values in ``rows``."""
    return [
        tuple(row)
        for row in collect_bounded(
            rows.select(*partition_keys).distinct(), MAX_PARTITIONS, "partitions"
        )
    ]


def build_partition_filter(
    partition_keys: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a predicate on the partition keys only, so that Spark prunes the scan to ``partitions``."""
    literals = ", ".join(
        "'" + "/".join(map(str, partition)) + "'" for partition in partitions
    )
    key_exprs = ", ".join(f"coalesce(string({key}), 'None')" for key in partition_keys)
    return (
        F.expr(f"concat_ws('/', {key_exprs}) IN ({literals})")
        if literals
        else F.lit(False)
    )


def _data_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option(
        "pathGlobFilter", build_suffix_exclusion_glob(MARKER_ENDINGS)
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_source_file_bytes(rows: DataFrame) -> int:
    """Return the total source file size of ``rows``, or 0 if unknown, e.g. for a table without statistics."""
    source_bytes = _estimate_input_bytes(rows, only_files=True)
    return source_bytes if source_bytes < _UNKNOWN_BYTES else 0


def _estimate_input_bytes(rows: DataFrame, only_files: bool = False) -> int:
    """Return the total source file size of ``rows``.

    If the plan has no file sources, return the optimizer's estimate, or 0 if ``only_files`` is true.
    """
    jvm_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [jvm_leaves.apply(index) for index in range(jvm_leaves.size())]
    file_leaves = [leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation"]
    return sum(
        int(str(leaf.stats().sizeInBytes()))
        for leaf in (file_leaves if only_files else file_leaves or leaves)
    )
