"""Durable intermediate results, stored in the shared folder configured by ``spark.checkpoint.dir``.

Nothing is stored on executor-local disks, so losing an executor only requires retrying its running tasks.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from tillbook.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ROWS_PER_TASK = 500_000
_BYTES_PER_TASK = 32 * 2**20

# On local and mounted disks Hadoop writes a checksum sidecar for every file, which doubles the file
# count. Parquet pages already have their own checksums. Other file systems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder under ``spark.checkpoint.dir``, setting it up if needed.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            Folder(spark, configured_dir).root
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Prefer this to :func:`checkpoint` for large results: it allows column pruning and gives the optimizer
    accurate size statistics.
    """
    return materialize_to_folder(df, new_scratch_path(df.sparkSession, "spool"))


def materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
    parquet_writer(df).save(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def estimate_task_count(spark: SparkSession, num_rows: int, size_bytes: int = 0) -> int:
    """Estimate the tasks needed for ``num_rows`` narrow rows or ``size_bytes``, at least the default parallelism.

    Coalescing a small intermediate result to this count avoids writing one tiny file per shuffle partition.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        num_rows // _ROWS_PER_TASK,
        size_bytes // _BYTES_PER_TASK,
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for Snappy-compressed Parquet."""
    return df.write.format("parquet").options(
        compression="snappy", **_NO_CHECKSUM_OPTIONS
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect metadata such as column names or partition values, raising if there are more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows} {description}")
    return rows
