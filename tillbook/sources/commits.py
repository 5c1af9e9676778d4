"""Crash-recoverable commits to a partitioned Parquet folder.

Spark's built-in append can write duplicates on restart, and its partition overwrite deletes the old files before
the new ones are in place. Each commit is therefore staged first, then recorded in the commit log, and only
then moved into place. A run that fails before the log entry leaves the table unchanged; one that fails after it is
completed by the next run. Nothing is deleted: replaced partitions are retained so that a commit can be rolled back.

Spark's readers skip these internal folders because their names begin with an underscore. Only one writer
per folder may run at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schema import PARTITION_KEYS
from tillbook.sources.filesystem import Folder, Partition, parallel_map, parse_partition
from tillbook.sources.listing import FILE_LIST_SCHEMA
from tillbook.sources.parquet import empty_table, write_partitioned
from tillbook.workspace import parquet_writer

COMMIT_LOG_FOLDER = "_commits"
STAGING_FOLDER = "_staging"
SUPERSEDED_FOLDER = "_superseded"
# Receipts track which records were ingested from each source file.
RECEIPT_SCHEMA = "file_path string, record_hash bigint"


@dataclass(frozen=True)
class Commit:
    """Metadata for a single commit."""

    name: str
    staging: str
    row_count: int
    new_partition_count: int
    schema_json: dict
    replaced_folders: list[str]
    batch_id: int | None
    written_folders: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        """The schema of the committed rows."""
        return StructType.fromJson(self.schema_json)


class CommitLog:
    """The commit log for one folder. Opening it completes any interrupted commit."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str] = PARTITION_KEYS
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._keys = tuple(keys)
        self.root = self._folder.root
        for log_file in self._folder.glob(f"{COMMIT_LOG_FOLDER}/*.{{staged,cleared}}"):
            self._complete(self._read(log_file))

    def commit(
        self,
        job: str,
        rows: DataFrame,
        replace: Iterable[Partition] = (),
        source_files: DataFrame | None = None,
        batch_id: int | None = None,
        receipts: DataFrame | None = None,
        attachments: Mapping[str, DataFrame] | None = None,
        check_row_count: Callable[[int], None] | None = None,
    ) -> Commit:
        """Append ``rows``, replacing the existing contents of the partitions in ``replace``.

        ``source_files``, ``batch_id`` and ``receipts`` checkpoint the input that ``job`` has processed. They and
        any ``attachments`` are committed together with the rows. ``check_row_count`` receives the number of
        staged rows and can abort the commit by raising.
        """
        staging, replace = f"{STAGING_FOLDER}/{uuid.uuid4().hex}", set(replace)
        row_count = write_partitioned(
            rows, self._folder.path(f"{staging}/rows"), self._keys, append=False
        )
        for name, df in {
            "files": source_files,
            "receipts": receipts,
            **(attachments or {}),
        }.items():
            if df is not None:
                parquet_writer(df).save(self._folder.path(f"{staging}/{name}"))
        if check_row_count is not None:
            check_row_count(row_count)

        staged = self._staged_folders(staging)
        existing = self._folder.find_partitions(self._keys, staged.keys() | replace)
        commit = Commit(
            name=f"{len(self._folder.glob(f'{COMMIT_LOG_FOLDER}/*')):010d}-{job}",
            staging=staging,
            row_count=row_count,
            new_partition_count=len(staged.keys() - existing.keys()),
            schema_json=rows.schema.jsonValue(),
            replaced_folders=[
                folder
                for partition in replace
                for folder in existing.get(partition, [])
            ],
            batch_id=batch_id,
            written_folders=[
                existing.get(partition, [name])[0] for partition, name in staged.items()
            ],
        )
        self._folder.write_text(f"{staging}/record", json.dumps(asdict(commit)))
        self._folder.move(
            f"{staging}/record", f"{COMMIT_LOG_FOLDER}/{commit.name}.staged"
        )
        self._complete(commit)
        return commit

    def latest(self, job: str) -> Commit | None:
        """Return the latest commit made by ``job``, if any."""
        log_files = self._folder.glob(f"{COMMIT_LOG_FOLDER}/{'[0-9]' * 10}-{job}.done")
        return self._read(log_files[-1]) if log_files else None

    def since(self, name: str = "", job: str = "*") -> list[Commit]:
        """Return the commits after the named one, oldest first. Defaults to all commits from all jobs."""
        log_files = self._folder.glob(f"{COMMIT_LOG_FOLDER}/{'[0-9]' * 10}-{job}.done")
        return parallel_map(
            self._read,
            [path for path in log_files if path > f"{COMMIT_LOG_FOLDER}/{name}.done"],
        )

    def last_name(self) -> str:
        """Return the name of the latest commit, or an empty string if there is none."""
        log_files = self._folder.glob(f"{COMMIT_LOG_FOLDER}/*.done")
        return (
            log_files[-1].removeprefix(f"{COMMIT_LOG_FOLDER}/").removesuffix(".done")
            if log_files
            else ""
        )

    def attachment(self, commit: Commit, name: str) -> DataFrame | None:
        """Read the named attachment stored with ``commit``, if any."""
        path = f"{commit.staging}/{name}"
        return (
            self._spark.read.parquet(self._folder.path(path))
            if self._folder.exists(path)
            else None
        )

    def receipts(self, job: str) -> DataFrame:
        """Read the receipts from all commits made by ``job``."""
        schema = StructType.fromDDL(RECEIPT_SCHEMA)
        paths = list(
            filter(
                self._folder.exists,
                (f"{commit.staging}/receipts" for commit in self.since(job=job)),
            )
        )
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*map(self._folder.path, paths))

    def has_batch(self, job: str, batch_id: int) -> bool:
        """Return whether the streaming ``job`` has already committed this micro-batch."""
        latest = self.latest(job)
        return latest is not None and latest.batch_id >= batch_id

    def source_files(self, job: str) -> DataFrame:
        """Read the source file list from the latest commit by ``job``. The result is empty if it has no commits."""
        schema = StructType.fromDDL(FILE_LIST_SCHEMA)
        latest = self.latest(job)
        if latest is None:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            self._folder.path(f"{latest.staging}/files")
        )

    def take_over(self, source_log: "CommitLog") -> None:
        """Import the file ingestion history from ``source_log`` into the log of a copied folder.

        Without it, a job pointed at the copy would reload every source file.
        """
        log_files = source_log._folder.glob(f"{COMMIT_LOG_FOLDER}/*.done")
        for job in sorted(
            {log_file.partition("-")[2].removesuffix(".done") for log_file in log_files}
        ):
            latest = source_log.latest(job)
            if source_log._folder.exists(f"{latest.staging}/files"):
                empty_df = empty_table(self._spark, latest.schema)
                self.commit(
                    job,
                    empty_df,
                    source_files=source_log.source_files(job),
                    receipts=source_log.receipts(job),
                )

    def _read(self, log_file: str) -> Commit:
        return Commit(**json.loads(self._folder.read_text(log_file)))

    def _complete(self, commit: Commit) -> None:
        """Apply a logged commit. The log file's suffix indicates which of the two phases to resume from."""
        log_stem = f"{COMMIT_LOG_FOLDER}/{commit.name}"
        if self._folder.exists(f"{log_stem}.staged"):
            self._move_all(
                {
                    name: f"{SUPERSEDED_FOLDER}/{commit.name}/{name}"
                    for name in commit.replaced_folders
                }
            )
            self._folder.move(f"{log_stem}.staged", f"{log_stem}.cleared")

        staged = self._staged_folders(commit.staging)
        targets = {parse_partition(folder): folder for folder in commit.written_folders}
        self._move_all(
            {
                f"{commit.staging}/rows/{name}": targets.get(values, name)
                for values, name in staged.items()
            }
        )
        self._folder.move(f"{log_stem}.cleared", f"{log_stem}.done")

    def _staged_folders(self, staging: str) -> dict[Partition, str]:
        folders = self._folder.partition_folders(self._keys, under=f"{staging}/rows")
        return {
            partition: folder.removeprefix(f"{staging}/rows/")
            for partition, (folder,) in folders.items()
        }

    def _move_all(self, targets: Mapping[str, str]) -> None:
        """Move each folder's remaining contents: in one rename if the target does not exist, otherwise file by file."""

        def plan_moves(source: str) -> list[tuple[str, str]]:
            if not self._folder.exists(targets[source]):
                return (
                    [(source, targets[source])] if self._folder.exists(source) else []
                )
            moves = [
                (file, targets[source] + file.removeprefix(source))
                for file in self._folder.glob(f"{source}/*")
            ]
            return [
                (file, target)
                for file, target in moves
                if not self._folder.exists(target)
            ]

        parallel_map(
            lambda move: self._folder.move(*move),
            chain.from_iterable(parallel_map(plan_moves, targets)),
        )
