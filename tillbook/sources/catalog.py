"""Manage external tables in the session catalog. These operations never modify data files."""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.text import quote_name, to_sql_literal
from tillbook.schema import SchemaError
from tillbook.sources.filesystem import (
    NULL_PARTITION_VALUE,
    Folder,
    Partition,
    parse_partition,
)
from tillbook.sources.listing import extract_partition_values
from tillbook.sources.parquet import MAX_PARTITIONS, list_data_files
from tillbook.workspace import collect_bounded, new_scratch_path, get_shared_folder

log = logging.getLogger(__name__)

_PARTITIONS_PER_STATEMENT = 500


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The location defaults to the session's warehouse directory."""
    location_clause = (
        "" if location is None else f" LOCATION {to_sql_literal(location)}"
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}{location_clause}")


def create_scratch_database(spark: SparkSession, name: str | None = None) -> str:
    """Create a database in the shared work folder, generating a unique name if none is given."""
    name = name or f"tillbook_{uuid.uuid4().hex}"
    create_database(spark, name, new_scratch_path(spark, "database"))
    return name


def is_scratch_database(spark: SparkSession, name: str) -> bool:
    """Return whether the database is in this application's work folder, and therefore has no external consumers."""
    if not spark.catalog.databaseExists(quote_name(name)):
        return False
    location = Folder(
        spark, unquote(spark.catalog.getDatabase(quote_name(name)).locationUri)
    )
    return location.root.startswith(Folder(spark, get_shared_folder(spark)).root)


@dataclass(frozen=True)
class PartitionChanges:
    """The catalog partitions added and dropped by a sync."""

    added: frozenset[Partition]
    dropped: frozenset[Partition]


class CatalogTable:
    """An external table with integer partition keys. The table does not have to exist yet.

    If an external table with the same name points to another location, registration fails unless ``repoint`` is set.
    """

    def __init__(
        self, spark: SparkSession, database: str, table: str, repoint: bool = False
    ):
        self._spark = spark
        self._repoint = repoint
        self._database = database
        self.name = f"{quote_name(database)}.{quote_name(table)}"

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def location(self) -> str:
        return self._describe()["location"]

    def partition_keys(self) -> list[str]:
        return self._describe().get("partition_columns", [])

    def is_stored_in(self, folder: str) -> bool:
        """Return whether the table exists and its location is ``folder``."""
        return (
            self.exists()
            and Folder(self._spark, self.location()).root
            == Folder(self._spark, folder).root
        )

    def register(
        self,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> list[str]:
        """Register ``folder`` as a table, creating the database if needed, and return the added column names.

        If the table already points to this folder, its partitions are preserved and any new columns are added.
        Partitions are registered by :meth:`sync_partitions`.
        """
        if self.is_stored_in(folder):
            return self.merge_new_columns(schema)
        table_ddl = f"({_format_columns_ddl(schema)}) USING {quote_name(file_format)}"
        if options:
            table_ddl += f" OPTIONS ({_format_properties(options)})"
        if partition_by:
            table_ddl += f" PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        self._create(table_ddl, folder)
        return schema.names

    def register_as_found(self, folder: str, merge_schemas: bool = False) -> None:
        """Register a Parquet folder, discovering partitions and inferring the schema from one file or all of them."""
        self._create(f"USING parquet OPTIONS (mergeSchema = {merge_schemas})", folder)
        if self.partition_keys():
            self._spark.catalog.recoverPartitions(self.name)

    def merge_new_columns(self, schema: StructType) -> list[str]:
        """Add any missing columns from ``schema`` to the table, across all partitions, and return their names.

        A type mismatch raises :class:`SchemaError`, because the files would be unreadable.
        """
        current_schema = self.read().schema
        check_types(schema, current_schema)
        new_fields = StructType(
            [field for field in schema if field.name not in current_schema.names]
        )
        if new_fields.names:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_format_columns_ddl(new_fields)})"
            )
        return new_fields.names

    def properties(self) -> dict[str, str]:
        return self._describe().get("table_properties", {})

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self._spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_format_properties(properties)})"
        )

    def list_partitions(self) -> DataFrame:
        """Return the registered partitions with an unpadded ``partition_name`` and one integer column per key."""
        keys = self.partition_keys()
        values = self._spark.sql(f"SHOW PARTITIONS {self.name}").select(
            *extract_partition_values(keys, "partition")
        )
        parts = [
            F.concat(
                F.lit(f"{key}="),
                F.coalesce(F.col(key).cast("string"), F.lit(NULL_PARTITION_VALUE)),
            )
            for key in keys
        ]
        return values.select(F.concat_ws("/", *parts).alias("partition_name"), *keys)

    def sync_partitions(self, data_files: DataFrame | None = None) -> PartitionChanges:
        """Add partitions for folders that contain data and drop partitions that no longer have any.

        If ``data_files`` is omitted, files are listed on the executors. Only one name per partition is collected.
        A partition with a custom location is retained as long as that location contains data.
        """
        self._require_external()
        keys = self.partition_keys()
        before = self._partition_names()
        discovered, registered = self._folders_with_data(keys, data_files), dict(before)
        if before.keys() - discovered.keys() or any(
            not discovered[values].endswith(name) for values, name in before.items()
        ):
            self._spark.sql(f"MSCK REPAIR TABLE {self.name} DROP PARTITIONS")
            registered = self._partition_names()

        for partition in registered.keys() - discovered.keys():
            clause = _format_partition_clause(registered[partition])
            if list_data_files(self._spark, self._partition_location(clause)).isEmpty():
                self._spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clause}")
                del registered[partition]
        self._add_partitions(
            keys,
            {
                partition: discovered[partition]
                for partition in discovered.keys() - registered.keys()
            },
        )

        self._spark.catalog.refreshTable(self.name)
        after = registered.keys() | discovered.keys()
        changes = PartitionChanges(
            frozenset(after - before.keys()), frozenset(before.keys() - after)
        )
        log.info(
            "%s gained %d partitions and lost %d",
            self.name,
            len(changes.added),
            len(changes.dropped),
        )
        return changes

    def update_partitions(
        self, written_folders: Iterable[str], emptied_folders: Iterable[str]
    ) -> None:
        """Drop partitions for ``emptied_folders`` and add them for ``written_folders``, without listing any others."""
        self._require_external()
        keys = self.partition_keys()
        root = Folder(self._spark, self.location())
        names_to_drop = {
            name
            for folder in emptied_folders
            for name in (folder, _format_partition_name(keys, parse_partition(folder)))
        }
        for names in batched(names_to_drop, _PARTITIONS_PER_STATEMENT):
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_format_partition_clause, names))}"
            )
        folders_to_add = [
            folder for folder in written_folders if not self._lists_padded(keys, folder)
        ]
        self._add_partitions(
            keys,
            {parse_partition(folder): root.path(folder) for folder in folders_to_add},
        )
        self._spark.catalog.refreshTable(self.name)

    def set_partition(self, partition_spec: Mapping[str, int], folder: str) -> None:
        """Set a partition's location to ``folder``, adding the partition if needed. Its old files stay in place."""
        keys = self.partition_keys()
        if set(partition_spec) != set(keys):
            raise SchemaError(
                f"{self.name} is partitioned by {keys}, not by {list(partition_spec)}"
            )
        target = Folder(self._spark, folder)
        if not target.exists():
            raise FileNotFoundError(folder)
        partition = tuple(int(partition_spec[key]) for key in keys)
        registered_name = self._partition_names().get(partition)
        if registered_name is None:
            self._add_partitions(keys, {partition: target.root})
        else:
            clause = _format_partition_clause(registered_name)
            self._spark.sql(
                f"ALTER TABLE {self.name} {clause} SET LOCATION {to_sql_literal(target.root)}"
            )
        self._spark.catalog.refreshTable(self.name)

    def _create(self, table_ddl: str, folder: str) -> None:
        create_database(self._spark, self._database)
        if self.exists():
            self._require_external()
            if not self._repoint and not self.is_stored_in(folder):
                raise SchemaError(
                    f"{self.name} already stands for {self.location()}; it is not pointed elsewhere"
                )
            self._spark.sql(f"DROP TABLE {self.name}")
        location = to_sql_literal(Folder(self._spark, folder).root)
        self._spark.sql(f"CREATE TABLE {self.name} {table_ddl} LOCATION {location}")

    def _require_external(self) -> None:
        """Raise unless the table is external. Dropping a managed table or partition would delete its files."""
        if self._describe()["type"] != "EXTERNAL":
            raise SchemaError(f"{self.name} exists and is not an external table")

    def _describe(self) -> dict:
        return json.loads(
            self._spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").collect()[
                0
            ][0]
        )

    def _partition_location(self, clause: str) -> str:
        rows = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {clause}"
        ).collect()
        details = rows[
            [row[0] for row in rows].index("# Detailed Partition Information") :
        ]
        return next(value for label, value, _ in details if label == "Location")

    def _partition_names(self) -> dict[Partition, str]:
        """Map each registered partition to its exact name in the catalog."""
        listing = self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {parse_partition(name): name for (name,) in listing}

    def _lists_padded(self, keys: Sequence[str], folder: str) -> bool:
        """Return whether a folder like ``month=01`` is registered zero-padded, as Spark's partition discovery does."""
        if folder == _format_partition_name(keys, parse_partition(folder)):
            return False
        return not self._spark.sql(
            f"SHOW PARTITIONS {self.name} {_format_partition_clause(folder)}"
        ).isEmpty()

    def _folders_with_data(
        self, keys: Sequence[str], files: DataFrame | None
    ) -> dict[Partition, str]:
        root = Folder(self._spark, self.location())
        if not root.exists():
            return {}
        path_pattern = "^(" + "/".join(f"{key}=[^/]+" for key in keys) + ")/[^/]+$"
        files = list_data_files(self._spark, root.root) if files is None else files
        names = files.select(
            F.regexp_extract("file_path", path_pattern, 1).alias("name")
        )
        partition_paths = {}
        for (name,) in collect_bounded(
            names.filter("name != ''").distinct(), MAX_PARTITIONS, "partitions"
        ):
            existing_path = partition_paths.setdefault(
                parse_partition(name), root.path(name)
            )
            if existing_path != root.path(name):
                raise SchemaError(
                    f"{existing_path} and {root.path(name)} are one partition; compact the folder first"
                )
        return partition_paths

    def _add_partitions(
        self, keys: Sequence[str], folders: Mapping[Partition, str]
    ) -> None:
        for batch in batched(folders.items(), _PARTITIONS_PER_STATEMENT):
            clauses = [
                f"{_format_partition_clause(_format_partition_name(keys, partition))} LOCATION {to_sql_literal(folder)}"
                for partition, folder in batch
            ]
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table."""
    return CatalogTable(spark, database, table).read()


def check_types(actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaError` listing any shared columns whose types differ between the two schemas."""
    mismatches = [
        f"{field.name} is {field.dataType.simpleString()}, not {expected[field.name].dataType.simpleString()}"
        for field in actual
        if field.name in expected.names
        and field.dataType != expected[field.name].dataType
    ]
    if mismatches:
        raise SchemaError(f"Wrong column types: {'; '.join(mismatches)}")


def _format_columns_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in properties.items()
    )


def _format_partition_name(keys: Sequence[str], partition: Partition) -> str:
    return "/".join(
        f"{key}={NULL_PARTITION_VALUE if value is None else value}"
        for key, value in zip(keys, partition)
    )


def _format_partition_clause(name: str) -> str:
    """``PARTITION (year = '2024', month = '1')`` for ``year=2024/month=1``."""
    assignments = []
    for key, _, value in (part.partition("=") for part in name.split("/")):
        assignments.append(
            f"{quote_name(key)} = {'NULL' if value == NULL_PARTITION_VALUE else to_sql_literal(value)}"
        )
    return f"PARTITION ({', '.join(assignments)})"
