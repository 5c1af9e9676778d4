"""Read raw CSV files whose headers differ from file to file.

Spark's CSV reader maps fields by position, which silently misaligns values when a file's columns are reordered.
This module reads each header separately and joins it to the file's lines, so that fields are mapped by name. Large
files are still split across tasks.
"""

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.csv_syntax import parse_header, split_record, unquote
from tillbook.functions.measures import row_count
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.schema import TRANSACTION_COLUMNS
from tillbook.sources.filesystem import Folder, escape_glob
from tillbook.sources.listing import (
    has_suffix,
    is_hidden,
    build_suffix_exclusion_glob,
    parent_folder,
    scanned_file_path,
)
from tillbook.sources.probes import first_line, probe_files, read_file_lines, walk_files
from tillbook.workspace import collect_bounded, materialize

# Incomplete uploads, logs and directory markers are excluded regardless of their contents.
EXCLUDED_SUFFIXES = (".tmp", ".log", "_$folder$")
RAW_PARTITION_KEYS = ("raw_year", "raw_month")
FILE_COLUMNS = ("file_path", *RAW_PARTITION_KEYS)
MAX_COLUMNS = 10_000

# Scans only open files whose path is in the same hash bucket as a requested file. The bucket count caps the IN list.
_PATH_SLOTS = 2**16


def is_data_file() -> Column:
    """Return true if ``file_path`` does not end with an excluded suffix."""
    return ~has_suffix(EXCLUDED_SUFFIXES)


def list_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-empty data files in a raw folder, including hidden files and directories."""
    return walk_files(spark, folder, hidden_folders=True).filter(
        is_data_file() & (F.col("bytes") > 0)
    )


def read_headers(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``names`` column with each file's normalised column names, or null if the header has malformed quoting."""
    headers_df = probe_files(files_df, folder, first_line, "header")
    return headers_df.withColumn("names", parse_header(F.col("header"))).drop("header")


def read_raw_csv(
    spark: SparkSession, folder: str, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Read all well-formed records in a raw folder, returning ``file_path`` and ``columns`` as strings."""
    return read_records(list_raw_files(spark, folder), folder, columns)


def combine_csv_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Read a raw folder like :func:`read_raw_csv`, using the union of all files' columns."""
    return read_records(list_raw_files(spark, folder), folder)


def read_records(
    files_df: DataFrame,
    folder: str,
    columns: Sequence[str] | None = None,
    file_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the records of the listed files, selecting ``columns`` (by default, all columns in their headers).

    Each record also includes ``file_path`` and the ``file_columns`` from its file's row in ``files_df``.
    Values are untrimmed strings, and empty fields and missing columns are null. For duplicate column names, the
    first occurrence is used. Blank lines, lines with malformed quoting and lines whose field count differs from
    the header's are dropped. :func:`tillbook.quality.raw_files.bad_lines` reports the last two cases.
    """
    headers_df = materialize(read_headers(files_df, folder))
    if columns is None:
        columns = _merge_header_names(headers_df)
    positions = [
        F.nullif(F.array_position("names", name), F.lit(0)).cast("int")
        for name in columns
    ]
    layout_lookup = LookupTable(
        headers_df.filter(F.col("names").isNotNull()).select(
            "file_path",
            *file_columns,
            F.array_size("names").alias("field_count"),
            F.array(*positions).alias("positions"),
        ),
        ["file_path", "field_count"],
    )

    # Only the CSV reader can skip each file's header; a newline delimiter keeps each line in one field. It also
    # drops whitespace-only lines, which are valid records in single-column files, so those are read with Arrow.
    reader = files_df.sparkSession.read.format("csv").options(
        header=True, sep="\n", quote=""
    )
    lines_df = _read_split_lines(
        headers_df, folder, reader, 1, F.array_size("names").eqNullSafe(1)
    ).filter(F.col("line_text") != "")
    records_df = lines_df.select(
        "file_path", split_record(F.col("line_text")).alias("fields")
    )
    records_df = records_df.withColumn("field_count", F.array_size("fields"))

    projected_df = layout_lookup.join(records_df).select(
        "file_path",
        *file_columns,
        *[
            F.try_element_at("fields", F.col("positions")[index]).alias(f"_{index}")
            for index in range(len(columns))
        ],
    )
    # Prefix source column names that are empty or collide with a file metadata column.
    output_names = [
        f"_delivered_{name}" if name in ("", *FILE_COLUMNS, *file_columns) else name
        for name in columns
    ]
    parsed_columns = [
        _parse_field(F.col(f"_{index}")).alias(name)
        for index, name in enumerate(output_names)
    ]
    return projected_df.select("file_path", *file_columns, *parsed_columns)


def add_raw_partition_columns(
    df: DataFrame, path_column: str = "file_path"
) -> DataFrame:
    """Add ``raw_year`` and ``raw_month`` from a ``YYYY/MM/`` path prefix. Both are null for other paths."""
    return df.withColumns(
        {
            key: F.regexp_extract(
                path_column, r"^([0-9]{4})/([0-9]{2})/", group
            ).try_cast("int")
            for group, key in enumerate(RAW_PARTITION_KEYS, start=1)
        }
    )


def extract_file_date_stamp(path: Column) -> Column:
    """Extract the first eight consecutive digits of a file name (normally ``yyyyMMdd``), or an empty string."""
    return F.regexp_extract(F.substring_index(path, "/", -1), "[0-9]{8}", 0)


def delivery_date(path: Column) -> Column:
    """Extract the date from a ``delivery_date=`` partition, falling back to the file name's date plus one day.

    Returns null if the path has neither. Modification time is ignored, so re-uploading a file keeps its date.
    """
    partition_date = F.try_to_date(
        F.regexp_extract(path, r"(?:^|/)delivery_date=(\d{4}-\d\d-\d\d)/", 1)
    )
    return F.coalesce(
        partition_date,
        F.try_to_date(
            F.regexp_replace(
                extract_file_date_stamp(path), "(....)(..)(..)", "$1-$2-$3"
            )
        )
        + 1,
    )


def read_lines(
    spark: SparkSession, folder: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Read a raw folder, or only the files in ``files_df``, as ``file_path``, ``line_no`` and ``line_text``.

    Line numbers start at 1. They are assigned per split and offset by the line counts of the preceding splits,
    so large files can be processed in parallel.
    """
    files_df = (
        materialize(list_raw_files(spark, folder)) if files_df is None else files_df
    )
    lines_df = materialize(
        _read_split_lines(files_df, folder, spark.read.format("text"), 0, F.lit(False))
    )
    splits_df = aggregate(
        lines_df,
        ["file_path", "split"],
        line_count=row_count(),
        last_serial=F.max("serial"),
    )
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offset_lookup = LookupTable(
        splits_df.select(
            "file_path", "split", (last_line_no - F.col("last_serial")).alias("offset")
        ),
        ["file_path", "split"],
    )
    line_no = F.col("serial") + F.col("offset")
    return offset_lookup.join(lines_df).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )


def _read_split_lines(
    files_df: DataFrame,
    folder: str,
    reader: DataFrameReader,
    skip_lines: int,
    force_arrow: Column,
) -> DataFrame:
    """Read each file's lines after the first ``skip_lines`` as ``file_path``, ``split``, ``serial`` and ``line_text``.

    Hidden files and files matching ``force_arrow`` are read with Arrow. All others use Spark's ``reader``.
    """
    spark = files_df.sparkSession
    use_arrow = is_hidden(F.col("file_path")) | force_arrow

    def hash_to_bucket(path: Column) -> Column:
        return F.pmod(F.hash(path), F.lit(_PATH_SLOTS))

    has_arrow_files, parent_paths, min_modified_micros, bucket_ids = files_df.agg(
        F.bool_or(use_arrow),
        F.collect_set(F.when(~use_arrow, parent_folder())),
        F.min("modified_micros"),
        F.array_join(F.collect_set(hash_to_bucket(F.col("file_path"))), ","),
    ).first()
    line_dfs = []
    if has_arrow_files or not parent_paths:
        arrow_lines_df = read_file_lines(files_df.filter(use_arrow), folder)
        line_dfs.append(
            arrow_lines_df.filter(
                (F.col("split") > 0) | (F.col("serial") >= skip_lines)
            )
        )
    if parent_paths:
        # List only these files' directories. The metadata filters prune files before any are opened.
        root = Folder(spark, folder).root
        folders = set(map(PurePosixPath, parent_paths))
        scan_roots = [
            "/".join((root, *path.parts))
            for path in folders
            if folders.isdisjoint(path.parents)
        ]
        reader.options(
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=build_suffix_exclusion_glob(EXCLUDED_SUFFIXES),
        )
        spark_lines_df = (
            reader.load(list(map(escape_glob, scan_roots)), schema="value string")
            .filter(
                F.col("_metadata.file_modification_time")
                >= F.timestamp_seconds(F.lit(min_modified_micros // 10**6))
            )
            .withColumns(
                {
                    "file_path": scanned_file_path(spark, folder),
                    "split": F.col("_metadata.file_block_start"),
                }
            )
            .withColumn("slot", hash_to_bucket(F.col("file_path")))
            .filter(F.expr(f"slot IN ({bucket_ids})") & ~is_hidden(F.col("file_path")))
            .select(
                "file_path",
                "split",
                F.monotonically_increasing_id().alias("serial"),
                "value",
            )
        )
        requested_paths_df = files_df.filter(~use_arrow).select("file_path")
        line_dfs.append(
            LookupTable(requested_paths_df, ["file_path"]).join(
                spark_lines_df, "left_semi"
            )
        )
    lines_df = reduce(DataFrame.unionByName, line_dfs)
    return lines_df.withColumn(
        "line_text", _strip_carriage_return(F.col("value"))
    ).drop("value")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_field(field: Column) -> Column:
    return F.when(~field.isin("", '""'), unquote(field))


def _merge_header_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names of all headers: transaction columns in schema order, then the rest sorted."""
    names_df = headers_df.select(F.explode("names").alias("name")).distinct()
    header_names = {
        row["name"]
        for row in collect_bounded(names_df, MAX_COLUMNS, "different column names")
    }
    return [name for name in TRANSACTION_COLUMNS if name in header_names] + sorted(
        header_names - set(TRANSACTION_COLUMNS)
    )
