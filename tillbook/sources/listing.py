"""Utilities for listing files as a DataFrame and filtering them by path."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.filesystem import Folder
from tillbook.sources.probes import walk_files

# A file is considered unchanged if its path, size and modification time all match.
FILE_LIST_SCHEMA = "file_path string, bytes bigint, modified_micros bigint"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files visible to Spark's readers. Runs on the executors and reads no file contents."""
    return walk_files(spark, folder).filter(
        (F.col("bytes") > 0) & ~is_hidden(F.col("file_path"))
    )


def is_hidden(path: Column) -> Column:
    """Return true for relative paths that Spark's readers skip as hidden."""
    padded_path = F.concat(F.lit("/"), path, F.lit("/"))
    return (
        padded_path.contains("/.")
        | padded_path.contains("/_")
        | padded_path.contains("._COPYING_/")
    )


def parent_folder(path_column: str = "file_path") -> Column:
    """Return the parent directory of a relative path, or an empty string for a top-level file."""
    return F.regexp_replace(path_column, r"(^|/)[^/]*\z", "")


def scanned_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the URL-decoded path of each row's source file, relative to the scanned ``folder``."""
    uri = F.col("_metadata.file_path")
    decoded_uri = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    return F.substr(decoded_uri, F.lit(len(Folder(spark, folder).root) + 2))


def has_suffix(suffixes: Sequence[str]) -> Column:
    """Return true if ``file_path`` ends with any of ``suffixes`` (case-sensitive)."""
    return reduce(
        or_, (F.col("file_path").endswith(suffix) for suffix in suffixes), F.lit(False)
    )


def build_suffix_exclusion_glob(suffixes: Sequence[str]) -> str:
    """Build a glob matching file names that end with none of ``suffixes``.

    Spark's readers only accept inclusion patterns. Read from right to left, an included name matches part of a
    suffix, then either runs out of characters or diverges from every suffix.
    """
    preceding_chars: dict[str, set[str]] = {}
    for suffix in suffixes:
        for start in range(1, len(suffix) + 1):
            preceding_chars.setdefault(suffix[start:], set()).add(suffix[start - 1])
    patterns = [
        f"*[!{''.join(sorted(chars))}]{tail}" for tail, chars in preceding_chars.items()
    ]
    return "{" + ",".join([*patterns, *filter(None, preceding_chars)]) + "}"


def extract_partition_values(
    partition_keys: Sequence[str], path_column: str = "file_path"
) -> list[Column]:
    """The integer partition keys named in a path like ``year=2024/month=01/part-0.parquet``."""
    return [
        F.regexp_extract(path_column, rf"(?:^|/){key}=([^/]*)", 1)
        .try_cast("int")
        .alias(key)
        for key in partition_keys
    ]


def find_new_or_changed_files(
    files_df: DataFrame, known_files_df: DataFrame
) -> DataFrame:
    """Return the files that are missing from ``known_files_df`` or differ in size or modification time."""
    return files_df.join(
        known_files_df, ["file_path", "bytes", "modified_micros"], "left_anti"
    )
