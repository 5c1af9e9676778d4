"""Corpus table loaders and the row conventions shared by all operators.

A document has an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate rows are allowed. Null text is
treated as empty, and invalid UTF-8 bytes as U+FFFD. A column added by an operator replaces any input column with the
same name.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillbook
from tillbook.llm.arrays import SLICE_BYTES, iter_text_slices
from tillbook.sources.filesystem import Folder
from tillbook.sources.tables import table_path
from tillbook.workspace import get_shared_folder

# Sentinel that replaces a null id when ordering documents, so that nulls sort last.
MAX_ID = 2**63 - 1
_ARCHIVE_NAME = "tillbook-library.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

type Columns = Mapping[str, Sequence]


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels for a subset of documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark questions and answers to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` as non-null, valid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> list[Column]:
    """Return a non-null join and sort key: ``id``, plus ``version`` to distinguish texts that share an id."""
    return [
        F.coalesce(document_id(), F.lit(MAX_ID)).alias("id"),
        F.hash(sanitized_text()).alias("version"),
    ]


def to_keyed_records(docs: DataFrame) -> DataFrame:
    """Return each row's :func:`document_key`, with the row nested in a ``record`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("record"))


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and update ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.col("n_chars").try_cast("bigint"))
    )


def annotate_documents(
    docs: DataFrame, annotate_fn: Callable[[pa.Array], Columns], schema_ddl: str
) -> DataFrame:
    """Add the ``schema_ddl`` columns, computed by ``annotate_fn`` per slice of texts. Only the text leaves the JVM."""
    prepare_workers(docs.sparkSession)
    return_type = StructType.fromDDL(schema_ddl)
    batch_schema = arrow_schema(schema_ddl)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield pa.record_batch(
                    annotate_fn(texts[text_slice]), schema=batch_schema
                ).to_struct_array()
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Passing the UDF to a generator evaluates it once, however many of its fields are selected or filtered on.
    annotations = F.arrow_udf(annotate_batches, return_type)(sanitized_text())
    return docs.drop(*return_type.names).select("*", F.inline(F.array(annotations)))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string such as ``"a int, b string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session to run this library in the executors' Python workers.

    Caps Arrow batches at a few megabytes for the rest of the session, unless a limit is already set. Spark's default
    suits short rows; with full documents, every worker and its JVM thread would hold buffers of about 100 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable in the workers, once per application."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
        return
    package_dir = Path(tillbook.__file__).parent
    if not package_dir.is_dir():
        return  # The package was imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, get_shared_folder(spark))
    folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(folder.path(_ARCHIVE_NAME))
