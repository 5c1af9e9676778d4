"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns. Every stage handles nulls, duplicate rows
and empty input; see the operators in :mod:`tillbook.llm` for the behavior in each case.

When run as a script, it checkpoints each stage to an output folder and resumes from there after an interruption.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.documents import load_benchmark, load_documents, load_labels
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.personal_data import redact_personal_data
from tillbook.llm.quality import drop_low_quality, train_quality_model
from tillbook.session import build_session
from tillbook.sources.filesystem import Folder, escape_glob
from tillbook.workspace import parquet_writer, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty documents and those rejected by the base rules or a model trained on the labelled data."""
    model = train_quality_model(
        load_documents(spark, sf_dir), load_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, load_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and update ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences. Return one row per document piece, with its token ids and checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result under ``spark.checkpoint.dir``."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, output_folder: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but save and return the output of every stage, skipping stages completed by an earlier run.

    Each stage attempt writes to its own folder, ``output_folder/<stage>/<attempt>``, and is complete once Spark has
    written the ``_SUCCESS`` marker. An output folder is tied to one corpus; use a new one for different input.
    """
    output = Folder(spark, output_folder)
    docs = load_documents(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        if success_markers := output.glob(f"{name}/*/_SUCCESS"):
            attempt_dir = success_markers[0].removesuffix("/_SUCCESS")
        else:
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            parquet_writer(stage(spark, docs, sf_dir)).save(output.path(attempt_dir))
        docs = results[name] = spark.read.parquet(escape_glob(output.path(attempt_dir)))
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="holds the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output-folder",
        required=True,
        help="takes each stage's result; name it again to resume",
    )
    args = parser.parse_args()
    results = run_resumable(
        build_session("corpus pipeline"), args.data_dir, args.output_folder
    )
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
