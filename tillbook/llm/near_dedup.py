"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further work.
2. Nodes that share an index key are compared by signature. This finds every pair within the Hamming distance
   threshold. The connected components of these pairs are the *candidate groups*.
3. Within each candidate group, those pairs are verified by exact Jaccard similarity. The connected components of
   the verified pairs are the duplicate groups. Each text is shuffled once per tile rather than once per pair.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    is_run_start,
)
from tillbook.llm.documents import (
    Columns,
    annotate_documents,
    document_id,
    document_key,
    to_keyed_records,
    sanitized_text,
)
from tillbook.llm.linking import BLOCK_ROWS, find_group_components
from tillbook.llm.minhash import HammingIndex, compute_shingle_sets
from tillbook.operators.joins import LookupTable
from tillbook.workspace import materialize, estimate_task_count

# Sets the sampling rate for hot key detection: a key with one block of nodes is sampled about this many times.
_PROBES_PER_BLOCK = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingles have at least ``percent`` percent Jaccard similarity.

    The default ``index`` is tuned for thresholds of 80 percent or more. ``block_rows`` controls task size and does
    not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    index: HammingIndex = HammingIndex()
    block_rows: int = BLOCK_ROWS

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity lies above 0 and at most at 100 percent"
            )
        if (100 - self.percent) * self.index.symbols > 70 * self.index.max_distance:
            raise ValueError(
                "This index would miss links of that similarity; allow more errors or use shorter chunks"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    A document is kept if its id is the component id. Documents with null text or no words never match. Null ids
    sort last, so a component id is null only if every id in the group is null. Duplicate rows get identical
    results, and different texts with the same id are treated as separate documents. Other columns are dropped,
    and empty input produces empty output.
    """
    grouped = _with_canonical_id(docs, similarity)
    component_id = F.when(F.col("first_id") == F.col("id"), F.col("doc_id")).otherwise(
        F.col("first_id")
    )
    is_canonical = F.col("first_id") == F.col("id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` marks as ``kept``, unchanged."""
    duplicates = (
        _with_canonical_id(docs, similarity)
        .where(F.col("first_id") != F.col("id"))
        .select("id", "version")
    )
    return (
        LookupTable(duplicates.distinct(), ["id", "version"])
        .join(to_keyed_records(docs), "left_anti")
        .select("record.*")
    )


def find_hamming_components(
    signatures: DataFrame, index: HammingIndex, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``component`` of each ``node`` whose ``signature`` is within ``index.max_distance`` of another."""
    buckets = materialize(
        _find_candidate_buckets(signatures, index, block_rows).withColumn(
            "size", F.lit(index.symbols)
        )
    )
    return find_group_components(
        buckets,
        signatures.select("node", "signature"),
        partial(_make_hamming_matcher, index),
        block_rows,
    )


def _with_canonical_id(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``n_shingles`` and ``first_id`` (its group's smallest ``id``)."""
    texts = docs.select(document_id(), *document_key(), sanitized_text())
    annotated = annotate_documents(
        texts,
        partial(_compute_sketches, similarity),
        "n_shingles bigint, set_hash binary, signature binary",
    )
    sketches = materialize(annotated.drop("text"))
    num_partitions = estimate_task_count(docs.sparkSession, sketches.count())
    nodes = materialize(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(
            F.min(F.struct("id", "version", "signature")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
        )
        .coalesce(num_partitions)
        .select(
            F.monotonically_increasing_id().alias("node"),
            "set_hash",
            "copies",
            "first.*",
        )
    )

    candidate_nodes = find_hamming_components(
        nodes, similarity.index, similarity.block_rows
    ).join(nodes, "node")
    candidate_lookup = LookupTable(
        candidate_nodes.select(
            "id", "version", "node", "component", "signature"
        ).coalesce(num_partitions),
        ["id", "version"],
    )
    candidate_texts = (
        candidate_lookup.join(texts)
        .dropDuplicates(["node"])
        .withColumn("size", F.octet_length("text"))
    )
    candidates = materialize(
        candidate_texts.withColumnRenamed("component", "group").coalesce(num_partitions)
    )
    components = find_group_components(
        candidates.select("group", "node", "size"),
        candidates.select("node", "signature", "text"),
        partial(_make_jaccard_matcher, similarity),
        similarity.block_rows,
    )

    node_components = nodes.join(components, "node", "left").coalesce(num_partitions)
    duplicate_nodes = materialize(
        node_components.where(
            F.col("component").isNotNull() | (F.col("copies") > 1)
        ).select("set_hash", "id", F.coalesce("component", "node").alias("component"))
    )
    canonical_ids = LookupTable(
        duplicate_nodes.groupBy("component")
        .agg(F.min("id").alias("first_id"))
        .coalesce(num_partitions),
        ["component"],
    )
    labelled = LookupTable(
        canonical_ids.join(duplicate_nodes).select("set_hash", "first_id"), ["set_hash"]
    ).join(sketches, "left")
    return labelled.select(
        "doc_id",
        "id",
        "version",
        "n_shingles",
        F.coalesce("first_id", "id").alias("first_id"),
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    return {
        "n_shingles": list(map(len, shingle_sets)),
        "set_hash": list(map(xxhash.xxh3_128_digest, shingle_sets)),
        "signature": list(map(similarity.index.signature, shingle_sets)),
    }


def _find_candidate_buckets(
    signatures: DataFrame, index: HammingIndex, block_rows: int
) -> DataFrame:
    """Return ``group`` and ``node`` rows for each bucket of two or more nodes that share a key.

    Near-duplicates share most of their keys, so buckets with identical members are merged into one group. Hot keys
    are already known to be shared, so they are salted by node to avoid skew. They are detected by sampling, which
    only affects how work is distributed across tasks, not which nodes are compared.
    """
    num_partitions = estimate_task_count(
        signatures.sparkSession, signatures.count() * index.symbols
    )
    stride = max(1, block_rows // _PROBES_PER_BLOCK)
    sample_counts = (
        index.keys(signatures.where(F.pmod(F.xxhash64("node"), F.lit(stride)) == 0))
        .groupBy("key")
        .count()
    )
    hot_keys = LookupTable(
        sample_counts.where(F.col("count") * stride > block_rows).coalesce(
            num_partitions
        ),
        ["key"],
    )
    keys = hot_keys.join(index.keys(signatures), "left")
    salted = keys.select(
        "key", "node", F.when(F.col("count").isNotNull(), F.col("node")).alias("salt")
    )

    bucket_window = Window.partitionBy("key", "salt")
    is_hot_key = F.col("salt").isNotNull()
    fingerprinted = salted.withColumn(
        "members", F.bit_xor(F.xxhash64("node")).over(bucket_window)
    )
    candidates = fingerprinted.where(
        is_hot_key | (F.col("members") != F.xxhash64("node"))
    )
    group = F.when(is_hot_key, F.col("key")).otherwise(F.col("members")).alias("group")
    return candidates.select(group, "node").distinct().coalesce(num_partitions)


def _make_hamming_matcher(
    index: HammingIndex, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    signatures = to_byte_buffer(rows["signature"])[0].reshape(len(rows), index.symbols)
    return lambda left, right: index.are_close(signatures[left], signatures[right])


def _make_jaccard_matcher(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    match_hamming = _make_hamming_matcher(similarity.index, rows)
    shingle_sets = compute_shingle_sets(rows["text"], similarity.shingle_words)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    offsets, (shingle_ids, unique_shingles) = lengths_to_offsets(sizes), pd.factorize(
        np.concatenate(shingle_sets)
    )
    in_row = np.zeros(len(unique_shingles), bool)

    def match_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        is_shared = in_row[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row[row_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= similarity.percent * (
            sizes[row] + sizes[candidates] - intersection_sizes
        )

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = match_hamming(left, right)
        candidate_pairs = np.flatnonzero(is_match)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(left[candidate_pairs])), len(candidate_pairs)]
        ):
            pairs = candidate_pairs[start:end]
            is_match[pairs] = match_jaccard(left[pairs[0]], right[pairs])
        return is_match

    return match_pairs
