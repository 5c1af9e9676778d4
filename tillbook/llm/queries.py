"""Queries that run each corpus operator on a data directory's full ``documents`` table and summarize the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_benchmark_overlap
from tillbook.llm.documents import load_benchmark, load_documents, load_labels
from tillbook.llm.language_model import score_documents
from tillbook.llm.near_dedup import SimilarityConfig, group_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.personal_data import BASE_KINDS, find_personal_data
from tillbook.llm.quality import score_quality, train_quality_model
from tillbook.llm.sentence_dedup import remove_repeated_sentences
from tillbook.llm.sharding import write_shards
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.token_counts import count_tokens
from tillbook.workspace import new_scratch_path

SHARDS = 16
TOKEN_LIMIT = 512
FOLDS, HELD_OUT_FOLD = 7, 2


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with duplicate sentence spans removed, plus the removed sentence and character counts."""
    deduped_df = remove_repeated_sentences(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "text", "n_removed_sentences", "n_removed_chars")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards with equal row counts and return each document's shard and slot."""
    sharded_df = write_shards(
        load_documents(spark, data_dir), new_scratch_path(spark, "shards"), SHARDS
    )
    return sharded_df.select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts_df = count_tokens(load_documents(spark, data_dir))
    return counts_df.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_tokens", over_limit
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM split JOIN sizes ON size = least(len(words), 10) OR doc_id IS NOT NULL
), hits AS (
    SELECT found.doc_id, asked.item, unnest(range(found.start, found.start + found.size)) AS word
    FROM windows found JOIN windows asked USING (content) WHERE found.doc_id IS NOT NULL AND asked.doc_id IS NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT hits.item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    return find_benchmark_overlap(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 1024-token sequences that match the corpus's source mix."""
    return pack_documents(load_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80 percent of their word bigrams, directly or transitively."""
    return group_near_duplicates(
        load_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the rules and a model trained on the labels."""
    docs = load_documents(spark, data_dir)
    scored_df = score_quality(
        docs, train_quality_model(docs, load_labels(spark, data_dir))
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_probability"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 100-byte substrings and hash the remaining bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_bytes(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document: counts and a hash for the base kinds, and spans for all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(load_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six sevenths of the corpus."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return score_documents(
        load_documents(spark, data_dir), held_out=fold == HELD_OUT_FOLD
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")
