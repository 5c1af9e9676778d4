"""Passage deduplication using sliding windows of sentences, based on Raffel et al., "Exploring the Limits of Transfer
Learning with a Unified Text-to-Text Transformer" (2020).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import iter_text_slices
from tillbook.llm.documents import (
    arrow_schema,
    document_key,
    prepare_workers,
    sanitized_text,
    replace_text,
)

# Matches a newline, sentence-ending punctuation followed by whitespace, or CJK sentence-ending punctuation,
# including trailing closing quotes, brackets and whitespace.
_SENTENCE_END = re.compile(
    r"""[\n.!?。！？](?:(?<=\n)|(?<=[.!?])["'”’)\]]*\s|(?<=[。！？])[」』）]*)\s*"""
)
_OCCURRENCES_SCHEMA = "span binary, id bigint, version int, start int, end int"
_REWRITTEN_SCHEMA = "text string, sentences bigint"


@dataclass(frozen=True)
class SpanConfig:
    """Defines which spans of consecutive sentences are compared.

    Every window of ``sentences`` sentences is a span regardless of length, as is a whole text with fewer sentences.
    Smaller windows count if they have at least ``min_chars`` characters, so one or two long sentences are not missed.
    """

    sentences: int = 3
    min_chars: int = 100

    def spans(self, lengths: list[int]) -> list[tuple[int, int]]:
        """Return the spans as sorted ``[start, end)`` sentence index ranges, given the sentence lengths."""
        count = len(lengths)
        offsets = [0, *accumulate(lengths)]
        width = min(count, self.sentences)
        ranges = {(start, start + width) for start in range(count - width + 1) if width}
        for n in range(1, self.sentences):
            ranges.update(
                (i, i + n)
                for i in range(count - n + 1)
                if offsets[i + n] - offsets[i] >= self.min_chars
            )
        return sorted(ranges)


def remove_repeated_sentences(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that also occurs under a smaller id or earlier in the same text.

    Returns all rows and columns, plus ``n_removed_sentences`` and ``n_removed_chars``. Spans are compared by 128-bit
    hash, ignoring whitespace between sentences. Null and empty texts are unchanged, a later duplicate of a text
    becomes empty, and null ids sort last. Rows with the same id and text are treated as one document and get the
    same result; different texts with the same id are ordered by hash.
    """
    prepare_workers(docs.sparkSession)
    schema = arrow_schema(_OCCURRENCES_SCHEMA)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_text_slices(batch["text"]):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(
                        _find_span_occurrences(batch[part], config), pa.struct(schema)
                    )
                )

    occurrences_df = docs.select(*document_key(), sanitized_text()).mapInArrow(
        find_spans, _OCCURRENCES_SCHEMA
    )
    # To limit skew, only a span's first occurrence in each input slice is partitioned by span hash.
    # Duplicates already found within a slice are partitioned by document instead.
    is_known_duplicate = F.col("span").isNull()
    span_window = Window.partitionBy(
        "span", F.when(is_known_duplicate, F.xxhash64("id", "version"))
    )
    removals_df = (
        occurrences_df.withColumn(
            "rank", F.rank().over(span_window.orderBy("id", "version", "start"))
        )
        .filter(is_known_duplicate | (F.col("rank") > 1))
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    keyed_df = docs.select(
        *document_key(), sanitized_text(), F.struct("*").alias("record")
    )
    rewritten = F.arrow_udf(_remove_spans, _REWRITTEN_SCHEMA)(
        F.when(F.col("spans").isNotNull(), F.col("text")), "spans"
    )
    joined_df = keyed_df.join(removals_df, ["id", "version"], "left").withColumn(
        "new", rewritten
    )
    record = (
        F.col("record")
        .withField("text", F.coalesce("new.text", "record.text"))
        .withField("n_removed_sentences", F.col("new.sentences"))
        .withField(
            "n_removed_chars",
            F.coalesce(F.length("text") - F.length("new.text"), F.lit(0)).cast(
                "bigint"
            ),
        )
    )
    return replace_text(
        joined_df.select(record.alias("record")).select("record.*"), F.col("text")
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences losslessly, keeping trailing whitespace. Blank text returns an empty list."""
    content_start = len(text) - len(text.lstrip())
    if content_start == len(text):
        return []
    ends = [match.end() for match in _SENTENCE_END.finditer(text, content_start)]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def _find_span_occurrences(docs: pa.RecordBatch, config: SpanConfig) -> list[tuple]:
    """Return one row per span, with a null hash if the span already occurs earlier in this batch."""
    rows, first_seen = [], {}
    for doc_id, version, text in sorted(zip(*docs.to_pydict().values())):
        sentences = [sentence.strip() for sentence in split_sentences(text)]
        for start, end in config.spans(list(map(len, sentences))):
            digest = xxhash.xxh3_128_digest(" ".join(sentences[start:end]).encode())
            location = (doc_id, version, start)
            rows.append(
                (
                    (
                        digest
                        if first_seen.setdefault(digest, location) == location
                        else None
                    ),
                    *location,
                    end,
                )
            )
    return rows


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if unchanged) and the number of sentences removed."""
    rows = []
    for text, doc_spans in zip(texts, spans):
        removed_indices = {
            index
            for span in doc_spans.as_py() or ()
            for index in range(span["start"], span["end"])
        }
        sentences = enumerate(split_sentences(text.as_py() or ""))
        deduped_text = "".join(
            sentence for index, sentence in sentences if index not in removed_indices
        )
        rows.append((deduped_text if removed_indices else None, len(removed_indices)))
    return pa.array(rows, pa.struct([("text", pa.string()), ("sentences", pa.int64())]))
