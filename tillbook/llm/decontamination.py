"""Benchmark decontamination: find benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Documents and benchmark items use the same normalisation: A to Z are lower-cased, and words are runs of ASCII letters,
digits and non-ASCII characters. Patterns are word n-grams from the benchmark, padded with a space on each side so that
they only match whole words. Each text is scanned once, and matches are mapped back to offsets in the original text.
"""

import math
import re
import string
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark import SparkConf
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.text import ascii_lower
from tillbook.llm.documents import Columns, annotate_documents, sanitized_text
from tillbook.workspace import materialize

# An automaton needs about 50 bytes of memory per pattern byte.
_MEMORY_PER_PATTERN_BYTE = 50
# Minimum pattern budget per automaton, regardless of the session's memory settings.
PATTERN_BYTES = 4 * 2**20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMAL_BYTES = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPANS = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_FINDINGS = f"n_words bigint, items array<string>, spans {_SPANS}"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    pattern_bytes: int | None = None,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` items (``item_id``, ``text``).

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Adds the columns
    ``n_words``; ``n_hit``, the number of words covered by a match; ``items``, the matched item ids as sorted strings;
    and ``spans``, the runs of matched words, each with its word and code point range (end exclusive).

    Null and empty texts have no words in either input. An item with a null id still matches but is omitted from
    ``items``, and item ids are deduplicated. Rows are processed independently, and documents are never shuffled.

    The total pattern size is computed before the patterns are collected and broadcast. If it exceeds ``pattern_bytes``,
    they are split across several automata of about that size, with one pass each and the same result. Documents are
    materialized between passes. ``pattern_bytes`` defaults to :func:`get_max_pattern_bytes` for the session.
    """
    return _with_overlap(docs, benchmark, ngram_size, pattern_bytes).select(
        "annotated.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_benchmark_overlap` finds no match, unchanged."""
    overlap_df = _with_overlap(docs, benchmark, ngram_size, None)
    return overlap_df.filter(F.size("spans") == 0).select("record.*")


def get_max_pattern_bytes(conf: SparkConf, total_cores: int) -> int:
    """Return the maximum pattern bytes per automaton, given that every Python worker holds its own copy.

    An executor's workers share a budget of half of ``spark.executor.pyspark.memory``, or a quarter of the heap size if
    that is unset. Building the automaton may use up to half of ``spark.driver.memory``.
    """
    driver_memory = _memory(conf.get("spark.driver.memory", "1g"))
    is_local = re.fullmatch(r"local(\[.*])?", conf.get("spark.master", ""))
    executor_heap = (
        driver_memory if is_local else _memory(conf.get("spark.executor.memory", "1g"))
    )
    executor_budget = (
        _memory(conf.get("spark.executor.pyspark.memory", "0")) // 2
        or executor_heap // 4
    )
    cores = (
        total_cores
        if is_local
        else int(conf.get("spark.executor.cores", str(total_cores)))
    )
    num_workers = max(1, cores // int(conf.get("spark.task.cpus", "1")))
    return max(
        PATTERN_BYTES,
        min(driver_memory // 2, executor_budget // num_workers)
        // _MEMORY_PER_PATTERN_BYTE,
    )


def _memory(setting: str) -> int:
    """Parse a memory setting such as ``4g`` into bytes. The default unit is MiB."""
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "m")


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, pattern_bytes: int | None
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    pattern_bytes = pattern_bytes or get_max_pattern_bytes(
        sc.getConf(), sc.defaultParallelism
    )
    observation = Observation()
    total_bytes = F.sum(F.octet_length("pattern")).alias("size")
    patterns = materialize(
        _build_ngram_patterns(benchmark, ngram_size).observe(observation, total_bytes)
    )
    num_passes = max(1, math.ceil((observation.get["size"] or 0) / pattern_bytes))

    overlap_df = docs.select(F.struct("*").alias("record"))
    for pass_idx in range(num_passes):
        scan = _scanner(
            patterns.filter(
                F.pmod(F.xxhash64("pattern", "item"), F.lit(num_passes)) == pass_idx
            )
        )
        if pass_idx:
            overlap_df = materialize(
                overlap_df.select("record", F.struct("items", "spans").alias("earlier"))
            )
        overlap_df = annotate_documents(
            overlap_df.withColumn("text", F.col("record.text")), scan, _FINDINGS
        )
        if pass_idx:
            spans = _merge_spans(F.concat("earlier.spans", "spans"))
            overlap_df = overlap_df.withColumns(
                {"items": F.array_union("earlier.items", "items"), "spans": spans}
            )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    annotated = (
        F.col("record")
        .withField("n_words", F.col("n_words"))
        .withField("n_hit", n_hit)
        .withField("items", F.sort_array("items"))
        .withField("spans", F.col("spans"))
    )
    return overlap_df.withColumn("annotated", annotated)


def _build_ngram_patterns(benchmark: DataFrame, size: int) -> DataFrame:
    """Return the benchmark's word n-grams as distinct (``pattern``, ``item``) pairs."""
    words = F.regexp_extract_all(ascii_lower(sanitized_text()), F.lit(_WORD), 0)
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item"), words.alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, size), " ")
    )
    return (
        items_df.filter(F.size("words") > 0)
        .select(F.explode(ngrams).alias("pattern"), "item")
        .distinct()
    )


def _scanner(patterns: DataFrame) -> Callable[[pa.Array], Columns]:
    """Build and broadcast the automaton, and return a function that scans a batch of texts with it."""
    automaton = ahocorasick.Automaton()
    for pattern, item_id in zip(*patterns.toArrow().to_pydict().values()):
        key = _to_search_string([pattern.encode()])
        num_words, item_ids = automaton.get(key, (pattern.count(" ") + 1, []))
        if item_id is not None:
            item_ids.append(item_id)
        automaton.add_word(key, (num_words, item_ids))
    automaton.make_automaton()
    automaton_bc = patterns.sparkSession.sparkContext.broadcast(automaton)

    def scan_batch(texts: pa.Array) -> Columns:
        results = [
            _scan_text(text, automaton_bc.value)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return dict(zip(("n_words", "items", "spans"), zip(*results)))

    return scan_batch


def _to_search_string(words: list[bytes]) -> str:
    """Join and pad the words with single spaces, decoding each UTF-8 byte as one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list[str], list[tuple]]:
    words = text.translate(_NORMAL_BYTES).split()
    normalized = _to_search_string(words)
    item_ids = set()
    spans = []
    end_word = 0
    prev_end = 0
    # Matches are ordered by end offset. Each ends on a space, and every earlier space marks the start of a word.
    for end, (num_words, matched_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        end_word = end_word + normalized.count(" ", prev_end, end)
        prev_end = end
        first_word = end_word - num_words
        while spans and spans[-1][1] >= first_word:
            first_word = min(first_word, spans.pop()[0])
        spans.append((first_word, end_word))
        item_ids.update(matched_ids)
    offsets = (
        [word.span() for word in re.finditer(_WORD, text.decode())] if spans else []
    )
    return (
        len(words),
        list(item_ids),
        [(first, end, offsets[first][0], offsets[end - 1][1]) for first, end in spans],
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = last.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        merged_span = merged_span.withField("end", F.greatest(last.end, span.end))
        updated_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(span.first_word <= last.end_word, updated_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS), merge_span)
