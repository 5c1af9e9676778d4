"""Fuzzy matching and spelling correction against a vocabulary, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import ascii_lower
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable

_SEGMENT_KEYS = ["entry_length", "segment", "segment_text"]
_MAX_WORD_PAIR_LENGTH = 64


def find_nearest_entries(
    df: DataFrame, vocabulary_df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Find the nearest vocabulary entry within ``max_distance`` for each distinct value of ``column``.

    Returns ``column``, ``suggestion`` and ``distance``, the Levenshtein distance after ASCII lowercasing.
    Ties resolve to the lexicographically smallest entry. Unmatched values are omitted.

    Each entry is split into ``max_distance + 1`` segments. Up to ``max_distance`` edits leave at least one
    segment intact and shift it by at most ``max_distance``, so a join on segments finds every match
    (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    segments = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))

    entries_df = (
        vocabulary_df.select(
            F.col(column).alias("suggestion"), ascii_lower(F.col(column)).alias("entry")
        )
        .withColumns({"entry_length": F.length("entry"), "segment": segments})
        .withColumn(
            "segment_text", _extract_segment(F.col("entry"), max_distance + 1, F.lit(0))
        )
    )
    probes_df = (
        df.select(
            column,
            ascii_lower(F.col(column)).alias("folded"),
            offsets.alias("length_change"),
        )
        .withColumns(
            {
                "entry_length": F.length("folded") + F.col("length_change"),
                "segment": segments,
            }
        )
        .withColumn("shift", offsets)
        .withColumn(
            "segment_text",
            _extract_segment(F.col("folded"), max_distance + 1, F.col("shift")),
        )
        .select(column, "folded", *_SEGMENT_KEYS)
    )
    matches_df = (
        probes_df.join(entries_df, _SEGMENT_KEYS)
        .withColumn("distance", F.levenshtein("folded", "entry"))
        .filter(F.col("distance") <= max_distance)
    )
    nearest_df = aggregate(
        matches_df, [column], best=F.min(F.struct("distance", "suggestion"))
    )
    return nearest_df.select(column, "best.suggestion", "best.distance")


def correct_spelling(
    df: DataFrame, column: str, vocabulary_df: DataFrame, output_column: str
) -> DataFrame:
    """Tokenize ``column`` on single spaces and add ``output_column``, an array of (``word``, ``weight``) structs.

    A token not in ``vocabulary_df`` (``word``, ``weight``) is replaced by the highest-weight entry that yields it through
    one deletion or adjacent transposition, or else split into two entries. Unmatched tokens are kept with a null
    weight. Corrections never substitute or remove characters, since that would miscorrect too many valid words.
    """
    vocab_lookup = LookupTable(
        aggregate(vocabulary_df, ["word"], weight=F.max("weight")), ["word"]
    )
    typo_variants = F.expr(
        "flatten(transform(sequence(1, length(word)), i -> array("
        " left(word, i - 1) || substr(word, i + 1),"
        " left(word, i - 1) || reverse(substr(word, i, 2)) || substr(word, i + 2))))"
    )
    entry = F.array(F.struct("word", "weight"))
    variants_df = vocab_lookup.rows.select(
        F.explode(typo_variants).alias("spelling"), entry.alias("meant")
    )

    tokens = F.posexplode(F.split(column, " ")).alias("place", "spelling")
    tokens_df = df.select(column).distinct().select(column, tokens)
    splits_df = (
        tokens_df.select("spelling")
        .distinct()
        .filter(F.length("spelling").between(4, _MAX_WORD_PAIR_LENGTH))
    )
    splits_df = splits_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length("spelling") - 2))
    )
    prefixes_df = vocab_lookup.join(
        splits_df.withColumn("word", F.left("spelling", "cut"))
    )
    word_pairs_df = vocab_lookup.join(
        prefixes_df.select(
            "spelling", entry.alias("head"), F.expr("substr(spelling, cut + 1) AS word")
        )
    )
    candidates_df = variants_df.unionByName(
        word_pairs_df.select("spelling", F.concat("head", entry).alias("meant"))
    )

    first_entry = F.col("meant")[0]
    best_candidate = F.min(
        F.struct(
            first_entry.word != F.col("spelling"),
            F.size("meant"),
            -first_entry.weight,
            "meant",
        )
    )["meant"]
    corrected_df = LookupTable(
        aggregate(candidates_df, ["spelling"], meant=best_candidate), ["spelling"]
    ).join(tokens_df, "left")
    original_token = F.array(
        F.struct(
            F.col("spelling").alias("word"), F.lit(None).cast("bigint").alias("weight")
        )
    )
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("place", F.nvl("meant", original_token).alias("meant")))
    )["meant"]
    return LookupTable(
        aggregate(corrected_df, [column], **{output_column: F.flatten(ordered_tokens)}),
        [column],
    ).join(df)


def _extract_segment(text: Column, segment_count: int, shift: Column) -> Column:
    """Extract ``segment`` from ``text``, using the boundaries for an entry of ``entry_length`` offset by ``shift``."""
    start = F.floor(F.col("entry_length") * F.col("segment") / segment_count).cast(
        "int"
    )
    end = F.floor(F.col("entry_length") * (F.col("segment") + 1) / segment_count).cast(
        "int"
    )
    return text.substr(start + shift + 1, end - start)
