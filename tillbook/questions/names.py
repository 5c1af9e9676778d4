"""Match category and region names in questions. Names are kept in a DataFrame, so their cardinality is unbounded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.text import format_template
from tillbook.learning.routing import normalize_text
from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.questions import wording

# Base weight for names not listed in a vocabulary, so that spelling correction prefers any other known word.
_UNLISTED_WEIGHT = -(2**62)


def typed_words(text: Column) -> Column:
    """Normalize text for matching questions against names."""
    return normalize_text(F.replace(text, F.lit("+"), F.lit(" plus ")))


def build_name_table(values: DataFrame) -> DataFrame:
    """Return the canonical ``value``, spelling ``weight`` and any ``only_in`` table per ``column`` and ``phrase``.

    ``values`` has ``column``, ``value`` and ``table`` columns; ``table`` is null for vocabulary entries. Among variants
    differing only in case, spacing, punctuation or accent encoding, prefer the vocabulary entry, then the most frequent.
    """
    spellings = aggregate(
        values.groupBy("column", "value", "table").count(),
        ["column", "value"],
        weight=F.when(F.bool_or(F.isnull("table")), 0).otherwise(
            F.sum("count") + _UNLISTED_WEIGHT
        ),
        tables=F.collect_set("table"),
    )
    only_in = F.when(F.size("tables") == 1, F.get("tables", 0)).otherwise("")
    spellings = spellings.withColumns(
        {"phrase": typed_words(F.col("value")), "only_in": only_in}
    )
    variant_window = Window.partitionBy("column", F.collate("value", "UNICODE_CI"))
    spellings = spellings.withColumn(
        "usual", F.max(F.struct("weight", "value", "only_in")).over(variant_window)
    )
    names = aggregate(
        spellings.filter(F.col("phrase") != ""),
        ["column", "phrase"],
        usual=F.max("usual"),
    )
    return names.select("column", "phrase", "usual.*")


def name_table_from_values(
    spark: SparkSession, values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Apply :func:`build_name_table` to the given ``product_category`` and ``region`` values."""
    rows = [
        (column, value, None)
        for column in wording.NAME_NOUNS
        for value in values.get(column, ())
    ]
    return build_name_table(
        spark.createDataFrame(rows, "column string, value string, table string")
    )


def name_vocabulary(names: DataFrame) -> DataFrame:
    """Split names into ``word`` and ``weight`` rows. Drop words with digits so numbers are never spell-corrected."""
    return names.select(
        F.explode(F.split("phrase", " ")).alias("word"), "weight"
    ).filter(~F.col("word").rlike(r"\d"))


def tag_names(
    texts: DataFrame, column: str, names: DataFrame, rule_words: Column
) -> DataFrame:
    """Replace each name in ``column`` with a filter tag, using leftmost-longest matching.

    An unlisted name made only of numbers and ``rule_words``, such as "Total" or "2024", needs a context noun, as in
    "for category Total". Otherwise a single bad row would change the meaning of every question containing that word.
    """
    tokens = F.split("phrase", " ")
    is_ambiguous = F.forall(
        F.array_except(tokens, rule_words), lambda word: word.rlike(r"^(\d+|q[1-4])$")
    )
    phrases = LookupTable(
        names.withColumn("needs_noun", is_ambiguous & (F.col("weight") < 0)), ["phrase"]
    )
    first_tokens = LookupTable(
        phrases.rows.select(
            tokens[0].alias("word"), F.size(tokens).alias("length")
        ).distinct(),
        ["word"],
    )

    position, length = F.col("place"), F.col("length")
    tokenized = (
        texts.select(column).distinct().withColumn("parts", F.split(column, " "))
    )
    candidate_starts = first_tokens.join(
        tokenized.select("*", F.posexplode("parts").alias("place", "word"))
    )
    ngrams = candidate_starts.select(
        column,
        position,
        length,
        F.array_join(F.slice("parts", position + 1, length), " ").alias("phrase"),
        F.array_join(
            F.slice(
                "parts", F.greatest(position - 2, F.lit(1)), F.least(position, F.lit(3))
            ),
            " ",
        ).alias("before"),
        F.array_join(F.slice("parts", position + length + 1, F.lit(2)), " ").alias(
            "after"
        ),
    )
    matched_ngrams = (
        phrases.join(ngrams)
        .withColumn("has_noun", _has_context_noun())
        .filter(F.col("has_noun") | ~F.col("needs_noun"))
    )
    rank = F.struct(position, -length, ~F.col("has_noun"), -F.col("weight"))
    tag = format_template(
        wording.FILTER_TAG, F.col("column"), F.hex("value"), F.col("only_in")
    )
    match = F.struct(
        rank.alias("rank"), position, (position + length).alias("end"), tag.alias("tag")
    )
    matches = aggregate(
        matched_ngrams, [column], matches=F.sort_array(F.collect_list(match))
    )
    rewritten = LookupTable(
        matches.select(
            column, _replace_matches_with_tags(F.split(column, " ")).alias("_named")
        ),
        [column],
    )
    return (
        rewritten.join(texts, "left")
        .withColumn(column, F.nvl("_named", column))
        .drop("_named")
    )


def _has_context_noun() -> Column:
    """Check whether the words ``before`` and ``after`` a name identify it as a value of its ``column``."""
    context = format_template(" {} * {} ", F.col("before"), F.col("after"))
    return F.coalesce(
        *(
            F.when(
                F.col("column") == column,
                context.rlike(rf" (?:for|in|of) (?:the )?(?:{noun} \*|\* {noun}) "),
            )
            for column, noun in wording.NAME_NOUNS.items()
        )
    )


def _replace_matches_with_tags(words: Column) -> Column:
    """Join ``words`` into text, replacing ``matches`` with their tags and skipping any that overlap an earlier one."""

    def apply_match(acc: Column, match: Column) -> Column:
        text = F.concat_ws(
            " ", acc.text, F.slice(words, acc.end + 1, match.place - acc.end), match.tag
        )
        return F.when(
            match.place >= acc.end, F.struct(text.alias("text"), match.end.alias("end"))
        ).otherwise(acc)

    def append_remaining_words(acc: Column) -> Column:
        return F.trim(
            F.concat_ws(" ", acc.text, F.slice(words, acc.end + 1, F.size(words)))
        )

    return F.aggregate(
        "matches",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        apply_match,
        append_remaining_words,
    )
