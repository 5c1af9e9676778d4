"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nTwo  WORDS\n",
    "İstanbul ÉTÉ été Straße 東京。大阪！ 😀 é a  b  　 c\x85 d\x1c e\x00f",
    "it's <|endoftext|> we'll  <|endoftext|><|endoftext|>\n\n <|endoftext| x  ",
]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DIGITS_TO_LETTERS = str.maketrans(string.digits, string.ascii_lowercase[:10])


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with an average sentence length of about eight words."""
    rng = random.Random(seed)
    words = (
        str(rng.randrange(vocab_size)).translate(_DIGITS_TO_LETTERS)
        for _ in range(num_words)
    )
    return " ".join(f"w{word}{'.' if rng.random() < 0.125 else ''}" for word in words)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame in shuffled row order. By default, ids are sequential from 0."""
    rows = list(zip(ids or range(len(texts)), texts))
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
