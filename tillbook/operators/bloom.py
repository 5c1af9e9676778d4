"""Bloom filter for pruning a large table before a shuffle join with a much smaller set of keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE_LIMIT_SETTING = "spark.tillbook.bloomBytes"
DEFAULT_SIZE_LIMIT = 512 * 2**20

# Setting five bits per key in one 64-bit word gives a false positive rate of about 1 in 200.
_BYTES_PER_KEY = 2
_BITS_PER_KEY = 5
_PAGE_WORDS = 64


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], key_count: int
) -> DataFrame:
    """Return rows of ``df`` whose ``join_keys`` occur in ``keys_df``, plus some false positives.

    A Bloom filter of the ``key_count`` keys is built as a table of pages and broadcast, so ``df`` is not shuffled.
    Its size is capped by ``spark.tillbook.bloomBytes``, whose default fits 250 million keys; beyond that, the false
    positive rate increases.
    """
    max_bytes = int(
        df.sparkSession.conf.get(SIZE_LIMIT_SETTING, str(DEFAULT_SIZE_LIMIT))
    )
    num_pages = max(
        1, math.floor(min(key_count * _BYTES_PER_KEY, max_bytes) / (8 * _PAGE_WORDS))
    )
    page = F.pmod(F.xxhash64(*join_keys), F.lit(num_pages))
    key_hash = F.xxhash64(F.lit(1), *join_keys)

    def get_hash_slice(index: int) -> Column:
        return F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")

    word = get_hash_slice(_BITS_PER_KEY)
    mask = F.lit(0).cast("bigint")
    for index in range(_BITS_PER_KEY):
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), get_hash_slice(index))
        )

    words_df = keys_df.groupBy(page.alias("_page"), word.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    sparse_df = words_df.groupBy("_page").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    dense_words = F.expr(
        f"transform(sequence(0, {_PAGE_WORDS - 1}), word -> coalesce(try_element_at(words, word), 0))"
    )
    bloom_df = F.broadcast(sparse_df.select("_page", dense_words.alias("_words")))
    return df.join(
        bloom_df,
        (page == F.col("_page")) & (F.get("_words", word).bitwiseAND(mask) == mask),
        "left_semi",
    )
