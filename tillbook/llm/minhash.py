"""Word shingling, b-bit MinHash signatures (Li and König, 2010), and bucket keys for multi-index Hamming search
(Norouzi, Punjani and Fleet, 2012).
"""

import functools
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    combine_hashes,
    split_words,
    is_run_start,
    iter_text_slices,
)

_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles, after ASCII lowercasing.

    A text with fewer than ``size`` words yields a single shingle. A text with no words yields none.
    """
    shingle_sets = []
    for batch_slice in iter_text_slices(texts):
        words = split_words(pc.ascii_lower(texts[batch_slice]))
        ngram_hashes = [words.hashes()]
        for length in range(1, size):
            ngram_hashes.append(
                combine_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
            )
        for start, end in pairwise(words.bounds.tolist()):
            overlap = max(min(size, end - start) - 1, 0)
            shingles = np.sort(ngram_hashes[overlap][start : end - overlap])
            shingle_sets.append(shingles[is_run_start(shingles)])
    return shingle_sets


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing for signatures of ``chunks`` chunks, each with ``chunk_symbols`` ``bits``-bit MinHash values.

    The Hamming distance between two signatures is the number of mismatched symbols. If it is at most
    :attr:`max_distance`, then by the pigeonhole principle some chunk has at most ``chunk_errors`` mismatches, so
    both signatures produce the same key for that chunk once those symbols are masked.

    The defaults allow 63 mismatches in 192 symbols. Sets with Jaccard similarity 0.8 have 38 on average and exceed
    63 with a probability of about one in 100,000; at similarity 0.85 it is under one in a billion.
    """

    bits: int = 8
    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.bits <= 8
            and self.chunks >= 1
            and 0 <= self.chunk_errors < self.chunk_symbols <= 7
        ):
            raise ValueError(
                "A symbol has 1 to 8 bits, and a chunk up to 7 symbols, more than it may have errors"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the b-bit MinHash signature, using one 32-bit permutation and one output byte per symbol."""
        hashes = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.symbols, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers[:, None] * hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        # Minimum hashes have leading zeros, so multiply again to mix all bits into the high bits that are kept.
        return (
            (min_hashes * self._multipliers >> 32 - self.bits)
            .astype(np.uint8)
            .tobytes()
        )

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``node`` and ``signature`` into one ``key`` per chunk and combination of masked symbols."""
        size = self.chunk_symbols
        masks = [
            ~sum(0xFF << 8 * pos for pos in masked)
            for masked in combinations(range(size), self.chunk_errors)
        ]
        chunk_value = F.conv(
            F.hex(F.substring("signature", F.col("chunk") * size + 1, size)), 16, 10
        ).cast("bigint")
        return (
            signatures.select(
                "node",
                "signature",
                F.explode(F.lit(list(range(self.chunks)))).alias("chunk"),
            )
            .select("node", "chunk", chunk_value.alias("content"))
            .withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
            .select(
                "node",
                F.xxhash64(
                    "chunk", "mask", F.col("content").bitwiseAND(F.col("mask"))
                ).alias("key"),
            )
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the rows where two signature matrices are within :attr:`max_distance` of each other."""
        return np.count_nonzero(left != right, axis=1) <= self.max_distance

    @functools.cached_property
    def _multipliers(self) -> np.ndarray:
        hashes = combine_hashes(
            np.arange(1, self.symbols + 1, dtype=np.uint64), np.uint64(self.seed)
        )
        return hashes.astype(np.uint32) | 1
