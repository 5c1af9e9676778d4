"""Count byte-pair encoding (BPE) tokens without materializing them."""

import functools
import heapq
import json
import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.documents import annotate_documents
from tillbook.llm.tokenizing import ChunkCache, read_tokenizer, split_chunks


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in the full text.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token. Null and empty
    texts have zero tokens. Rows are counted independently, regardless of id, so there is no shuffle.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    return annotate_documents(
        docs,
        lambda texts: {"n_tokens": _get_counter(definition.value).count(texts)},
        "n_tokens bigint",
    )


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word``, in O(n log n) time.

    Symbols form a doubly linked list, and a heap orders adjacent pairs by rank, leftmost first on ties. Pairs
    invalidated by an adjacent merge stay in the heap and are skipped when popped (lazy deletion).
    """
    # The empty sentinel terminates both ends of the list, since index -1 also refers to it. It is never in a pair.
    symbols = [*word, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    heap = [
        (ranks[pair], left) for left, pair in enumerate(pairwise(word)) if pair in ranks
    ]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        num_merges += 1
        if (rank := ranks.get((symbols[predecessor], merged))) is not None:
            heapq.heappush(heap, (rank, predecessor))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heapq.heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens as initial symbols minus merges. The tokenizers library is only used for pre-tokenization."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = ChunkCache(lambda chunks: list(map(self._count_chunk, chunks)))

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks = split_chunks(texts)
        tokens_per_chunk = np.array(self._cache.lookup(chunks.distinct), np.int64)[
            chunks.ids
        ]
        return np.diff(lengths_to_offsets(tokens_per_chunk)[chunks.bounds])

    def _count_chunk(self, chunk: bytes) -> int:
        parts = self._special.split(chunk.decode())
        num_tokens = len(parts) - 1
        for part in parts:
            for word, _ in self._splitter.pre_tokenize_str(part):
                num_tokens += len(word) - count_merges(word, self._ranks)
        return num_tokens


@functools.lru_cache(maxsize=1)
def _get_counter(definition: str) -> TokenCounter:
    """Return this Python worker's shared counter, so its cache is reused across tasks."""
    return TokenCounter(definition)
