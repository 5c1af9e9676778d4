"""Shared helpers for token counting and packing: run byte-level BPE on the executors, once per distinct word.

A byte-level BPE tokenizer never merges a visible character with the whitespace after it, or a letter with punctuation.
Text can therefore be split at those boundaries into chunks, usually a word with its leading space, and tokenizing the
chunks gives the same tokens as tokenizing the full text.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import from_byte_buffer, to_byte_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Capped because the definition is broadcast. Published tokenizers are only a few megabytes.
MAX_DEFINITION_BYTES = 64 * 2**20

# Punctuation that is split from a word. Excludes characters used in special tokens, such as pipes and angle brackets.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&*,.:;?'))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer JSON at ``path``, which defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` for anything other than plain byte-level BPE.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    )
    if file.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer definition")
    config = json.loads(file.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            len(split_chunks(pa.array([token["content"]])).ids) == 1
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return json.dumps(config | {"truncation": None, "padding": None})


class ChunkBatch(NamedTuple):
    """Dictionary-encoded text chunks. Text ``i`` consists of ``distinct[j] for j in ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    distinct: list[bytes]


def is_chunk_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions where a space or newline follows a visible character, or punctuation follows a letter."""
    current, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    # In UTF-8, all non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    maybe_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_whitespace_start = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (prev1 > ord(" "))
        & ~maybe_space
    )
    return is_whitespace_start | (
        _IS_PUNCTUATION.take(current) & _IS_LETTER.take(prev1)
    )


def split_chunks(texts: pa.Array) -> ChunkBatch:
    """Split texts into chunks at every position flagged by :func:`is_chunk_boundary`."""
    data, text_offsets = to_byte_buffer(texts)
    candidates = np.flatnonzero(data < ord("@"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_chunk_boundary(data, candidates)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = from_byte_buffer(data, chunk_offsets).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return ChunkBatch(
        encoded.indices.to_numpy(), chunk_offsets.searchsorted(text_offsets), distinct
    )


class ChunkCache[T]:
    """Caches the results of ``compute`` for up to ``capacity`` chunks of at most ``longest`` bytes each."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[T]],
        capacity: int = 400_000,
        longest: int = 48,
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest = longest
        self._known: dict[bytes, T] = {}

    def lookup(self, chunks: list[bytes]) -> list[T]:
        values = list(map(self._known.get, chunks))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        uncached_chunks = [chunks[index] for index in miss_indices]
        for index, chunk, value in zip(
            miss_indices, uncached_chunks, self._compute(uncached_chunks), strict=True
        ):
            values[index] = value
            if len(chunk) <= self._longest:
                self._known[chunk] = value
        if len(self._known) > self._capacity:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while len(self._known) > 0.75 * self._capacity:
                self._known.popitem()
        return values
