"""Exact substring deduplication using suffix arrays, based on Lee et al., "Deduplicating Training
Data Makes Language Models Better" (2022).

A single suffix array over the corpus would run as one task. Instead, the text is partitioned so that equal substrings
always land in the same shard, and each shard is sorted independently in external memory:

1. *Anchors* are content-defined substrings of about half the match length, chosen so that every full-length
   substring contains one (closed syncmers; Edgar, 2021). They are counted across the corpus.
2. A substring containing a unique anchor can't be a duplicate. The rest are partitioned by their first anchor;
   adjacent substrings that share it are shuffled as one *piece*. Identical pieces are deduplicated before step 3.
3. Each shard's suffix array and longest common prefix (LCP) array group the equal substrings. All but the first
   occurrence in each group are removed.

Hashes are only used for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    from_byte_buffer,
    to_byte_buffer,
    concat_ranges,
    is_run_start,
    find_true_runs,
)
from tillbook.llm.blocks import BLOCK_BYTES, TextBlocks, answer, decode_responses
from tillbook.llm.documents import (
    MAX_ID,
    Columns,
    arrow_schema,
    document_id,
    sanitized_text,
)
from tillbook.llm.induced_sorting import MAX_LCP, sort_suffixes
from tillbook.llm.spill import ScratchSpace, AppendOnlyArray

_GRAM_BYTES = 4
# Positions are byte offsets into a block's texts, concatenated in corpus order.
_PIECES_SCHEMA = (
    "anchor bigint, piece binary, id bigint, block bigint, start bigint, end bigint"
)
_REMOVALS_SCHEMA = "block bigint, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class SuffixDedupConfig:
    """``length`` is the minimum match length in bytes. The other settings affect performance, not the result.

    Substrings whose anchor occurs more than ``hot_anchor_count`` times are partitioned individually by their own
    hash. This avoids skew: a phrase found in a third of all documents would otherwise overload one shard.
    """

    length: int = 100
    block_bytes: int = BLOCK_BYTES
    hot_anchor_count: int = 250_000
    scratch: ScratchSpace = ScratchSpace()

    def __post_init__(self):
        if not 2 * _GRAM_BYTES <= self.length <= MAX_LCP:
            raise ValueError(
                f"The length must lie between {2 * _GRAM_BYTES} and {MAX_LCP}"
            )

    @property
    def anchor_bytes(self) -> int:
        return (self.length + 1 + _GRAM_BYTES) // 2


def remove_repeated_bytes(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``config.length`` bytes that also occurs earlier.

    Earlier means under a smaller id, or at a smaller offset in the same text. Matches never cross documents, may
    overlap, and are found on the original input. Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges,
    end-exclusive) and ``kept``, which is binary because a range can end inside a multi-byte character.

    Null text is treated as empty, and null ids sort last. Rows that share an id, including duplicate rows, are
    separate documents ordered by hash. Other columns are dropped. Empty input gives empty output.
    """
    blocks = TextBlocks(
        docs.select(document_id(), sanitized_text()), config.block_bytes
    )
    counts_df = answer(
        blocks.ask(
            lambda block, _: np.unique(
                _Block(block).anchors(config)[1], return_counts=True
            )
        )
    )
    pieces_df = blocks.apply(
        lambda block, responses: _Block(block).pieces(responses, config),
        _PIECES_SCHEMA,
        counts_df,
    )
    schema = arrow_schema(_REMOVALS_SCHEMA)

    def find_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(removals, schema=schema)
            for removals in _find_shard_removals(batches, config)
        )

    removals_df = _partition_into_shards(pieces_df).mapInArrow(
        find_removals, _REMOVALS_SCHEMA
    )
    return blocks.apply(
        lambda block, removals: _Block(block).without(removals),
        _RESULT_SCHEMA,
        removals_df,
    )


def _partition_into_shards(pieces_df: DataFrame) -> DataFrame:
    """Repartition into one shard per partition, sorted in corpus order. Later duplicates get a null ``piece``."""
    position_hash = F.when(F.col("piece").isNull(), F.xxhash64("block", "start"))
    sharded_df = pieces_df.withColumn(
        "route", F.coalesce(position_hash, "anchor", F.xxhash64("piece"))
    ).repartition("route")
    window = Window.partitionBy("route").orderBy("piece", "id", "block", "start")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = sharded_df.withColumns(
        {
            "is_copy": F.col("piece").isNull()
            | F.lag("piece").over(window).eqNullSafe(F.col("piece")),
            "has_rival": ~F.first("piece")
            .over(full_window)
            .eqNullSafe(F.last("piece").over(full_window)),
        }
    )
    # Substrings within a piece contain its anchor at different offsets, so duplicates can only be in another piece.
    return (
        flagged_df.filter(F.col("is_copy") | F.col("has_rival"))
        .select(
            F.when(~F.col("is_copy"), F.col("piece")).alias("piece"),
            "id",
            "block",
            "start",
            "end",
        )
        .sortWithinPartitions("id", "block", "start")
    )


def _find_shard_removals(
    batches: Iterator[pa.RecordBatch], config: SuffixDedupConfig
) -> Iterator[Columns]:
    scratch, size = config.scratch, 0
    builders = [
        AppendOnlyArray(scratch, dtype)
        for dtype in (np.uint8, np.bool_, np.int64, np.int64, np.int64)
    ]
    for batch in batches:
        duplicates, pieces = batch.filter(batch["piece"].is_null()), batch.filter(
            batch["piece"].is_valid()
        )
        yield {name: duplicates[name] for name in ("block", "start", "end")}
        data, offsets = to_byte_buffer(pieces["piece"])
        is_candidate = np.zeros(len(data), bool)
        is_candidate[
            concat_ranges(offsets[:-1], np.diff(offsets) - config.length + 1)
        ] = True
        for builder, values in zip(
            builders,
            (data, is_candidate, size + offsets[:-1], pieces["block"], pieces["start"]),
        ):
            builder.append(values)
        size += len(data)

    text, is_candidate, piece_positions, piece_blocks, piece_starts = (
        builder.finish() for builder in builders
    )
    is_duplicate = _flag_duplicates(text, is_candidate, config)
    for chunk in scratch.chunks(size):
        starts, ends = find_true_runs(is_duplicate[chunk])
        piece_idx = piece_positions.searchsorted(chunk.start + starts, "right") - 1
        shifts = piece_starts[piece_idx] - piece_positions[piece_idx] + chunk.start
        yield {
            "block": piece_blocks[piece_idx],
            "start": starts + shifts,
            "end": ends + shifts + config.length - 1,
        }


def _flag_duplicates(
    text: np.ndarray, is_candidate: np.ndarray, config: SuffixDedupConfig
) -> np.ndarray:
    """Flag the start of each candidate substring that occurs earlier. Equal substrings form a run of high LCPs."""
    is_duplicate = config.scratch.zeros(len(text), np.bool_)
    last_run_id = 0
    run_ids = np.empty(0, np.int64)
    earliest = np.empty(0, np.int64)
    for positions, lcp in sort_suffixes(text, 256, config.scratch):
        all_run_ids = last_run_id + np.cumsum(lcp < config.length)
        indices = np.flatnonzero(is_candidate[positions])
        # Carry over the last run's earliest occurrence, in case that run continues into this chunk.
        run_ids = np.append(run_ids[-1:], all_run_ids[indices])
        positions = np.append(earliest[-1:], positions[indices])
        is_new_run = is_run_start(run_ids)
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_new_run))
        is_duplicate[positions[positions > earliest[np.cumsum(is_new_run) - 1]]] = True
        last_run_id = all_run_ids[-1]
    return is_duplicate


class _Block:
    """A block's texts, concatenated in corpus order."""

    def __init__(self, rows: pa.Table):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._data, self._bounds = to_byte_buffer(self._rows["text"].combine_chunks())

    def anchors(self, config: SuffixDedupConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of substrings whose smallest 4-byte gram is their first or last."""
        size = config.anchor_bytes
        if len(self._data) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        grams = np.ndarray(
            len(self._data) - _GRAM_BYTES + 1, "<u4", self._data, strides=(1,)
        )
        gram_hashes = window_min = grams * np.uint32(0x9E3779B1)
        width, last_offset = 1, size - _GRAM_BYTES
        while width <= last_offset:
            step = min(width, last_offset + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        positions = np.flatnonzero(
            (window_min == gram_hashes[:-last_offset])
            | (window_min == gram_hashes[last_offset:])
        )
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, last_offset, _GRAM_BYTES), last_offset):
            hashes = combine_hashes(hashes, gram_hashes[offset:][positions])
        return positions, hashes

    def pieces(self, responses: pa.Table, config: SuffixDedupConfig) -> Columns:
        """Return the pieces that may contain duplicates. Pieces already seen in this block become removal ranges."""
        anchors, is_hot, starts, ends = self._candidates(responses, config)
        content, first_seen = self._data.tobytes(), {}
        for index, (start, end) in enumerate(zip(starts.data, ends.data)):
            first_seen.setdefault(content[start:end], index)
        first_idx = np.fromiter(first_seen.values(), np.int64)
        dup_starts, dup_ends = self._merged(
            np.delete(starts, first_idx), np.delete(ends, first_idx)
        )
        starts = np.append(starts[first_idx], dup_starts)
        num_dups = len(dup_starts)
        return {
            "anchor": pa.concat_arrays(
                [
                    pa.array(anchors[first_idx], mask=is_hot[first_idx]),
                    pa.nulls(num_dups, pa.int64()),
                ]
            ),
            "piece": [*first_seen, *[None] * num_dups],
            "id": self._rows["doc_id"]
            .fill_null(MAX_ID)
            .take(self._document_at(starts)),
            "block": pa.repeat(self._rows["block"][0], len(starts)),
            "start": starts,
            "end": np.append(ends[first_idx], dup_ends),
        }

    def without(self, removals: pa.Table) -> Columns:
        """Return the block's documents with the given byte ranges removed. Ranges may overlap."""
        sorted_removals = removals.sort_by("start")
        starts, ends = self._merged(
            sorted_removals["start"].to_numpy(), sorted_removals["end"].to_numpy()
        )
        list_offsets = starts.searchsorted(self._bounds)
        doc_starts = self._bounds[self._document_at(starts)]
        ranges = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        segment_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(self._data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return {
            "doc_id": self._rows["doc_id"],
            "n_bytes": np.diff(self._bounds),
            "removed": pa.ListArray.from_arrays(list_offsets.astype(np.int32), ranges),
            "kept": from_byte_buffer(
                self._data[keep_mask],
                self._bounds - lengths_to_offsets(ends - starts)[list_offsets],
            ),
        }

    def _candidates(
        self, responses: pa.Table, config: SuffixDedupConfig
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor hash, hot-anchor flag, start and end of each candidate piece, in order."""
        positions, hashes = self.anchors(config)
        inverse = np.unique(hashes, return_inverse=True)[1]
        counts = (
            decode_responses(responses)[0].totals[inverse]
            if len(positions)
            else inverse
        )
        doc_idx = self._document_at(positions)
        max_offset = config.length - config.anchor_bytes
        next_unique = np.minimum.accumulate(
            np.where(counts == 1, positions, len(self._data))[::-1]
        )[::-1]
        # Start range of substrings that fit in the document, have this as their first anchor and have no unique anchor.
        first = np.maximum.reduce(
            [
                self._bounds[doc_idx],
                np.append(0, positions + 1)[:-1],
                positions - max_offset,
            ]
        )
        last = np.minimum.reduce(
            [
                self._bounds[doc_idx + 1] - config.length,
                positions,
                next_unique - max_offset - 1,
            ]
        )
        is_hot = counts > config.hot_anchor_count
        substring_counts = np.maximum(last - first + 1, 0)
        piece_counts = np.where(is_hot, substring_counts, substring_counts > 0)
        starts = concat_ranges(first, piece_counts)
        is_hot = np.repeat(is_hot, piece_counts)
        ends = np.where(is_hot, starts, np.repeat(last, piece_counts)) + config.length
        return np.repeat(hashes, piece_counts).view(np.int64), is_hot, starts, ends

    def _merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent ranges within each document. The input must be sorted by start."""
        is_new_range = is_run_start(self._document_at(starts))
        is_new_range[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
        return starts[is_new_range], np.maximum.reduceat(
            ends, np.flatnonzero(is_new_range)
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return self._bounds.searchsorted(positions, "right") - 1
