"""Packing documents into fixed-length training sequences that each hold the target mixture of sources.

Every source is a queue of tokens, and the queues are served by deficit round-robin (Shreedhar and Varghese, 1995).
In each cycle a queue's deficit grows by its share of one sequence; the queue then sends as many whole packets as the
deficit pays for and carries the rest forward. What is sent is cut into sequences, so only the last one has padding.

After ``n`` cycles a queue has been credited ``n`` quanta, which fixes both what it has sent and its deficit. Any
stretch of cycles can thus be run in a task of its own, starting from exactly the deficits that the stretch before it
leaves, and the result is that of one sequential scheduler.
"""

import functools
import math
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.functions.text import map_lookup
from tillbook.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    iter_slices_by_size,
    is_run_start,
    iter_text_slices,
)
from tillbook.llm.documents import (
    Columns,
    annotate_documents,
    arrow_schema,
    document_id,
)
from tillbook.llm.offsets import with_start_offsets
from tillbook.llm.tokenizing import (
    ChunkCache,
    is_chunk_boundary,
    read_tokenizer,
    split_chunks,
)
from tillbook.workspace import materialize

# Deficits are whole numbers of this fraction of a token, so that every task computes exactly the same ones.
UNITS_PER_TOKEN = 2**16
_DOCS_PER_CELL = 512
_ENCODE_BYTES = 2**15
_PLACEMENTS_SCHEMA = "row bigint, start bigint, tokens bigint, lengths array<int>, positions array<bigint>"
_PIECES_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class MixtureConfig:
    """How sequences are filled.

    ``shares`` gives sources their fraction of the tokens; all other sources divide what is left by their sizes, so
    by default every sequence mirrors the corpus. Once a source runs out, the others fill its room in proportion.
    ``packet_tokens`` is the least that a source sends at a time: larger packets cut documents less often, smaller
    ones follow the shares more closely. ``cycles_per_task`` sizes the work and does not change the result.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    sequence_tokens: int = 1024
    packet_tokens: int = 32
    seed: int = 0
    cycles_per_task: int = 2048

    def __post_init__(self):
        if min(self.sequence_tokens, self.packet_tokens, self.cycles_per_task) < 1:
            raise ValueError("Sequences, packets and tasks can't be empty")
        if (
            any(share <= 0 for share in self.shares.values())
            or math.fsum(self.shares.values()) > 1
        ):
            raise ValueError("Shares must be positive and add up to at most 1")


def pack_documents(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokenizer_path: str | None = None,
    separator_id: int = 0,
) -> DataFrame:
    """One row per piece of a document in a sequence. Every token lies in exactly one piece.

    A document is its token ids followed by ``separator_id``, ``doc_tokens`` in all. A piece has ``length`` of them
    from ``start`` on, as little-endian 32-bit ``ids``, and lies at ``offset`` in sequence ``sequence_id``.
    Null or empty text is the separator alone. A null ``source`` is a source of its own. Every row is packed, also
    a repeated one or one without an id; other columns are left out. No rows give no pieces.
    """
    definition = read_tokenizer(tokenizer_path)
    largest_id = max(separator_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if largest_id < 2**16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    draw = F.xxhash64(F.lit(mixture.seed), document_id(), "text").alias("draw")
    encoded = annotate_documents(
        docs.select(document_id(), F.col("source").cast("string"), draw, "text"),
        lambda texts: _get_encoder(shared.value, id_type).encode(texts, separator_id),
        "doc_tokens bigint, ids binary",
    )
    totals = Observation()
    unnamed = F.when(_source_share(mixture).isNull(), F.col("doc_tokens"))
    tokenized = materialize(
        encoded.drop("text")
        .withColumn("row", F.monotonically_increasing_id())
        .observe(
            totals,
            F.count(F.lit(1)).alias("rows"),
            F.sum(unnamed).alias("unnamed_tokens"),
        )
    )

    queued = _assign_queues(
        tokenized.drop("ids"),
        mixture,
        totals.get["rows"],
        totals.get["unnamed_tokens"] or 0,
    )
    width = id_type.itemsize
    placed_ids = F.substring(
        "ids",
        (F.col("start") * width + 1).cast("int"),
        (F.col("tokens") * width).cast("int"),
    )
    placed = (
        _schedule_pieces(queued, mixture)
        .join(tokenized.drop("draw"), "row")
        .withColumn("ids", placed_ids)
    )
    schema = arrow_schema(_PIECES_SCHEMA)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_text_slices(batch["ids"]):
                yield pa.record_batch(
                    _split_into_pieces(batch[part], id_type, mixture.sequence_tokens),
                    schema=schema,
                )

    return placed.mapInArrow(cut, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, padding_id: int = 0
) -> DataFrame:
    """One row per ``sequence_id``: its padded ``ids`` and, for attention masks, the ``lengths`` of its pieces."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda joined, piece: F.concat(joined, piece)
    )
    padded = F.rpad(ids, 4 * sequence_tokens, F.lit(padding_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(ordered)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _source_share(mixture: MixtureConfig) -> Column:
    shares = {source: float(share) for source, share in mixture.shares.items()}
    return map_lookup(F.col("source"), shares) if shares else F.lit(None).cast("double")


def _assign_queues(
    docs: DataFrame, mixture: MixtureConfig, rows: int, unnamed_tokens: int
) -> DataFrame:
    """Give each document its ``queue``, that queue's ``quantum``, and the number of tokens ``ahead`` of it there.

    A queue is a row of hash cells, each summed up on its own, so a dominant source is spread like any other.
    """
    rest = 1 - math.fsum(mixture.shares.values())
    if unnamed_tokens and rest <= 0:
        raise ValueError(
            "The shares leave no room for the sources that they don't name"
        )
    cells = max(1, math.ceil(rows / _DOCS_PER_CELL))
    celled = docs.withColumns(
        {"queue": F.xxhash64("source"), "cell": F.pmod("draw", F.lit(cells))}
    )
    tokens = F.sum("doc_tokens")
    share = F.coalesce(
        F.first(_source_share(mixture)), tokens * (rest / max(unnamed_tokens, 1))
    )
    quanta = celled.groupBy("queue").agg(
        F.ceil(share * mixture.sequence_tokens * UNITS_PER_TOKEN).alias("quantum")
    )
    extents = with_start_offsets(
        celled.groupBy("queue", "cell").agg(tokens.alias("size")), ["queue"], cells
    )
    so_far = Window.partitionBy("queue", "cell").orderBy("draw", "row")
    ahead = F.col("start") + tokens.over(so_far) - F.col("doc_tokens")
    located = celled.join(extents.join(quanta, "queue"), ["queue", "cell"])
    return located.select("row", "doc_tokens", "queue", "quantum", ahead.alias("ahead"))


def _schedule_pieces(queued: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Per document and stretch of cycles, the ``lengths`` of its pieces and their ``positions`` in the output."""
    packet = mixture.packet_tokens
    price = mixture.packet_tokens * UNITS_PER_TOKEN
    cycles = mixture.cycles_per_task
    # Queues open with different deficits, or those of equal size would all send in the same cycles.
    opening = f"pmod(queue, {price})"

    def credit(stretch: str) -> str:
        return f"({opening} + ({stretch}) * {cycles} * quantum)"

    def stretch_of(token: str) -> str:
        return f"((({token}) div {packet} + 1) * {price} - {opening} - 1) div (quantum * {cycles})"

    stretches = F.expr(
        f"explode(sequence({stretch_of('ahead')}, {stretch_of('ahead + doc_tokens - 1')}))"
    )
    start = F.expr(f"greatest({credit('cell')} div {price} * {packet} - ahead, 0)")
    end = F.expr(
        f"least({credit('cell + 1')} div {price} * {packet} - ahead, doc_tokens)"
    )
    last = Observation()
    portions = materialize(
        queued.withColumn("cell", stretches)
        .withColumns(
            {
                "start": start,
                "tokens": end - start,
                "deficit": F.expr(f"{credit('cell')} % {price}"),
            }
        )
        .filter(F.col("tokens") > 0)
        .observe(last, F.max("cell").alias("cell"))
    )
    sizes = portions.groupBy("cell").agg(F.sum("tokens").alias("size"))
    origins = with_start_offsets(sizes, [], (last.get["cell"] or 0) + 1).select(
        "cell", F.col("start").alias("origin")
    )
    schema = arrow_schema(_PLACEMENTS_SCHEMA)

    def place(stretch: pa.Table) -> pa.Table:
        return pa.table(_compute_placements(stretch, mixture), schema=schema)

    return (
        portions.join(origins, "cell")
        .groupBy("cell")
        .applyInArrow(place, _PLACEMENTS_SCHEMA)
    )


def _run_deficit_round_robin(
    waiting: np.ndarray, quanta: np.ndarray, deficits: np.ndarray, packet: int
) -> np.ndarray:
    """Run deficit round-robin until the queues are empty.

    With all queues laid end to end, returns the first token and the number of tokens of each turn, in two rows.
    """
    heads = lengths_to_offsets(waiting)[:-1]
    ends = np.cumsum(waiting)
    turns = []
    while (heads < ends).any():
        packets, deficits = np.divmod(deficits + quanta, packet * UNITS_PER_TOKEN)
        sent = np.minimum(packets * packet, ends - heads)
        served = np.flatnonzero(sent)
        turns.append((heads[served], sent[served]))
        heads += sent
    return np.concatenate(turns, axis=1)


def _compute_placements(stretch: pa.Table, mixture: MixtureConfig) -> Columns:
    ordered = stretch.sort_by([("queue", "ascending"), ("ahead", "ascending")])
    queue, tokens, quanta, deficits = (
        ordered[name].to_numpy() for name in ("queue", "tokens", "quantum", "deficit")
    )
    firsts = np.flatnonzero(is_run_start(queue))
    heads, sent = _run_deficit_round_robin(
        np.add.reduceat(tokens, firsts),
        quanta[firsts],
        deficits[firsts],
        mixture.packet_tokens,
    )
    turn_bounds = ordered["origin"][0].as_py() + lengths_to_offsets(sent)
    shifts = turn_bounds[:-1] - heads

    # A piece ends where its document does, where another queue takes over, and where a sequence is full.
    length = mixture.sequence_tokens
    new_sequences = np.arange(
        turn_bounds[0] + -turn_bounds[0] % length, turn_bounds[-1], length
    )
    at_new_sequence = (
        new_sequences - shifts[turn_bounds.searchsorted(new_sequences, "right") - 1]
    )
    document_bounds = lengths_to_offsets(tokens)
    cuts = np.sort(
        np.concatenate((document_bounds, heads[is_run_start(shifts)], at_new_sequence))
    )
    cuts = cuts[is_run_start(cuts)]
    by_head = heads.argsort()
    positions = (
        cuts[:-1] + shifts[by_head[heads[by_head].searchsorted(cuts[:-1], "right") - 1]]
    )
    per_document = cuts.searchsorted(document_bounds).astype(np.int32)
    return {
        **{name: ordered[name] for name in ("row", "start", "tokens")},
        "lengths": pa.ListArray.from_arrays(
            per_document, np.diff(cuts).astype(np.int32)
        ),
        "positions": pa.ListArray.from_arrays(per_document, positions),
    }


def _split_into_pieces(
    placed: pa.RecordBatch, id_type: np.dtype, sequence_tokens: int
) -> Columns:
    lengths = placed["lengths"].flatten().to_numpy()
    owner = placed["lengths"].value_parent_indices().to_numpy()
    piece_bounds = lengths_to_offsets(lengths)
    shifts = (
        placed["start"].to_numpy()
        - lengths_to_offsets(placed["tokens"].to_numpy())[:-1]
    )
    sequence_id, offset = np.divmod(
        placed["positions"].flatten().to_numpy(), sequence_tokens
    )
    return {
        **{
            name: placed[name].take(owner)
            for name in ("doc_id", "source", "doc_tokens")
        },
        "start": piece_bounds[:-1] + shifts[owner],
        "length": lengths,
        "sequence_id": sequence_id,
        "offset": offset,
        "ids": from_byte_buffer(
            to_byte_buffer(placed["ids"])[0].view(id_type).astype("<u4"),
            4 * piece_bounds,
        ),
    }


class TokenEncoder:
    """Turns texts into packed token ids, calling the tokenizer only for chunks that it has not met."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._cache = ChunkCache(self._encode_chunks)
        # A byte-level token is spelt with one character per byte.
        spellings = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(spellings.values()) + 1, np.int64)
        self._token_bytes[list(spellings.values())] = list(map(len, spellings))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array, separator_id: int) -> Columns:
        chunks = split_chunks(texts)
        width = self._id_type.itemsize
        data, bounds = to_byte_buffer(
            pa.array(self._cache.lookup(chunks.distinct), pa.large_binary()).take(
                chunks.ids
            )
        )
        token_bounds = bounds[chunks.bounds] // width
        ids = np.insert(data.view(self._id_type), token_bounds[1:], separator_id)
        doc_tokens = np.diff(token_bounds) + 1
        return {
            "doc_tokens": doc_tokens,
            "ids": from_byte_buffer(ids, width * lengths_to_offsets(doc_tokens)),
        }

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode the chunks joined together, except where a seam would not be a cut, and cut the ids apart again."""
        packed = []
        all_chunks = pa.array(chunks, pa.large_binary())
        for part in iter_slices_by_size(
            np.fromiter(map(len, chunks), np.int64), _ENCODE_BYTES
        ):
            data, bounds = to_byte_buffer(all_chunks[part])
            seams = bounds[1:-1]
            texts = from_byte_buffer(
                data,
                np.concatenate(
                    ([0], seams[~is_chunk_boundary(data, seams)], [len(data)])
                ),
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts.cast(pa.string()).to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings),
                self._id_type,
            )
            id_bounds = lengths_to_offsets(self._token_bytes[ids]).searchsorted(bounds)
            packed.extend(
                from_byte_buffer(ids, self._id_type.itemsize * id_bounds).to_numpy(
                    zero_copy_only=False
                )
            )
        return packed


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: np.dtype) -> TokenEncoder:
    """The encoder of this Python worker, so that its cache serves one task after another."""
    return TokenEncoder(definition, id_type)
