"""Distributed corpus-wide count lookups for documents processed in blocks.

A table of counts for every n-gram or substring grows with the corpus and can't be broadcast. Instead, each block
sends its distinct fingerprints and local counts to the shards that own them. Each shard aggregates the counts and
returns the totals to each block in request order. A fingerprint is shuffled once per block regardless of its
frequency, and block and shard sizes stay constant as the corpus grows.

With an all-to-all exchange, the number of packets would grow quadratically with the corpus, and a shard owning a hot
key would receive requests from every block. Fan-out is therefore capped at ``MAX_FANOUT``. With more shards than that,
requests are routed through relays, each of which pre-aggregates one fingerprint range for a subset of the senders and
forwards the result. One relay layer is enough for 200 TB of text. The totals don't depend on the number of layers.
"""

import math
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, is_run_start
from tillbook.llm.documents import Columns, arrow_schema, prepare_workers
from tillbook.llm.draws import assign_random_keys

BLOCK_BYTES = 4 * 2**20
MAX_FANOUT = 4096
# Duplicate rows may stay co-located as long as they take up at most this fraction of a block.
_REPEAT_SHARE = 1 / 8
_BLOCKS_PER_SHARD = 3
# In a packet, ``block`` is the requester and ``shard`` the responder; a relay acts as each in turn. A *tally* packs
# a count and a flag as ``2 * count + shared``, where ``shared`` is 1 if multiple blocks requested the fingerprint.
_REQUESTS = "shard bigint, block bigint, length bigint, gaps binary, tallies binary"
_REPLIES = "shard bigint, block bigint, answer binary"
_SUMS = "total bigint, distinct bigint"


class CountResponse(NamedTuple):
    """The corpus-wide count of each fingerprint a block requested, and whether another block also requested it."""

    totals: np.ndarray
    shared: np.ndarray


class _ShuffleHop(NamedTuple):
    """One routing stage toward the ``shards``. Each group of ``width`` receivers covers ``width`` shards' key range."""

    shards: int
    width: int

    def packets(
        self, sender_id: int, fingerprints: np.ndarray, tallies: np.ndarray
    ) -> Columns:
        shard_ids = ((fingerprints >> 32) * self.shards >> 32).astype(np.int64)
        starts = np.flatnonzero(is_run_start(shard_ids // self.width))
        offsets = np.append(starts, len(shard_ids))
        deltas = np.diff(fingerprints, prepend=np.uint64(0))
        deltas[starts] = fingerprints[starts]
        return {
            "shard": shard_ids[starts] // self.width * self.width
            + sender_id % self.width,
            "block": np.full(len(starts), sender_id),
            "length": np.diff(offsets),
            "gaps": _compress_integers(deltas, offsets),
            "tallies": _compress_integers(tallies, offsets),
        }


class TextBlocks:
    """Rows with ``doc_id`` and non-null ``text``, partitioned into blocks of about ``block_bytes`` of text.

    All steps in a query reuse the same shuffle of the texts. Block assignment depends only on the rows, so Spark can
    recompute any block after executor loss. Duplicate texts and duplicate rows are distributed like any other rows.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = rows.sparkSession
        prepare_workers(spark)
        keyed = assign_random_keys(
            rows, tolerated_bytes=int(block_bytes * _REPEAT_SHARE)
        )
        num_blocks = max(
            spark.sparkContext.defaultParallelism, math.ceil(keyed.size / block_bytes)
        )
        self._hops = _plan_hops(math.ceil(num_blocks / _BLOCKS_PER_SHARD))
        assigned = keyed.rows.select(
            "record.*", F.pmod("draw", F.lit(num_blocks)).alias("block")
        )
        # Spark's default shuffle codec has no entropy coding and would leave natural-language text about 50% larger.
        self._rows = assigned.withColumn(
            "text", F.arrow_udf(_compress_texts, "binary")("text")
        ).repartition("block")

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema_ddl: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows, in arbitrary order, and the ``side_input`` rows for that ``block``."""
        schema = arrow_schema(schema_ddl)
        blocks = self._rows.groupBy("block")

        def process_cogroup(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            return pa.table(func(_decompress_texts(block), side_rows), schema=schema)

        def process_group(block: pa.Table) -> pa.Table:
            return process_cogroup(block, pa.table({}))

        if side_input is None:
            return blocks.applyInArrow(process_group, schema_ddl)
        return blocks.cogroup(side_input.groupBy("block")).applyInArrow(
            process_cogroup, schema_ddl
        )

    def ask(
        self,
        count_fn: Callable[
            [pa.Table, list[CountResponse]], tuple[np.ndarray, np.ndarray]
        ],
        prior_responses: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Build the count requests for :func:`answer`: one DataFrame for the blocks, then one per relay layer.

        ``count_fn`` receives a block and its decoded ``prior_responses``. It must return sorted, distinct, uniformly
        distributed 64-bit fingerprints and their counts within the block.
        """
        first_hop, *remaining_hops = self._hops

        def build_requests(block: pa.Table, responses: pa.Table) -> Columns:
            fingerprints, counts = count_fn(block, decode_responses(responses))
            return first_hop.packets(
                block["block"][0].as_py(), fingerprints, 2 * counts
            )

        requests = [
            self.apply(build_requests, _REQUESTS, prior_responses).repartition("shard")
        ]
        for hop in remaining_hops:
            requests.append(_forward_requests(requests[-1], hop))
        return requests


def answer(
    requests: list[DataFrame], prior_responses: DataFrame | None = None
) -> DataFrame:
    """Resolve ``requests`` into one row per ``block`` with its prior and new responses, for :func:`decode_responses`."""

    def respond(shard: pa.Table) -> pa.Table:
        _, inverse, tallies = _aggregate_counts(shard)
        return _build_responses(shard, tallies[inverse])

    def relay_responses(relay: pa.Table, shard_responses: pa.Table) -> pa.Table:
        _, inverse, _ = _aggregate_counts(relay)
        tallies = np.concatenate(
            _decompress_integers(shard_responses.sort_by("shard")["answer"].to_pylist())
        )
        return _build_responses(relay, tallies[inverse])

    responses = requests[-1].groupBy("shard").applyInArrow(respond, _REPLIES)
    for relayed in reversed(requests[:-1]):
        responses = (
            relayed.groupBy("shard")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(relay_responses, _REPLIES)
        )
    sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "answer")))[
        "answer"
    ]
    latest = responses.groupBy("block").agg(sorted_responses.alias("latest"))
    if prior_responses is None:
        return latest.select("block", F.array("latest").alias("answers"))
    joined = prior_responses.join(latest.hint("merge"), "block", "left")
    return joined.select(
        "block", F.array_append("answers", F.col("latest")).alias("answers")
    )


def aggregate_totals(requests: list[DataFrame]) -> DataFrame:
    """Return one row with the ``total`` count and the number of ``distinct`` fingerprints with a nonzero count."""

    def summarize_shard(shard: pa.Table) -> pa.Table:
        totals = _aggregate_counts(shard)[2] >> 1
        return pa.table(
            {"total": [int(totals.sum())], "distinct": [int(np.count_nonzero(totals))]}
        )

    shard_totals = requests[-1].groupBy("shard").applyInArrow(summarize_shard, _SUMS)
    return shard_totals.agg(*(F.sum(name).alias(name) for name in shard_totals.columns))


def decode_responses(responses: pa.Table) -> list[CountResponse]:
    """Decode a block's responses, oldest first. Returns an empty list if its first request was empty."""
    unpacked = (
        [
            _decompress_integers(packets or ())
            for packets in responses["answers"][0].as_py()
        ]
        if len(responses)
        else []
    )
    tallies = [
        np.concatenate([np.empty(0, np.uint64), *parts]).astype(np.int64)
        for parts in unpacked
    ]
    return [CountResponse(values >> 1, values & 1 == 1) for values in tallies]


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        map(compress, texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)),
        pa.binary(),
    )


def _decompress_texts(block: pa.Table) -> pa.Table:
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, block["text"].to_numpy()),
        pa.large_binary(),
    )
    return block.drop_columns("text").append_column(
        "text", texts.view(pa.large_string())
    )


def _plan_hops(min_shards: int) -> list[_ShuffleHop]:
    """Plan the fewest hops of equal fan-out needed to reach at least ``min_shards`` shards."""
    num_hops = 1
    while MAX_FANOUT**num_hops < min_shards:
        num_hops += 1
    fanout = math.ceil(min_shards ** (1 / num_hops))
    return [
        _ShuffleHop(fanout**num_hops, fanout**remaining)
        for remaining in reversed(range(num_hops))
    ]


def _forward_requests(requests: DataFrame, hop: _ShuffleHop) -> DataFrame:
    schema = arrow_schema(_REQUESTS)

    def aggregate_and_forward(relay: pa.Table) -> pa.Table:
        fingerprints, _, tallies = _aggregate_counts(relay)
        return pa.table(
            hop.packets(relay["shard"][0].as_py(), fingerprints, tallies), schema=schema
        )

    return (
        requests.groupBy("shard")
        .applyInArrow(aggregate_and_forward, _REQUESTS)
        .repartition("shard")
    )


def _aggregate_counts(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct fingerprints, the inverse index of each requested one, and the aggregated tallies."""
    requested = np.concatenate(
        [
            deltas.cumsum()
            for deltas in _decompress_integers(packets["gaps"].to_pylist())
        ]
    )
    fingerprints, inverse = np.unique(requested, return_inverse=True)
    tallies = np.concatenate(_decompress_integers(packets["tallies"].to_pylist()))
    is_shared = np.bincount(inverse, 1 + (tallies & 1)) > 1
    return (
        fingerprints,
        inverse,
        2 * np.bincount(inverse, tallies >> 1).astype(np.int64) + is_shared,
    )


def _build_responses(packets: pa.Table, tallies: np.ndarray) -> pa.Table:
    payloads = _compress_integers(
        tallies, lengths_to_offsets(packets["length"].to_numpy())
    )
    return packets.select(["shard", "block"]).append_column(
        "answer", pa.array(payloads, pa.binary())
    )


def _compress_integers(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each chunk of integers by byte plane, since bytes of equal significance tend to be similar."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1)

    def compress(chunk: np.ndarray) -> bytes:
        stream = compressor.compressobj(chunk.size)
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        compressed = [
            stream.compress(plane.tobytes()) + stream.flush(flush_mode)
            for plane in chunk
        ]
        return b"".join(compressed) + stream.flush()

    return [compress(planes[:, start:end]) for start, end in pairwise(offsets.tolist())]


def _decompress_integers(payloads: Iterable[bytes]) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(8, -1)
        for payload in payloads
    )
    return [chunk.T.ravel().view("<u8") for chunk in planes]
