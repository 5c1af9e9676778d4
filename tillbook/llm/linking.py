"""Find connected components of similar members in groups of any size, without materializing all pairs.

Members are compared within bounded-size *tiles*, and each tile emits only a spanning forest: at most one edge per
member. A small group is a single tile. A large group is split into blocks, with a few *pivots* replicated to every
block, which connects most of a group of near-duplicates into one *core* component in linear time. Members outside the
core are then compared with the whole group, block by block, so no connection is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import concat_ranges, iter_slices_by_size, is_run_start
from tillbook.llm.documents import prepare_workers
from tillbook.operators.components import connected_components
from tillbook.operators.joins import LookupTable
from tillbook.workspace import materialize, estimate_task_count

BLOCK_ROWS = 4096
BLOCK_BYTES = 8 * 2**20
_NUM_PIVOTS = 4
_TILES_PER_TASK = 16
_BATCH_PAIRS = 2**14
_BATCH_BYTES = 2 * 2**20
_EDGES_SCHEMA = "group bigint, node bigint, root bigint"

# Takes a batch and returns a vectorized predicate that tests, for two arrays of row indices, whether each pair matches.
type Comparison = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def find_group_components(
    members: DataFrame,
    contents: DataFrame,
    compare: Comparison,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``component`` of each matched ``node``: the smallest node reachable through matches within groups.

    ``members`` has ``group``, ``node`` and ``size``, the byte size of the node's single row in ``contents``. Both
    DataFrames are read several times. ``compare`` receives the columns of ``contents``.
    """
    prepare_workers(members.sparkSession)
    row_count, total_bytes = members.agg(F.count(F.lit(1)), F.sum("size")).first()
    num_tasks = estimate_task_count(members.sparkSession, row_count, total_bytes or 0)

    pivots = F.array(
        *(
            F.min_by("node", F.xxhash64("node", F.lit(seed)))
            for seed in range(_NUM_PIVOTS)
        )
    )
    group_stats = members.groupBy("group").agg(
        _num_blocks(F.lit(True), block_rows).alias("blocks"), pivots.alias("scouts")
    )
    large_groups = LookupTable(
        group_stats.filter(F.col("blocks") > 1).coalesce(num_tasks), ["group"]
    )
    is_pivot = F.coalesce(F.array_contains("scouts", F.col("node")), F.lit(False))
    block_ids = F.when(is_pivot, _all_block_ids(F.col("blocks"))).otherwise(
        F.array(F.nvl(_assign_block("blocks"), F.lit(0)))
    )
    blocked_df = large_groups.join(members, "left").withColumns(
        {"leads": is_pivot, "in_core": F.lit(False)}
    )
    # Comparison costs far more per byte than the other steps, so it runs with higher parallelism.
    num_compare_tasks = max(num_tasks, (total_bytes or 0) // _BATCH_BYTES)
    edges = materialize(
        _link_tiles(
            blocked_df.withColumn("tile", F.explode(block_ids)),
            contents,
            compare,
            num_compare_tasks,
        )
    )
    if large_groups.row_count:
        large_members, large_edges = (
            large_groups.join(df, "left_semi") for df in (members, edges)
        )
        edges = edges.unionByName(
            _link_outside_cores(
                large_members, large_edges, contents, compare, block_rows, num_tasks
            )
        )
    return connected_components(edges, "node", "root", num_tasks)


def _link_outside_cores(
    members: DataFrame,
    edges: DataFrame,
    contents: DataFrame,
    compare: Comparison,
    block_rows: int,
    num_tasks: int,
) -> DataFrame:
    """Compare the members outside each group's core (its largest tree in ``edges``) with the whole group."""
    tree_sizes = edges.groupBy("group", "root").count().coalesce(num_tasks)
    cores = tree_sizes.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    core_roots = LookupTable(cores.coalesce(num_tasks), ["group", "root"])
    core_nodes = core_roots.join(edges, "left_semi").unionByName(
        core_roots.rows.withColumn("node", F.col("root"))
    )
    by_node = members.unionByName(core_nodes, allowMissingColumns=True).groupBy(
        "group", "node"
    )
    flagged_df = materialize(
        by_node.agg(
            F.max("size").alias("size"), (F.count("root") > 0).alias("in_core")
        ).coalesce(num_tasks)
    )

    in_core = F.col("in_core")
    num_outer_blocks = F.col("outer")
    block_counts = flagged_df.groupBy("group").agg(
        _num_blocks(~in_core, block_rows).alias("outer"),
        _num_blocks(in_core, block_rows).alias("inner"),
    )
    block_lookup = LookupTable(
        block_counts.filter(num_outer_blocks > 0).coalesce(num_tasks), ["group"]
    )
    num_tiles = (
        block_lookup.rows.agg(
            F.sum(num_outer_blocks * (num_outer_blocks + F.col("inner")))
        ).first()[0]
        or 0
    )

    # Outer (non-core) blocks are numbered first. Each pairs with itself and all others; core-core pairs are skipped.
    block_id = F.when(in_core, num_outer_blocks + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    partner_ids = _all_block_ids(
        num_outer_blocks + F.when(in_core, 0).otherwise(F.col("inner"))
    )
    tile_id = F.greatest(block_id, "partner") * num_outer_blocks + F.least(
        block_id, "partner"
    )
    tiled_df = block_lookup.join(flagged_df).withColumn(
        "partner", F.explode(partner_ids)
    )
    num_tasks = min(max(num_tasks, num_tiles // _TILES_PER_TASK), 2**31 - 1)
    return _link_tiles(
        tiled_df.withColumns({"tile": tile_id, "leads": in_core}),
        contents,
        compare,
        num_tasks,
    )


def _num_blocks(condition: Column, block_rows: int) -> Column:
    blocks_by_size = F.sum(F.when(condition, F.col("size")).otherwise(0)) / BLOCK_BYTES
    return F.ceil(F.greatest(F.count_if(condition) / block_rows, blocks_by_size))


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_col))


def _all_block_ids(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0), num_blocks - 1)


def _link_tiles(
    tiled_df: DataFrame, contents: DataFrame, compare: Comparison, num_tasks: int
) -> DataFrame:
    """Emit an edge from each non-core node to the first node of its component in a tile. ``leads`` nodes sort first."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            in_core = batch["in_core"].to_numpy(zero_copy_only=False)
            roots = find_roots(
                np.cumsum(_is_tile_start(batch)), in_core, compare(batch)
            )
            edges = batch.select(["group", "node"]).append_column(
                "root", batch["node"].take(roots)
            )
            yield edges.filter((roots != np.arange(len(batch))) & ~in_core)

    joined_df = tiled_df.select(
        "group", "tile", "node", "size", "leads", "in_core"
    ).join(contents, "node")
    sorted_df = joined_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", F.desc("leads"), "node"
    )
    return sorted_df.coalesce(num_tasks).mapInArrow(emit_edges, _EDGES_SCHEMA)


def _is_tile_start(batch: pa.RecordBatch) -> np.ndarray:
    return is_run_start(batch["group"].to_numpy()) | is_run_start(
        batch["tile"].to_numpy()
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of rows into batches of a few megabytes, aligned to tile boundaries."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(np.flatnonzero(_is_tile_start(rows)), len(rows))
        tile_bytes = np.add.reduceat(
            rows["size"].to_numpy(), bounds[:-1], dtype=np.int64
        )
        chunks = iter_slices_by_size(tile_bytes, _BATCH_BYTES)
        *complete, last = (
            rows[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks
        )
        yield from complete
        pending = [last]
    yield from pending


def find_roots(
    tile_ids: np.ndarray,
    in_core: np.ndarray,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return, for each row, the index of the first row of its component within its tile. ``tile_ids`` must be sorted.

    Rows flagged ``in_core`` come first in their tile and are known to be connected. A breadth-first search runs across
    all tiles at once and only compares visited rows with unvisited ones.
    """
    roots = np.where(in_core, tile_ids.searchsorted(tile_ids), -1)
    frontier, unvisited = np.flatnonzero(in_core), np.flatnonzero(~in_core)
    while len(unvisited):
        first_unvisited = unvisited[is_run_start(tile_ids[unvisited])]
        new_roots = first_unvisited[
            ~np.isin(tile_ids[first_unvisited], tile_ids[frontier])
        ]
        roots[new_roots] = new_roots
        frontier, unvisited = (
            np.append(frontier, new_roots),
            unvisited[roots[unvisited] < 0],
        )

        starts, ends = (
            tile_ids[unvisited].searchsorted(tile_ids[frontier], side)
            for side in ("left", "right")
        )
        batch_size = np.cumsum(ends - starts).searchsorted(_BATCH_PAIRS) + 1
        pair_counts = (ends - starts)[:batch_size]
        left = np.repeat(frontier[:batch_size], pair_counts)
        right = unvisited[concat_ranges(starts[:batch_size], pair_counts)]
        matched = is_match(left, right)
        roots[right[matched]] = roots[left[matched]]
        reached = roots[unvisited] >= 0
        frontier, unvisited = (
            np.append(frontier[batch_size:], unvisited[reached]),
            unvisited[~reached],
        )
    return roots
