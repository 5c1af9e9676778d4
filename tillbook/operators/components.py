"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.operators.grouping import aggregate
from tillbook.operators.joins import LookupTable
from tillbook.workspace import materialize


def connected_components(
    pairs_df: DataFrame, src: str, dst: str, num_partitions: int | None = None
) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the smallest node ID reachable from it.

    Follows the connect, shortcut and alter scheme of Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019). The iteration count is logarithmic in the longest path.
    Each iteration is materialized, and no step collects a component or a node's neighbours in one task.
    For graphs known to be small, set ``num_partitions`` to limit the number of tasks per step.
    """
    num_partitions = num_partitions or int(
        pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    directed_df = pairs_df.filter(F.col(src) != F.col(dst)).select(
        _make_edge(F.col(src), F.col(dst), True).alias("link")
    )
    edges_df = materialize(
        directed_df.select("link.*").distinct().coalesce(num_partitions)
    )
    has_active_edges = True
    while has_active_edges:
        metrics = Observation()
        edges_df = materialize(
            _contract_edges(edges_df, num_partitions).observe(
                metrics, F.count_if("joins_trees").alias("open")
            )
        )
        has_active_edges = metrics.get["open"] > 0

    members_df = edges_df.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    roots_df = members_df.select(
        F.col("component").alias("node"), "component"
    ).distinct()
    return members_df.unionByName(roots_df)


def _contract_edges(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Replace each edge's endpoints with their parents and connect each node to its grandparent.

    A node's parent is the minimum of itself and its neighbours. Once no edge connects two different
    parents, the remaining edges point from each node to the smallest node in its component.
    """
    parent_lookup = LookupTable(
        aggregate(
            edges_df, [F.col("high").alias("node")], parent=F.min("low")
        ).coalesce(num_partitions),
        ["node"],
    )
    for endpoint in ("high", "low"):
        edges_df = (
            parent_lookup.join(edges_df.withColumn("node", F.col(endpoint)), "left")
            .withColumn(f"{endpoint}_parent", F.coalesce("parent", "node"))
            .drop("node", "parent")
        )
    high_parent = F.col("high_parent")
    low_parent = F.col("low_parent")
    parent_edge = F.when(
        high_parent != low_parent, _make_edge(high_parent, low_parent, True)
    )
    shortcut_edge = F.when(
        F.col("low") == high_parent, _make_edge(F.col("high"), low_parent, False)
    )
    contracted_df = edges_df.select(
        F.inline(F.array(parent_edge, shortcut_edge))
    ).filter(F.col("high").isNotNull())
    return aggregate(
        contracted_df, ["high", "low"], joins_trees=F.bool_or("joins_trees")
    ).coalesce(num_partitions)


def _make_edge(src: Column, dst: Column, joins_trees: bool) -> Column:
    return F.struct(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        F.lit(joins_trees).alias("joins_trees"),
    )
