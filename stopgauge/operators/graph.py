"""Connected components and PageRank on edge DataFrames (``src``, ``dst``)."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr

from stopgauge.frames import prepare_skew_join
from stopgauge.salting import SaltedGroups
from stopgauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

EDGES_PER_TASK = 250_000
STEPS_PER_JOB = 10


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column holding the smallest node id connected to each row's ``node``.

    Edges are rewritten until every component is a star around its smallest node, by alternating two
    steps as in Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each partition
    is contracted into stars, then a join repoints every edge to its grandparent (pointer jumping).
    The number of iterations is logarithmic in the path length and is not capped.
    """
    links, link_count = materialize_with_count(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS node", "least(src, dst) AS parent")
        .distinct(),
        "links",
    )
    # The first iteration spreads a high-degree node's edges across all partitions. That leaves a node
    # at most one parent per partition, so later iterations can safely partition by node alone.
    partition_columns = ["node", "parent"]
    while link_count:
        partitioned = links.repartition(
            math.ceil(link_count / edges_per_task), *partition_columns
        )
        links, link_count = materialize_with_count(
            partitioned.mapInArrow(_contract_to_stars, links.schema), "stars"
        )
        if _is_forest_of_stars(links):
            break
        links = _skip_to_grandparents(links)
        partition_columns = ["node"]
    return (
        nodes.join(links, "node", "left")
        .withColumn("component", coalesce("parent", "node"))
        .drop("parent")
    )


def with_component_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add per-``component`` aggregates to each row, salting because one component often holds most rows."""
    return SaltedGroups(["component"], dealt_by=df.columns).with_totals(
        df, **aggregates
    )


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node it is connected to within this partition."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(endpoints, node_ids).to_numpy() for endpoints in edges.columns
    )
    root = np.arange(len(node_ids))
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(node_ids)))
    yield pa.record_batch(
        [node_ids.take(leaves), node_ids.take(root[leaves])], ["node", "parent"]
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    violates_star = bool_or("has_parent") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _skip_to_grandparents(links: DataFrame) -> DataFrame:
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    parent_groups = SaltedGroups(["parent"], dealt_by=["node"])
    return (
        parent_groups.join(
            links, parent_groups.aggregate(links).join(grandparents, "parent"), "left"
        )
        .selectExpr("node", "coalesce(grandparent, parent) AS parent")
        .distinct()
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Duplicate edges add weight.

    Scores sum to 1, and iteration continues until each is provably within the relative
    ``tolerance`` of its exact value. Teleportation is uniform, so the rank of dangling nodes need not
    be redistributed: dropping it scales all ranks equally, which the final normalisation corrects.
    """
    links, max_salts = _weighted_links(edges, damping, edges_per_task)
    ranks = links.filter("share = 0").selectExpr("node", "salts", "1D AS rank")
    if not max_salts:
        return ranks.selectExpr("node", "rank AS score")
    aggregates = [
        expr(f"{1 - damping!r}D + sum(share * rank) AS rank"),
        expr("max(if(share = 0, rank, NULL)) AS before"),
        expr("max(if(share = 0, salts, NULL)) AS salts"),
    ]

    def update_ranks(ranks: DataFrame) -> DataFrame:
        # If no node needs salting, the join reuses the previous iteration's partitioning and saves a shuffle.
        salt_exprs = (
            ["explode(sequence(0, salts - 1)) AS salt"] if max_salts > 1 else []
        )
        src_ranks = ranks.selectExpr("rank", "node", *salt_exprs).hint("shuffle_hash")
        return (
            links.join(src_ranks, src_ranks.columns[1:])
            .groupBy(col("dst").alias("node"))
            .agg(*aggregates)
        )

    metric_exprs = {
        "total": F.sum("rank"),
        "change": expr("max(abs(rank - before) / rank)"),
        "drift": expr("avg(rank - before)"),
    }
    to_release = []
    while True:
        for _ in range(STEPS_PER_JOB):
            ranks = update_ranks(ranks)
        ranks, metrics = materialize_with_metrics(ranks, "ranks", **metric_exprs)
        release(*to_release)
        to_release = [ranks]
        if _error_bound(metrics["change"], metrics["total"], damping) <= tolerance:
            return ranks.select("node", (col("rank") / metrics["total"]).alias("score"))
        # The total rank converges slowest, so rescale it to its estimated fixed point.
        ranks = ranks.withColumn(
            "rank", col("rank") / (1 - metrics["drift"] / (1 - damping))
        )


def _weighted_links(
    edges: DataFrame, damping: float, edges_per_task: int
) -> tuple[DataFrame, int]:
    """Return the ``share`` of rank each ``node`` contributes to each ``dst``, and the maximum salt count.

    A node with too many links for one task has them spread over several ``salts``. Every node also
    gets a zero-weight self-loop, which keeps it in the aggregation if it has no incoming edges.
    """
    weights = materialize(edges.groupBy("src", "dst").count(), "weights")
    endpoints = weights.selectExpr("stack(2, src, count, dst, 0L) AS (src, count)")
    nodes = endpoints.groupBy("src").agg(
        F.sum("count").alias("total"),
        expr(f"int(1 + count_if(count > 0) DIV {edges_per_task}) AS salts"),
    )
    outgoing_links = weights.join(prepare_skew_join(nodes), "src").selectExpr(
        "src AS node", "dst", f"{damping!r}D * count / total AS share", "salts"
    )
    self_loops = nodes.selectExpr("src AS node", "src AS dst", "0D AS share", "salts")
    links, metrics = materialize_with_metrics(
        outgoing_links.unionByName(self_loops).withColumn(
            "salt", expr("pmod(hash(dst), salts)")
        ),
        "links",
        salts=F.max("salts"),
    )
    return links, metrics["salts"] or 0


def _error_bound(max_change: float, total_rank: float, damping: float) -> float:
    """Bound the remaining error of any score, given the last iteration's largest relative change.

    A later iteration changes a rank by at most that fraction of the rank. The change is also at most that
    fraction of the total, decaying by ``damping`` per iteration, and no rank is below ``1 - damping``.
    """
    undamped_steps = math.log(total_rank / (1 - damping)) / -math.log(damping)
    return max_change * (undamped_steps + 2 / (1 - damping))
