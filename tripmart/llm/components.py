"""Connected components of a link table, by local forests and alternating star contraction.

Each task first joins the links it holds, so that only one link for each node goes on. Links that
lie in several tasks are then contracted by grouped minimums and joins, where a node with very many
links costs one row per task before the shuffle. Each pass is checkpointed, since lineage would
double with every pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed

# Links that one task joins at a time; bounds its memory.
EDGES_PER_TASK = 100_000


def _smallest(parents: dict, node):
    """The smallest node that ``node`` is joined to; shortens the way there."""
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _forest(edges: DataFrame, most_edges: int) -> DataFrame:
    """Link every node to the smallest node that the links of the same task join it to."""
    columns = edges.columns

    def links(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
        pairs = [(node, _smallest(parents, node)) for node in parents]
        pairs = [(node, least) for node, least in pairs if node != least]
        return pa.RecordBatch.from_arrays(
            [pa.array([pair[i] for pair in pairs], schema.types[i]) for i in (0, 1)], columns)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for high, low in zip(*(column.to_pylist() for column in batch.columns)):
                a = _smallest(parents, high) if high in parents else parents.setdefault(high, high)
                b = _smallest(parents, low) if low in parents else parents.setdefault(low, low)
                parents[max(a, b)] = min(a, b)
                if len(parents) > 2 * most_edges:
                    yield links(parents, schema)
                    parents = {}
        if parents:
            yield links(parents, schema)

    return edges.mapInArrow(join, edges.schema)


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    )


def _flatten(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
    return moved.union(least).toDF("high", "low").distinct()


def connected_components(links: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; order within a pair, repeated pairs, links
    of a node to itself and nulls do not matter. Nodes without links to others have no row.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = checkpointed(_forest(pairs, edges_per_task))
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("node", "component")
        seen = state
        # A checkpoint keeps as many partitions as its shuffle had; few links need few tasks and files.
        tasks = state[0] // edges_per_task + 1
        joined = _forest(edges.coalesce(tasks), edges_per_task)
        if tasks == 1:
            # One task held every link that was left, so nothing remains to contract.
            return checkpointed(joined).toDF("node", "component")
        edges = checkpointed(_flatten(_towards_minimum(checkpointed(joined))))
