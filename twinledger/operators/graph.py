"""Connected components of a graph of any size and shape.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration merges every node into a nearby node with a low hash,
which removes a constant fraction of the nodes on average, even in a path graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from twinledger.operators.joins import lookup_join
from twinledger.sources.scratch import Scratch

# Reusing a salt lets a hub that merged into its lowest-hash neighbour absorb the rest in the next iteration.
_PASSES_PER_SALT = 3
_LINKS_PER_TASK = 200_000


def connected_components(edges: DataFrame, output_scratch: Scratch) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with the `label` of its connected component.

    The label is one of the component's nodes. The result is staged in `output_scratch`.
    """
    with Scratch(edges.sparkSession) as scratch:
        (edges, edge_count), merges = scratch.stage_measured(edges, F.count("*")), []
        for iteration in count():
            # The graph shrinks quickly, so avoid launching one task per shuffle partition in every iteration.
            num_partitions = max(
                edges.sparkSession.sparkContext.defaultParallelism,
                edge_count // _LINKS_PER_TASK,
            )
            targets = scratch.stage(
                _merge_targets(edges, iteration // _PASSES_PER_SALT, num_partitions)
            )
            merges.append((targets, num_partitions))
            edges, edge_count = scratch.stage_measured(
                _contract_edges(edges, targets, num_partitions), F.count("*")
            )
            if not edge_count:
                break

        # Mappings from later iterations are smaller, so compose them first.
        labels, _ = merges.pop()
        for previous_labels, num_partitions in reversed(merges):
            labels = _propagate_labels(previous_labels, labels).coalesce(num_partitions)
        return output_scratch.stage(labels)


def _merge_targets(edges: DataFrame, salt: int, num_partitions: int) -> DataFrame:
    """Find each node's merge target in two hops, each to the lowest-hash node among a node and its neighbours."""
    min_hash_endpoint = expr(f"if(xxhash64(a, {salt}) < xxhash64(b, {salt}), a, b)")
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("candidate")
    )
    label = expr(f"min_by(candidate, xxhash64(candidate, {salt})) AS label")
    one_hop_labels = endpoints.groupBy("node").agg(label).coalesce(num_partitions)
    return _propagate_labels(one_hop_labels, one_hop_labels).coalesce(num_partitions)


def _propagate_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    joined = lookup_join(labels, next_labels.toDF("label", "onward"), ["label"], "left")
    return joined.selectExpr("node", "coalesce(onward, label) AS label")


def _contract_edges(
    edges: DataFrame, labels: DataFrame, num_partitions: int
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint], "left"
        ).coalesce(num_partitions)
    contracted = edges.filter("NOT (new_a <=> new_b)").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return contracted.distinct().coalesce(num_partitions)
