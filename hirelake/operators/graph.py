"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized in the shared scratch directory to truncate lineage, so query plans
stay small and losing an executor only requires recomputing the current iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import union_all
from hirelake.operators.joins import lookup_join
from hirelake.session import runs_on_executors
from hirelake.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected ``component`` ID to each ``node`` in the bigint edge list ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the lowest-hash node reachable within any single batch of edges. This shrinks the graph
    regardless of topology, without collecting a node's neighbours in one partition.
    """
    edges = materialize(
        edges.filter(F.col("a") != F.col("b")).sortWithinPartitions("b")
    )
    merge_maps: list[DataFrame] = []
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(materialize(_find_merge_targets(edges, seed=len(merge_maps))))
        edges = materialize(_contract_edges(edges, merge_maps[-1]))

    # Propagate IDs back through the merges. A merged node with no edges left is a complete component.
    components = merge_maps.pop().withColumnRenamed("into", "component")
    for merge_map in reversed(merge_maps):
        joined = lookup_join(
            merge_map, components.withColumnRenamed("node", "into"), ["into"]
        )
        components = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return materialize(components) if merge_maps else components


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and depth (``steps``) in a forest of ``(node, parent)`` edges.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes and
    removes those that have reached their root from the working set.
    """
    unresolved = parents.select("node", F.col("parent").alias("root")).withColumns(
        {"steps": F.lit(1), "arrived": F.lit(False)}
    )
    resolved: list[DataFrame] = []
    while not resolved or not unresolved.isEmpty():
        ancestors = union_all([unresolved, *resolved]).select(
            F.col("node").alias("root"),
            F.struct("root", "steps", "arrived").alias("above"),
        )
        updated = materialize(
            lookup_join(unresolved, ancestors, ["root"]).select(
                "node",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("steps") + F.zeroifnull("above.steps")).alias("steps"),
                F.coalesce("above.arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved.append(updated.filter("arrived"))
        unresolved = updated.filter(~F.col("arrived"))
    return union_all(resolved).drop("arrived")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    return (
        edges.select(
            "a", "b", hash_node("a").alias("a_draw"), hash_node("b").alias("b_draw")
        )
        .mapInArrow(_union_find_batches, "node bigint, into bigint")
        .groupBy("node")
        .agg(F.min_by("into", hash_node("into")).alias("into"))
    )


@runs_on_executors
def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch independently, with nodes indexed in hash order."""
    for batch in batches:
        endpoints, hashes = np.concatenate(
            [column.to_numpy() for column in batch.columns]
        ).reshape(2, -1)
        nodes, first_idx, inverse_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_idx])
        nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[inverse_idx].reshape(
            2, -1
        )
        yield pa.record_batch(
            {"node": nodes, "into": nodes[lowest_connected(len(nodes), a, b)]}
        )


@runs_on_executors
def lowest_connected(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, for nodes 0 to ``size - 1``."""
    root = np.arange(size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, merge_map.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.withColumn(endpoint, F.col("into")).drop("into")
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()
