"""Link 64-bit fingerprints within a Hamming distance using a tree index in Gray code order.

Adjacent fingerprints in Gray order share most of their leading bits. The tree stores each bit
pattern once, in the highest node whose fingerprints all share it. A search accumulates the Hamming
distance as it descends and prunes a subtree as soon as the limit is exceeded (Tang et al., 2015).

The lower levels of the tree are range-partitioned across the cluster, and each range is indexed
and searched by the tasks that need it. Only the levels above the ranges are sent to every task.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import to_list_array, run_starts
from hirelake.operators.graph import lowest_connected
from hirelake.storage.scratch import materialize

CELL_SIZE = 1 << 18

# Maximum number of leaves (24 bytes each) in the top-level tree sent to every task.
_MAX_RANGES = 1 << 17
_FAN_OUT = 4
_PATHS_PER_BATCH = 1 << 15
_PROBES_AT_ONCE = 1 << 21


class Nodes(NamedTuple):
    """Tree nodes, each covering fingerprints that match ``pattern`` on the bits in ``mask``.

    ``last_rank`` is the highest Gray rank under each node.
    """

    mask: np.ndarray
    pattern: np.ndarray
    last_rank: np.ndarray


class GrayTree:
    """Tree index whose leaves are fingerprints or range summaries, sorted in Gray order."""

    def __init__(self, leaves: Nodes):
        self.levels: list[Nodes] = []
        mask, pattern, last_rank = leaves
        while len(mask) > 1:
            starts = np.arange(0, len(mask), _FAN_OUT)
            parent_pattern = np.bitwise_and.reduceat(pattern, starts)
            varying_bits = parent_pattern ^ np.bitwise_or.reduceat(pattern, starts)
            parent_mask = np.bitwise_and.reduceat(mask, starts) & ~varying_bits
            residual_mask = mask & ~np.repeat(parent_mask, _FAN_OUT)[: len(mask)]
            self.levels.append(Nodes(residual_mask, pattern, last_rank))
            mask = parent_mask
            pattern = parent_pattern
            last_rank = np.maximum.reduceat(last_rank, starts)
        self.levels.append(Nodes(mask, pattern, last_rank))

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "GrayTree":
        """Build an index from fingerprints that are already sorted by Gray rank."""
        return cls(
            Nodes(np.full(len(fingerprints), -1), fingerprints, gray_rank(fingerprints))
        )

    def search(
        self, probes: np.ndarray, distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, leaf) indices within the given Hamming distance.

        Only leaves that rank after the probe in Gray order are returned.
        """
        ranks = gray_rank(probes)
        zeros = np.zeros(len(probes), np.int64)
        stack = [
            (
                len(self.levels) - 1,
                np.arange(len(probes)),
                zeros,
                zeros.astype(np.uint8),
            )
        ]
        while stack:
            height, probe_idx, node_idx, distances = stack.pop()
            mask, pattern, last_rank = self.levels[height]
            diff_bits = probes[probe_idx] ^ pattern.take(node_idx, mode="clip")
            diff_bits &= mask.take(node_idx, mode="clip")
            distances = distances + np.bitwise_count(diff_bits.view(np.uint64))
            candidates = np.flatnonzero(
                (distances <= distance) & (node_idx < len(mask))
            )
            candidates = candidates[
                last_rank[node_idx[candidates]] > ranks[probe_idx[candidates]]
            ]
            for start in range(0, len(candidates), _PATHS_PER_BATCH):
                batch = candidates[start : start + _PATHS_PER_BATCH]
                if height == 0:
                    yield probe_idx[batch], node_idx[batch]
                    continue
                children = (
                    node_idx[batch, None] * _FAN_OUT + np.arange(_FAN_OUT)
                ).ravel()
                batch = np.repeat(batch, _FAN_OUT)
                stack.append((height - 1, probe_idx[batch], children, distances[batch]))


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's Gray code rank. Signed ranks are safe as the code is cyclic."""
    rank = fingerprints.view(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> shift)
    return rank.view(np.int64)


def link_fingerprints(
    rows: DataFrame, distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that link near-duplicate ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``distance``.
    Fingerprints are deduplicated before shuffling and ranges are balanced by count, so clusters of
    similar values cause no skew. No task indexes more than ``cell_size`` fingerprints at once.
    """
    ranked = (
        rows.select("fingerprint").distinct().withColumn("rank", F.col("fingerprint"))
    )
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        ranked = ranked.withColumn("rank", prefix_xor)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        max(parallelism, math.ceil(1.25 * rows.count() / cell_size)), _MAX_RANGES
    )
    ordered = ranked.repartitionByRange(n_ranges, "rank").sortWithinPartitions("rank")
    cells = materialize(
        ordered.mapInArrow(
            partial(_split_into_cells, cell_size),
            "members array<bigint>, ones bigint, any_ones bigint, last_rank bigint",
        ).withColumn("range", F.spark_partition_id())
    )
    ranges = cells.groupBy("range").agg(
        F.bitwise_not(F.bit_and("ones").bitwiseXOR(F.bit_or("any_ones"))),
        F.bit_and("ones"),
        F.max("last_rank"),
    )
    range_ids, *leaves = (
        column.to_numpy() for column in ranges.toArrow().sort_by("range").columns
    )
    probes = cells.select("members").mapInArrow(
        partial(_route_fingerprints, GrayTree(Nodes(*leaves)), range_ids, distance),
        "range int, probes array<bigint>",
    )
    joined = probes.join(cells.select("range", "members").hint("merge"), "range")
    return joined.mapInArrow(partial(_find_edges, distance), "a bigint, b bigint")


def _split_into_cells(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_cell(members: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "members": pa.array([members]),
                "ones": [np.bitwise_and.reduce(members)],
                "any_ones": [np.bitwise_or.reduce(members)],
                "last_rank": gray_rank(members[-1:]),
            }
        )

    buffer = np.empty(0, np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch["fingerprint"].to_numpy()])
        while len(buffer) >= size:
            yield build_cell(buffer[:size])
            buffer = buffer[size:]
    if len(buffer):
        yield build_cell(buffer)


def _route_fingerprints(
    top: GrayTree, numbers: np.ndarray, distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to the ranges that the top-level tree cannot prune."""

    def group_by_range(pairs: list[np.ndarray]) -> pa.RecordBatch:
        probes, leaves = np.hstack(pairs)
        order = np.argsort(leaves, kind="stable")
        starts = run_starts(leaves[order])
        probe_lists = to_list_array(probes[order], np.append(starts, len(order)))
        return pa.record_batch(
            {"range": numbers[leaves[order[starts]]], "probes": probe_lists}
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        for probe_idx, leaf_idx in top.search(members, distance):
            buffer.append(np.stack([members[probe_idx], leaf_idx]))
            if (n_buffered := n_buffered + len(leaf_idx)) >= _PROBES_AT_ONCE:
                yield group_by_range(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield group_by_range(buffer)


def _find_edges(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each cell and reduce each batch of matching pairs to one edge per fingerprint."""
    for batch in batches:
        for probe_list, cell in zip(batch["probes"], batch["members"], strict=True):
            probes = probe_list.values.to_numpy()
            members = cell.values.to_numpy()
            for probe_idx, leaf_idx in GrayTree.of(members).search(probes, distance):
                nodes, endpoints = np.unique(
                    [probes[probe_idx], members[leaf_idx]], return_inverse=True
                )
                roots = nodes[lowest_connected(len(nodes), *endpoints.reshape(2, -1))]
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )
