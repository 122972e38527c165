"""Hamming distance self-join of 64-bit fingerprints using a binary trie.

Nodes of equal depth are traversed in pairs. Each pair tracks the Hamming distance between its two prefixes and is
pruned as soon as that exceeds the threshold, so exactly the pairs within the threshold reach the leaves.

Spark traverses the top of the trie, four bits per step, until both nodes of a pair are small enough for a task. Dense
regions are traversed deeper, so no task holds more than two small nodes at a time. Tasks finish the traversal bit by
bit. At depth `d` and distance 2, a node is replicated to `1 + d(d + 1)/2` pairs; `d` is logarithmic in the input size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.llm.arrays import lengths_to_offsets
from ripeness.llm.workers import Batches, map_batches
from ripeness.operators.grouping import union_all
from ripeness.operators.scratch import CountedFrame, checkpoint, store
from ripeness.operators.skew import get_shuffle_partitions

MAX_NODE_SIZE = 1 << 15

_BITS = 64
_BITS_PER_STEP = 4
_MAX_PAIRS_PER_BATCH = 1 << 15
_EDGE_SCHEMA = pa.schema([("src", pa.int64()), ("dst", pa.int64())])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = MAX_NODE_SIZE
) -> DataFrame:
    """Return (`src`, `dst`) edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and have distinct values in its `fingerprint` column. Tasks find every pair but
    emit only a spanning forest of their matches, which avoids quadratic output for dense clusters.
    """
    if max_distance < 0 or max_node_size < 1:
        raise ValueError(
            "the distance must not be negative, and a node must hold at least one fingerprint"
        )
    spark = fingerprints.sparkSession
    pending_pairs = spark.range(1, numPartitions=1).selectExpr(
        "0L AS one", "0L AS other", "0 AS errors"
    )
    small_pair_dfs = []
    for depth in range(_BITS_PER_STEP, _BITS + 1, _BITS_PER_STEP):
        members = fingerprints.selectExpr(
            "fingerprint", f"shiftrightunsigned(fingerprint, {_BITS - depth}) AS node"
        )
        nodes = store(
            members.groupBy("node").agg(
                F.expr(f"count(*) <= {max_node_size} AS is_small")
            )
        )
        pairs = checkpoint(_expand_child_pairs(pending_pairs, nodes, max_distance))
        n_small, n_pending = pairs.selectExpr(
            "count_if(are_small)", "count_if(NOT are_small)"
        ).first()
        if n_small or not n_pending:
            small_pair_dfs.append(
                _join_members(pairs.filter("are_small"), members, nodes)
            )
        if not n_pending:
            break
        pending_pairs = pairs.filter("NOT are_small").repartition(
            get_shuffle_partitions(spark), "one", "other"
        )
        if n_small:
            pending_nodes = store(
                pending_pairs.selectExpr(
                    "explode(array(one, other)) AS node"
                ).distinct()
            )
            fingerprints = checkpoint(
                members.join(pending_nodes.join_side, "node", "left_semi").select(
                    "fingerprint"
                )
            )

    def build_edge_batches(batches: Batches) -> Batches:
        for batch in batches:
            for left, right, distance in zip(
                batch["one_members"],
                batch["other_members"],
                batch["errors"].to_pylist(),
            ):
                subtries = [
                    np.sort(node.values.to_numpy().view(np.uint64))
                    for node in (left, right)
                ]
                yield pa.record_batch(
                    _build_spanning_forest(
                        subtries[: 1 + (distance > 0)], max_distance
                    ),
                    schema=_EDGE_SCHEMA,
                )

    return map_batches(union_all(small_pair_dfs), build_edge_batches, _EDGE_SCHEMA)


def _expand_child_pairs(
    pairs: DataFrame, children: CountedFrame, max_distance: int
) -> DataFrame:
    """Return pairs of existing child nodes within `max_distance`, skipping symmetric duplicates from self-pairs."""
    branch_expr = f"explode(sequence(0, {(1 << _BITS_PER_STEP) - 1}))"
    child_pairs = (
        pairs.selectExpr("one", "other", "errors", f"{branch_expr} AS one_branch")
        .selectExpr("*", f"{branch_expr} AS other_branch")
        .filter("errors > 0 OR one_branch <= other_branch")
        .selectExpr(
            f"shiftleft(one, {_BITS_PER_STEP}) | one_branch AS one",
            f"shiftleft(other, {_BITS_PER_STEP}) | other_branch AS other",
            "errors + bit_count(one_branch ^ other_branch) AS errors",
        )
        .filter(f"errors <= {max_distance}")
    )
    for side in ("one", "other"):
        child_pairs = child_pairs.join(
            children.join_side.selectExpr(
                f"node AS {side}", f"is_small AS {side}_is_small"
            ),
            side,
        )
    return child_pairs.selectExpr(
        "one", "other", "errors", "one_is_small AND other_is_small AS are_small"
    )


def _join_members(
    pairs: DataFrame, members: DataFrame, nodes: CountedFrame
) -> DataFrame:
    """Join each pair to the fingerprints of both its nodes.

    Pairs are compute-heavy for their size in bytes, so the partition count is fixed rather than left to AQE.
    """
    n_partitions = get_shuffle_partitions(pairs.sparkSession)
    small_node_members = members.join(
        nodes.join_side.filter("is_small"), "node", "left_semi"
    )
    members_by_node = (
        small_node_members.repartition(n_partitions, "node")
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    # Swap the sides of half the pairs to reduce skew; otherwise all pairs with the last node would land in one task.
    should_swap = "hash(one, other) % 2 = 0"
    pairs = pairs.selectExpr(
        f"if({should_swap}, other, one) AS one",
        f"if({should_swap}, one, other) AS other",
        "errors",
    )
    for side in ("one", "other"):
        pairs = pairs.repartition(n_partitions, side).join(
            members_by_node.toDF(side, f"{side}_members").hint("merge"), side
        )
    return pairs.select("one_members", "other_members", "errors")


def find_pairs_within_distance(
    subtries: list[np.ndarray], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs within `max_distance` in one sorted array or between two, as indices into their concatenation.

    A node is a range of a sorted array, split into its two children where the next bit changes from 0 to 1.
    Pairs are traversed depth-first in batches of bounded size.
    """
    values = np.concatenate(subtries)

    @cache
    def get_cumulative_zeros(bit: int) -> np.ndarray:
        return lengths_to_offsets(values >> bit & 1 == 0).astype(np.int32)

    root = [0, len(subtries[0]), len(values) - len(subtries[-1]), len(values), 0]
    stack = [(_BITS - 1, np.array(root, np.int32)[:, None])]
    while stack:
        bit, pairs = stack.pop()
        # When both nodes hold a single fingerprint, compute their distance directly instead of descending further.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _descend(
                pairs.compress(~is_leaf_pair, axis=1),
                get_cumulative_zeros(bit),
                max_distance,
            )
            for start in range(0, children.shape[1], _MAX_PAIRS_PER_BATCH):
                stack.append(
                    (bit - 1, children[:, start : start + _MAX_PAIRS_PER_BATCH])
                )


def _descend(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand each node pair by one bit and return the child pairs within `max_distance`.

    The rows of `pairs` are the left start, left stop, right start, right stop and prefix Hamming distance.
    """

    def split_node(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = start + cumulative_zeros[stop] - cumulative_zeros[start]
        return [(start, split_index), (split_index, stop)]

    left_ranges = split_node(pairs[0], pairs[1])
    right_ranges = split_node(pairs[2], pairs[3])
    children = []
    for left_bit, (left_start, left_stop) in enumerate(left_ranges):
        for right_bit, (right_start, right_stop) in enumerate(right_ranges):
            distances = pairs[4] + (left_bit ^ right_bit)
            is_valid = (
                (left_start < left_stop)
                & (right_start < right_stop)
                & (left_start <= right_start)
                & (distances <= max_distance)
            )
            children.append(
                np.stack(
                    [left_start, left_stop, right_start, right_stop, distances]
                ).compress(is_valid, axis=1)
            )
    return np.concatenate(children, axis=1)


def _build_spanning_forest(
    subtries: list[np.ndarray], max_distance: int
) -> list[np.ndarray]:
    """Run union-find on the matching pairs and return each non-root fingerprint with its root (lowest index)."""
    values = np.concatenate(subtries).view(np.int64)
    roots = np.arange(len(values))
    for left, right in find_pairs_within_distance(subtries, max_distance):
        while ((left := roots[left]) != (right := roots[right])).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    has_parent = roots != np.arange(len(values))
    return [values[has_parent], values[roots[has_parent]]]
