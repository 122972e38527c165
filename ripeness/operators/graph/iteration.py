"""Shared graph helpers for message passing and accumulating rows across iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripeness.operators.scratch import CountedFrame, checkpoint

_MAX_UNION_PARTS = 16


def follow(
    links: CountedFrame, messages: CountedFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Send each node's messages along its outgoing edges, replacing `node` with the destination."""
    if messages.count <= links.count:
        messages_df = messages.join_side
        edges_df = links.rows
    else:
        messages_df = messages.rows
        edges_df = links.join_side
    joined = messages_df.withColumnRenamed("node", "src").join(
        edges_df, ["src", *also_on]
    )
    return joined.selectExpr("dst AS node", "* EXCEPT (src, dst)")


class UnionBuffer:
    """A union of rows accumulated across iterations, checkpointed periodically to keep the query plan short."""

    def __init__(self, initial_df: DataFrame):
        self.rows = initial_df
        self._parts = 1

    def add(self, df: DataFrame) -> None:
        self.rows = self.rows.unionByName(df)
        self._parts += 1
        if self._parts % _MAX_UNION_PARTS == 0:
            self.rows = checkpoint(self.rows.hint("rebalance"))
