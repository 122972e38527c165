"""Evenly spaced point-in-time snapshots of each key's state, computed in one pass over its history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripeness.functions.times import to_micros


@dataclass(frozen=True)
class SnapshotGrid:
    """Zero-indexed snapshot times, evenly spaced from `start` to `end` and floored to the microsecond."""

    start: datetime
    end: datetime
    instants: int

    def instant(self, index_col: str) -> Column:
        """Return the timestamp for the snapshot index in `index_col`."""
        start_us = to_micros(self.start)
        span_us = to_micros(self.end - self.start)
        return F.expr(
            f"timestamp_micros({start_us}L + {index_col} * {span_us}L div {self.instants - 1})"
        )

    def first_at_or_after(self, timestamp_col: str) -> Column:
        """Return the index of the first snapshot at or after `timestamp_col`, or `instants` if there is none."""
        start_us = to_micros(self.start)
        span_us = to_micros(self.end - self.start)
        offset_sql = f"least(greatest(unix_micros({timestamp_col}) - {start_us}L, 0), {span_us + 1}L)"
        return F.expr(
            f"int(({offset_sql} * {self.instants - 1} + {span_us - 1}L) div {span_us}L)"
        )


def get_max_state_as_of(
    history_df: DataFrame, keys: Sequence[str], state: Column, grid: SnapshotGrid
) -> DataFrame:
    """Return the maximum `state` per key and snapshot `k`, over rows with `published_at` at or before the snapshot.

    As in an outer join, a key that first appears after the last snapshot keeps one row, with a null `k`.
    The history is pre-aggregated to at most one row per key and snapshot, so the forward-fill window stays
    small regardless of the history's length.
    """
    window = Window.partitionBy(*keys).orderBy("since")
    changes_df = history_df.groupBy(
        *keys, grid.first_at_or_after("published_at").alias("since")
    ).agg(F.max(state).alias("state"))
    periods_df = changes_df.select(
        *keys,
        "since",
        F.lead("since", 1, grid.instants).over(window).alias("until"),
        F.max("state").over(window).alias("state"),
        F.row_number().over(window).alias("period"),
    )
    return periods_df.filter("since < until OR period = 1").selectExpr(
        *keys,
        "explode_outer(if(since < until, sequence(since, until - 1), NULL)) AS k",
        "state",
    )
