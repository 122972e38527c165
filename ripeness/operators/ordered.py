"""Skew-tolerant running aggregates over ordered groups.

A window function sorts each group in a single task. `OrderedGroups` does the same for non-skewed groups, but
range-partitions a skewed group into consecutive slices. Each slice is aggregated in its own task and then
combined with the totals of the preceding slices, which gives exactly the same result as the window function.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ripeness.operators.scratch import checkpoint
from ripeness.operators.skew import (
    max_group_rows,
    find_skewed_keys,
    get_shuffle_partitions,
)

_GROUP = "_group"
_SLICE = "_slice"


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate from the first row of a group through the current row; null if the frame has no values."""

    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    last_row: int = Window.currentRow

    def before(self) -> RunningAggregate:
        """Return the same aggregate over the preceding rows only."""
        return replace(self, last_row=-1)

    def overall(self) -> RunningAggregate:
        """Return the same aggregate over the whole group."""
        return replace(self, last_row=Window.unboundedFollowing)

    @property
    def is_overall(self) -> bool:
        return self.last_row == Window.unboundedFollowing

    def over(self, window: WindowSpec) -> Column:
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.sum, _null_safe_add, value)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value)


def row_number() -> RunningAggregate:
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, split into groups that a single task can sort and skewed groups that need range partitioning."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    sliced_by: tuple[str, ...] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    ) -> OrderedGroups:
        """Materialize `df` and detect skewed groups. For wide rows, detection is faster with `scratch_table`."""
        materialized_df = materialize(df)
        fits_one_task = materialized_df.count() <= max_group_rows(df.sparkSession)
        return cls.given(
            materialized_df,
            keys,
            None if fits_one_task else find_skewed_keys(materialized_df, keys),
        )

    @classmethod
    def given(
        cls, df: DataFrame, keys: Sequence[str], skewed_keys_df: DataFrame | None
    ) -> OrderedGroups:
        """Split `df` using the result of `find_skewed_keys`, which may come from a cheaper superset of the rows."""
        if skewed_keys_df is None:
            return cls(tuple(keys), df)
        group_key = F.struct(*keys).alias(_GROUP)
        keyed_df = df.select("*", group_key)
        broadcast_keys_df = F.broadcast(skewed_keys_df.select(group_key))
        return cls(
            tuple(keys),
            keyed_df.join(broadcast_keys_df, _GROUP, "left_anti").drop(_GROUP),
            keyed_df.join(broadcast_keys_df, _GROUP, "left_semi"),
        )

    def aggregate_within(
        self, aggregation: Callable[[DataFrame], DataFrame]
    ) -> OrderedGroups:
        """Aggregate by a superset of the keys. For non-skewed groups, later scans reuse the same shuffle."""
        non_skewed_df = aggregation(self.ordinary.repartition(*self.keys))
        if self.oversized is None:
            return OrderedGroups(self.keys, non_skewed_df)
        skewed_df = aggregation(self.oversized).withColumn(_GROUP, F.struct(*self.keys))
        return OrderedGroups(self.keys, non_skewed_df, skewed_df)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add row-level derived columns, such as the sort keys for a later scan."""
        skewed_df = (
            None if self.oversized is None else self.oversized.withColumns(columns)
        )
        return replace(
            self, ordinary=self.ordinary.withColumns(columns), oversized=skewed_df
        )

    def scan(
        self, order_by: Sequence[str], **columns: RunningAggregate
    ) -> OrderedGroups:
        """Add running aggregates, sorting by `order_by` ascending. The order of tied rows is nondeterministic."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        non_skewed_df = self.ordinary.withColumns(
            {name: agg.over(window) for name, agg in columns.items()}
        )
        if self.oversized is None:
            return replace(self, ordinary=non_skewed_df)
        if self.sliced_by and self.sliced_by == tuple(order_by[: len(self.sliced_by)]):
            return replace(
                self,
                ordinary=non_skewed_df,
                oversized=_aggregate_slices(self.oversized, order_by, columns),
            )
        sliced_df = _range_partition(self.oversized, order_by)
        return OrderedGroups(
            self.keys,
            non_skewed_df,
            _aggregate_slices(sliced_df, order_by, columns),
            tuple(order_by),
        )

    def rows(self) -> DataFrame:
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized.drop(_GROUP, _SLICE))


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into slices. Boundaries are sampled, so checkpoint to keep them stable across reads."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), _GROUP, *order_by
    )
    return checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))


def _aggregate_slices(
    df: DataFrame, order_by: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    slice_window = Window.partitionBy(_SLICE, _GROUP).orderBy(*order_by)
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)

    slice_totals = []
    carry_cols = {}
    local_cols = {}
    combined_cols = {}
    for name, agg in columns.items():
        carry_name = f"_carried_{name}"
        totals_agg = replace(agg, value=carry_name)
        slice_totals.append(agg.fold(agg.value).alias(carry_name))
        carry_cols[carry_name] = (
            totals_agg if agg.is_overall else totals_agg.before()
        ).over(group_window)
        local_cols[name] = agg.over(slice_window)
        combined_cols[name] = (
            F.col(carry_name)
            if agg.is_overall
            else agg.combine(F.col(carry_name), F.col(name))
        )

    # Slices are consecutive, so this has at most one row per shuffle partition plus one per group.
    carry_df = df.groupBy(_SLICE, _GROUP).agg(*slice_totals).withColumns(carry_cols)
    partitioned_df = df.repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
    joined_df = partitioned_df.withColumns(local_cols).join(
        F.broadcast(carry_df), [_SLICE, _GROUP]
    )
    return joined_df.withColumns(combined_cols).drop(*carry_cols)
