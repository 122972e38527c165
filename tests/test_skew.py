"""Tests for the operators that mitigate data skew by splitting a hot key across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ripeness.operators.joins import lookup_join
from ripeness.operators.ordered import (
    OrderedGroups,
    row_number,
    running_max,
    running_min,
    running_sum,
)
from ripeness.operators.skew import replicate_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_skew_join_session,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def skewed(strained_spark):
    """Return a DataFrame where a third of the rows have key 0, a third have a null key and the rest form small groups."""
    return strained_spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 200 + 1 END AS key",
        "xxhash64(id) AS position",
        "id",
        "nullif(id * 7 % 13 - 6, 0) AS value",
    )


def test_sliced_scans_match_native_window_functions(skewed):
    scanned = (
        OrderedGroups.of(skewed, ["key"])
        .scan(["position"], place=row_number(), peak=running_max("value").before())
        .scan(
            ["position"],
            total=running_sum("value").overall(),
            places=running_sum("place"),
        )
        .scan(["id"], low=running_min("value"))
    )
    position_window = Window.partitionBy("key").orderBy("position")
    expected = skewed.withColumns(
        {
            "place": F.row_number().over(position_window),
            "peak": F.max("value").over(
                position_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "total": F.sum("value").over(Window.partitionBy("key")),
            "places": F.expr("place * (place + 1) div 2"),
            "low": F.min("value").over(Window.partitionBy("key").orderBy("id")),
        }
    )
    assert_same_rows(scanned.rows(), expected)


def test_oversized_group_is_split_across_partitions(skewed):
    scanned = (
        OrderedGroups.of(skewed.fillna(0, ["key"]), ["key"])
        .scan(["position"], place=row_number())
        .rows()
    )
    partition_counts = (
        scanned.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert partition_counts.count() > 1


def test_small_groups_are_not_sliced(spark):
    assert (
        OrderedGroups.of(
            spark.range(900).selectExpr("id % 3 AS key"), ["key"]
        ).oversized
        is None
    )


def test_replicate_rows_spreads_copies_across_partitions(spark):
    replicated = replicate_rows(
        make_df(spark, [("flood", 100_001), ("plain", 1)], "key string, copies long"),
        spread=True,
    )
    assert to_sorted_tuples(replicated.groupBy("key").count()) == [
        ("flood", 100_001),
        ("plain", 1),
    ]
    assert (
        max(
            size
            for _, size in to_sorted_tuples(
                replicated.groupBy(F.spark_partition_id()).count()
            )
        )
        < 60_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, how):
    session = make_skew_join_session(spark)
    fact_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = session.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()

    joined_df = lookup_join(fact_df, lookup_df, ["key"], how)
    aggregated_df = joined_df.groupBy("key").agg(
        F.count("*").alias("facts"), *map(F.max, joined_df.columns)
    )

    assert sum(row.facts for row in aggregated_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(aggregated_df)
