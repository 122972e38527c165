"""Finding the keys that hold too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.operators.grouping import union_all
from ripeness.operators.scratch import CountedFrame, checkpoint, store

MAX_GROUP_ROWS_SETTING = "spark.ripeness.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

_SAMPLE_SIZE_AT_THRESHOLD = 400
_COPIES_PER_CHUNK = 4096
_FULL_GROUPS_PER_TASK = 10


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Count rows now, and return the number of tasks that should share them.

    That is the session's number of shuffle partitions, raised or lowered until a task gets between one and ten
    times the configured rows of a group. A task's memory then no longer grows with the table.
    """
    spark = rows.sparkSession
    most = max(ceil(rows.count() / max_group_rows(spark)), 1)
    return max(
        min(get_shuffle_partitions(spark), most), ceil(most / _FULL_GROUPS_PER_TASK)
    )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Measure the groups now, and return the keys of the oversized ones, or None if there are none.

    A group is oversized if it exceeds both the configured number of rows and a task's even share of all
    rows, so there are fewer of them than tasks and the list can be broadcast. Sizes are estimated, which costs
    a scan but hardly any shuffle. The answer only decides how work is spread and never changes a result.
    """
    spark = rows.sparkSession
    limit = max_group_rows(spark)
    fraction = min(_SAMPLE_SIZE_AT_THRESHOLD / limit, 1.0)
    sizes = (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.expr(f"count(*) / {fraction}D AS size"))
    )
    largest = checkpoint(sizes.filter(f"size > {limit}"))
    if largest.isEmpty():
        return None
    oversized = largest.filter(
        f"size > {rows.count() // get_shuffle_partitions(spark)}"
    ).select(*keys)
    return None if oversized.isEmpty() else oversized


def find_skewed_join_keys(
    releases: DataFrame, requests: DataFrame, keys: Sequence[str], weight: str = "1"
) -> CountedFrame:
    """The keys whose requests, or whose pairs of releases, exceed the configured number of rows.

    For any other key, one task can compare each request with each release in bounded time and memory.
    Each row of `requests` counts `weight` times.
    """
    both = union_all(
        [
            releases.selectExpr(*keys, "1 AS release"),
            requests.selectExpr(*keys, f"{weight} AS request"),
        ]
    )
    sizes = both.groupBy(*keys).agg(
        F.count("release").alias("releases"), F.sum("request").alias("requests")
    )
    is_large = f"requests > 0 AND greatest(pow(releases, 2), requests) > {max_group_rows(releases.sparkSession)}"
    return store(sizes.filter(is_large).select(*keys))


def replicate_rows(rows: DataFrame, spread: bool) -> DataFrame:
    """Repeat each row `copies` times, in chunks. With `spread`, one row's chunks go to different tasks."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK})) AS done"
    )
    if spread:
        chunks = chunks.repartition(
            get_shuffle_partitions(rows.sparkSession), *chunks.columns
        )
    repeated = chunks.selectExpr(
        "*", f"explode(sequence(1, least(copies - done, {_COPIES_PER_CHUNK}))) AS copy"
    )
    return repeated.selectExpr("* EXCEPT (copies, done, copy)")
