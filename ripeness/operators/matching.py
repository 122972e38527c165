"""Match version ranges against releases without joining every requirement to every release.

A popular package has many dependents and many releases, so joining the two is quadratic. These operators
instead sort both into one sequence per package and derive the matches from running aggregates.

Release rows have the key columns and `release`, a struct whose first field is the version's sort key,
`position`, and which also contains `published_at`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.functions.ranges import (
    contains_version,
    format_upper_bound_sql,
    format_lower_bound_sql,
)
from ripeness.operators.grouping import union_all
from ripeness.operators.joins import count_keys, lookup_join, salted_lookup_join
from ripeness.operators.ordered import OrderedGroups, running_max, running_sum
from ripeness.operators.requirements import with_ranges
from ripeness.operators.scratch import checkpoint, scratch_table, store
from ripeness.operators.skew import find_skewed_join_keys

_REQUIREMENT_KEY = ["requirement", "ecosystem"]


@dataclass(frozen=True)
class VersionIndex:
    """Each package's releases and the upper bounds of its requirement intervals, in version order.

    For each row, `place` is the running release count and `top` is the highest release so far; `releases` and
    `highest` are the same aggregates over the whole package.
    """

    keys: Sequence[str]
    rows: DataFrame

    @classmethod
    def of(
        cls, releases: DataFrame, requirements: DataFrame, keys: Sequence[str]
    ) -> VersionIndex:
        """Build an index from releases and distinct rows of (keys, `requirement`, `ranges`)."""
        upper_bounds = requirements.selectExpr(
            *keys, "requirement", "inline(ranges) AS (lo, position)"
        )
        merged = union_all(
            [releases.select(*keys, "release", "release.position"), upper_bounds]
        )
        release_count = running_sum(F.expr("int(release IS NOT NULL)"))
        max_release = running_max("release")
        scanned = OrderedGroups.of(merged, keys).scan(
            ["position"],
            place=release_count,
            top=max_release,
            releases=release_count.overall(),
            highest=max_release.overall(),
        )
        return cls(keys, scanned.rows())

    @property
    def satisfied_intervals(self) -> DataFrame:
        """The requirement intervals that contain a release; `top` is the highest release in each."""
        return self.rows.filter("top.position > lo").withColumnRenamed("position", "hi")

    @property
    def placed_releases(self) -> DataFrame:
        return self.rows.filter("release IS NOT NULL").select(
            *self.keys, "release", "place", "releases"
        )


def join_highest_release_as_of(
    probes: DataFrame, releases: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """As-of join each probe row to the highest release for its keys published at or before its `published_at`."""
    # Releases sort first on timestamp ties. Probes are hashed so that even those sharing a timestamp can be split up.
    merged = union_all(
        [
            probes.selectExpr("*", "hash(*) AS probe"),
            releases.selectExpr(*keys, "release", "release.published_at"),
        ]
    )
    timelines = OrderedGroups.of(merged, keys, scratch_table)
    scanned = timelines.scan(
        ["published_at", "probe"], **{output_col: running_max("release")}
    )
    return scanned.rows().filter("probe IS NOT NULL").drop("probe", "release")


def resolve_requirements(
    edges: DataFrame,
    releases: DataFrame,
    keys: Sequence[str],
    requirement_source: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate edges and add the highest release (`newest`) and highest match (`resolved`) as of `published_at`.

    Packages with a short release history and edges that fit in one task take one shuffle; others need a `VersionIndex`.
    Requirements are read from `requirement_source`, as are key counts unless `key_source` is given. Each source is
    a superset of the edges that is cheap to read, or its `count_keys` result.
    """
    ranges = store(with_ranges(count_keys(requirement_source, _REQUIREMENT_KEY)))
    key_counts = count_keys(
        requirement_source if key_source is None else key_source, keys
    ).toDF(*keys, "uses")
    skewed_keys = find_skewed_join_keys(releases, key_counts, keys, weight="uses")
    edges = scratch_table(edges) if skewed_keys.count else edges

    def join_skewed_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(skewed_keys.join_side, list(keys), how)

    def deduplicate_and_join_ranges(df: DataFrame) -> DataFrame:
        return salted_lookup_join(df.distinct(), ranges, _REQUIREMENT_KEY, keys)

    non_skewed_edges = deduplicate_and_join_ranges(
        join_skewed_keys(edges, "left_anti").repartition(*keys)
    )
    resolved = _resolve_by_linear_scan(
        non_skewed_edges, join_skewed_keys(releases, "left_anti"), keys
    )
    if not skewed_keys.count:
        return resolved
    edges = scratch_table(join_skewed_keys(edges, "left_semi"))
    releases = checkpoint(join_skewed_keys(releases, "left_semi"))
    index = VersionIndex.of(
        releases, deduplicate_and_join_ranges(edges.select(*keys, "requirement")), keys
    )
    return resolved.unionByName(_resolve_with_index(edges.distinct(), releases, index))


def _resolve_by_linear_scan(
    edges: DataFrame, releases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Resolve edges that have `ranges` by scanning their package's releases in descending version order."""
    history = F.sort_array(F.collect_list("release"), asc=False).alias("history")
    histories = releases.repartition(*keys).groupBy(*keys).agg(history)
    published = F.filter(
        "history", lambda release: release["published_at"] <= F.col("published_at")
    )
    matching = F.filter(
        "out", lambda release: contains_version("ranges", release["position"])
    )
    return (
        edges.join(histories.hint("merge"), list(keys), "left")
        .withColumn("out", published)
        .withColumns({"newest": F.get("out", 0), "resolved": F.get(matching, 0)})
        .drop("history", "out", "ranges")
    )


def _resolve_with_index(
    edges: DataFrame, releases: DataFrame, index: VersionIndex
) -> DataFrame:
    """Resolve distinct edges for packages of any size.

    Select the highest satisfied interval that starts below the newest release. `resolved` is the newest
    release if the interval contains it, or otherwise the interval's highest release if already published.
    An edge only needs a search when that highest release is a backport published after the edge.
    """
    intervals = index.satisfied_intervals.groupBy(*index.keys, "requirement").agg(
        F.expr("sort_array(collect_list(struct(lo, hi, place, top))) AS intervals")
    )
    with_newest = join_highest_release_as_of(edges, releases, index.keys, "newest")
    first_pass = (
        lookup_join(with_newest, intervals, [*index.keys, "requirement"], "left")
        .withColumn(
            "admits_newest", contains_version("intervals", F.col("newest.position"))
        )
        .selectExpr(
            "*",
            "try_element_at(filter(intervals, i -> i.lo < newest.position), -1) AS nearest",
        )
        .selectExpr(
            *with_newest.columns,
            """CASE WHEN admits_newest THEN newest
                    WHEN nearest.top.published_at <= published_at THEN nearest.top END AS resolved""",
            "if(resolved IS NULL AND nearest IS NOT NULL, intervals, NULL) AS to_search",
        )
    )
    staged = scratch_table(first_pass)
    completed = staged.filter("to_search IS NULL").drop("to_search")
    pending = staged.filter("to_search IS NOT NULL")
    return completed.unionByName(_search_intervals(pending, with_newest.columns, index))


def _search_intervals(
    edges: DataFrame, edge_columns: Sequence[str], index: VersionIndex
) -> DataFrame:
    """Resolve edges by searching the intervals in `to_search`, using a logarithmic number of rows per interval.

    The first `place` releases of a package decompose into one aligned block of 2^level releases for each
    set bit in `place` (Fenwick, 1994). An as-of join per block finds its highest published release.
    """
    probes = (
        edges.selectExpr(*edge_columns, "inline(to_search)")
        .withColumn("level", _explode_binary_levels("place"))
        .filter("bit_get(place, level) = 1")
        .selectExpr(
            *edge_columns, "lo", "level", "shiftright(place, level) - 1 AS block"
        )
    )
    block_releases = (
        lookup_join(
            index.placed_releases,
            edges.select(*index.keys).distinct(),
            index.keys,
            "left_semi",
        )
        .withColumn("level", _explode_binary_levels("releases"))
        .filter("bit_get(place - 1, level) = 0")
        .selectExpr(
            *index.keys, "release", "level", "shiftright(place - 1, level) AS block"
        )
    )
    return (
        join_highest_release_as_of(
            probes, block_releases, [*index.keys, "level", "block"], "found"
        )
        .groupBy(*edge_columns)
        .agg(F.expr("max(found) FILTER (WHERE found.position > lo) AS resolved"))
    )


def _explode_binary_levels(count_col: str) -> Column:
    return F.expr(f"explode(sequence(0, length(bin({count_col})) - 1))")


def intersection_and_union(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count of non-empty `ranges` and their `intersection` and `union` as text, for groups of any size.

    A running sum over the interval endpoints counts the rows covering each version segment. The union is covered by
    at least one row and the intersection by all rows, so only those boundaries reach the final aggregation.
    """
    endpoints = (
        ranges.selectExpr(*keys, "posexplode(ranges) AS (index, ends)")
        .selectExpr(
            *keys,
            "stack(2, ends.lo, 1, int(index = 0), ends.hi, -1, 0) AS (position, change, is_first)",
        )
        .groupBy(*keys, "position")
        .agg(F.sum("change").alias("change"), F.sum("is_first").alias("starting"))
    )
    coverage = OrderedGroups.of(endpoints, keys).scan(
        ["position"],
        cover=running_sum("change"),
        members=running_sum("starting").overall(),
    )

    def format_covered_ranges(threshold: str) -> Column:
        text = f"if(cover >= {threshold}, {format_lower_bound_sql('position')}, concat({format_upper_bound_sql('position')}, ' '))"
        boundaries = f"if((cover >= {threshold}) != (cover - change >= {threshold}), {text}, NULL)"
        return F.expr(
            f"coalesce(rtrim(listagg({boundaries}) WITHIN GROUP (ORDER BY position)), 'empty')"
        )

    range_aggs = [
        format_covered_ranges("members").alias("intersection"),
        format_covered_ranges("1").alias("union"),
    ]
    return (
        coverage.rows()
        .groupBy(*keys)
        .agg(F.max("members").alias("ranges"), *range_aggs)
    )
