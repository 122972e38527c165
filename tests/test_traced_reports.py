"""Tests for reports on small synthetic registries, with hand-calculated expected values.

Dates and versions are boundary values, so changing a tie-breaker or comparison changes a result.
"""

from __future__ import annotations

from datetime import date

import pytest

from ripeness import Dump, Registry
from ripeness.plans import initial_versions, permissiveness, resolution
from tests.support import parse_utc, to_sorted_tuples, write_dump


@pytest.fixture
def registry_of(spark, tmp_path):
    """Builds an npm registry from releases given as package, version, date and `target requirement` texts."""

    def build_registry(*releases: tuple) -> Registry:
        versions = [
            ("NPM", package, version, parse_utc(released_at))
            for package, version, released_at, *_ in releases
        ]
        dependencies = [
            ("NPM", package, version, target, "runtime", requirement, "NPM")
            for package, version, _, *dependency_specs in releases
            for target, requirement in (spec.split(" ", 1) for spec in dependency_specs)
        ]
        dump_dir = write_dump(
            tmp_path, dump_versions=versions, dump_dependencies=dependencies
        )
        return Registry.from_dump(Dump.from_parquet(spark, dump_dir))

    return build_registry


LIBRARY_RELEASES = [
    ("lib", "0.1.0", "2018-01-01"),
    ("lib", "0.2.0", "2018-02-01"),
    ("lib", "1.0.0", "2018-03-01"),
    ("lib", "0.2.1", "2018-04-01"),
    ("lib", "1.1.0", "2018-05-01"),
]


def test_stable_adoption_requires_dependency_before_first_stable_release_and_allows_zero_lag(
    registry_of,
):
    registry = registry_of(
        *LIBRARY_RELEASES,
        ("prompt", "1.0.0", "2018-02-15", "lib ^0.2.0"),
        ("prompt", "1.1.0", "2018-03-01", "lib ^1.0.0"),
        ("born-with-it", "1.0.0", "2018-03-01", "lib ^0.2.0"),
        ("slow", "2.0.0", "2018-01-10", "lib *", "lib ~0.1.0"),
        ("slow", "1.9.0", "2018-02-10", "lib *"),
        ("slow", "2.1.0", "2018-03-05", "lib unreadable"),
        ("slow", "2.3.0", "2018-03-11 12:00", "lib >=0.1.0"),
        ("slow", "2.2.0", "2018-04-01", "lib 1.0.0"),
        ("never", "1.0.0", "2018-02-15", "lib 0.2.0"),
        ("open", "1.0.0", "2018-02-15", "lib 0.2.0", "lib >=0.1.0"),
    )
    assert to_sorted_tuples(
        permissiveness.stable_adoption(registry),
        "source",
        "reached_at",
        "adopted_at",
        "lag_days",
    ) == [
        ("never", parse_utc("2018-03-01"), None, None),
        ("prompt", parse_utc("2018-03-01"), parse_utc("2018-03-01"), 0.0),
        ("slow", parse_utc("2018-03-01"), parse_utc("2018-03-11 12:00"), 10.5),
    ]


def test_monthly_permissiveness_filters_before_selecting_latest_edge_per_month(
    registry_of,
):
    registry = registry_of(
        *LIBRARY_RELEASES,
        ("a", "1.2.0", "2018-01-05", "lib ^1.0.0"),
        ("a", "1.1.0", "2018-01-10", "lib 0.1.0", "lib ~0.1.0", "b 0.1.0"),
        ("a", "1.0.0", "2018-01-20", "lib 0.x"),
        ("b", "0.1.0", "2018-01-31 23:59:59", "lib 0.x", "a 0.x"),
        ("b", "0.2.0", "2018-03-01", "lib 0.2.0"),
    )
    assert to_sorted_tuples(
        permissiveness.monthly_permissiveness(registry).drop("ecosystem")
    ) == [
        (date(2018, 1, 31), 2, 4, 0.75, 0.5),
        (date(2018, 2, 28), 0, 0, None, None),
        (date(2018, 3, 31), 1, 1, 0.0, 0.0),
    ]


def test_recent_month_headlines_exclude_releases_after_reporting_range(registry_of):
    registry = registry_of(
        ("too-early", "0.1.0", "2018-12-31 23:59:59"),
        ("new-year", "2.0.0", "2019-01-01"),
        ("a", "1.0.0", "2019-11-01"),
        ("b", "0.1.0", "2019-11-15"),
        ("c", "0.1.0", "2019-11-15"),
        ("d", "0.0.1", "2019-11-30 23:59:59"),
        ("d", "0.0.2", "2019-12-05"),
        ("d", "0.0.3", "2019-12-06"),
        ("e", "1.0.0", "2019-12-01"),
        ("f", "1.0.0", "2019-10-01"),
        ("f", "0.5.0", "2019-12-31 23:59:59"),
        ("too-late", "0.1.0", "2020-01-01"),
    )
    assert to_sorted_tuples(initial_versions.recent_month_headlines(registry)) == [
        ("NPM", 0.5, 0.75, 4, 0.75, 5 / 8)
    ]


def test_target_range_consensus_merges_only_contiguous_intervals(registry_of):
    registry = registry_of(
        *((target, "1.0.0", "2018-01-01") for target in ("closed", "open", "points")),
        ("a", "0.9.0", "2019-01-01", "closed 7.0.0"),
        (
            "a",
            "1.0.0",
            "2018-01-01",
            "closed <=1.0.0",
            "open <1.0.0",
            "points 1.0.0",
            "points 1.0.1",
        ),
        (
            "b",
            "1.0.0",
            "2018-01-01",
            "closed ^1.0.0",
            "open >1.0.0",
            "points unreadable",
        ),
        ("c", "1.0.0", "2018-01-01", "closed ^1.0.0"),
    )
    assert to_sorted_tuples(
        resolution.target_range_consensus(registry).drop("ecosystem")
    ) == [
        ("closed", 3, 2, "[1.0.0,1.0.0]", "[0.0.0,2.0.0)"),
        ("open", 2, 2, "empty", "[0.0.0,1.0.0) (1.0.0,inf)"),
        ("points", 1, 2, "empty", "[1.0.0,1.0.0] [1.0.1,1.0.1]"),
    ]


def test_resolve_dependencies_uses_versions_available_at_release_time(registry_of):
    registry = registry_of(
        *LIBRARY_RELEASES,
        ("a", "1.0.0", "2017-12-31", "lib *"),
        (
            "a",
            "2.0.0",
            "2018-03-01",
            "lib <=1.0.0",
            "lib <1.0.0",
            "lib >1.0.0",
            "lib unreadable",
        ),
        ("a", "3.0.0", "2018-04-01", "lib ^0.2.0", "lib *", "lib 0.1.0 || 1.1.0"),
    )
    resolved_df = resolution.resolve_dependencies(registry)
    assert to_sorted_tuples(
        resolved_df, "version", "requirement", "resolved_version", "newest_version"
    ) == [
        ("1.0.0", "*", None, None),
        ("2.0.0", "<1.0.0", "0.2.0", "1.0.0"),
        ("2.0.0", "<=1.0.0", "1.0.0", "1.0.0"),
        ("2.0.0", ">1.0.0", None, "1.0.0"),
        ("2.0.0", "unreadable", None, "1.0.0"),
        ("3.0.0", "*", "1.0.0", "1.0.0"),
        ("3.0.0", "0.1.0 || 1.1.0", "0.1.0", "1.0.0"),
        ("3.0.0", "^0.2.0", "0.2.1", "1.0.0"),
    ]


def test_dependency_lag_counts_higher_versions_regardless_of_release_date(registry_of):
    registry = registry_of(
        *LIBRARY_RELEASES,
        ("young", "0.1.0", "2018-01-01"),
        ("young", "0.2.0", "2018-01-02"),
        ("a", "0.9.0", "2019-01-01", "lib 0.2.0"),
        (
            "a",
            "1.0.0",
            "2017-01-01",
            "lib <=1.1.0",
            "lib <1.1.0",
            "lib >1.1.0",
            "lib ^0.2.0",
            "young 0.1.0",
        ),
    )
    assert to_sorted_tuples(
        resolution.dependency_lag(registry).drop("ecosystem", "source")
    ) == [
        ("lib", "<1.1.0", "outdated", "1.0.0", 1, False),
        ("lib", "<=1.1.0", "current", "1.1.0", 0, False),
        ("lib", ">1.1.0", "unsatisfied", None, None, False),
        ("lib", "^0.2.0", "outdated", "0.2.1", 2, True),
        ("young", "0.1.0", "outdated", "0.1.0", 1, False),
    ]
