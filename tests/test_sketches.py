"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from ripeness import definitions, queries
from tests.support import parse_utc, run_sql, to_sorted_tuples, write_dump


@pytest.fixture(scope="module")
def crowded_dump(tmp_path_factory) -> str:
    """Write a dump of packages sharing one dependency, with cardinality too high for the sketches to be exact."""
    offsets = {f"p{i}": timedelta(days=i * 7919 % 500 + i / 1e5) for i in range(30_000)}
    versions = [
        ("NPM", name, "0.1.0", parse_utc("2016-01-01") + offset)
        for name, offset in offsets.items()
    ]
    versions += [
        ("NPM", name, "1.0.0", parse_utc("2018-09-01") + 2 * offset)
        for name, offset in offsets.items()
    ]
    dependencies = [
        ("NPM", name, version, "p0", "runtime", version, "NPM")
        for _, name, version, _ in versions
    ]
    return write_dump(
        tmp_path_factory.mktemp("crowded"),
        dump_versions=versions,
        dump_dependencies=dependencies,
    )


@pytest.fixture(params=["awkward_dump", "crowded_dump"])
def dump_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _query_exact_results(select_sql: str, table: str, dump_dir: str) -> list[tuple]:
    return to_sorted_tuples(
        run_sql(
            f"WITH exact AS ({definitions.build_statement(table)}) {select_sql}",
            dump_dir,
        )
    )


def test_approx_dependents_are_within_tolerance(spark, dump_dir):
    exact = _query_exact_results(
        """SELECT ecosystem, target, coalesce(target_phase, 'all'), count(*), count(DISTINCT source)
           FROM exact GROUP BY ecosystem, target, ROLLUP (target_phase)""",
        "phased_edges",
        dump_dir,
    )
    estimated = to_sorted_tuples(queries.approx_dependents(spark, dump_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.04
    )


def test_approx_active_packages_are_within_tolerance_for_every_month(
    strained_spark, dump_dir
):
    exact = _query_exact_results(
        f"""SELECT m.ecosystem, m.month_end, count(package), count(DISTINCT package),
                   count(DISTINCT package) FILTER (major = 0)
            FROM ({definitions.build_statement("monthly_growth")}) m
            LEFT JOIN exact r
                ON r.ecosystem = m.ecosystem AND date_diff('month', r.month_end, m.month_end) BETWEEN 0 AND 11
            GROUP BY ALL""",
        "dated_releases",
        dump_dir,
    )
    estimated = to_sorted_tuples(
        queries.approx_active_packages(strained_spark, dump_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.04)


def test_approx_release_gap_quantiles_are_within_rank_error_bound(
    strained_spark, dump_dir
):
    exact = _query_exact_results(
        """SELECT ecosystem, phase, list(gap ORDER BY gap) FROM (
               SELECT *, (epoch_us(published_at) - lag(epoch_us(published_at))
                          OVER (PARTITION BY ecosystem, package ORDER BY rank_date)) / 864e8 AS gap
               FROM exact)
           WHERE gap IS NOT NULL GROUP BY ALL""",
        "dated_releases",
        dump_dir,
    )
    gaps_by_group = {row[:2]: row[2] for row in exact}
    estimated = to_sorted_tuples(
        queries.approx_release_gap_quantiles(strained_spark, dump_dir)
    )
    assert [row[:3] for row in estimated] == [
        (*group, pct) for group in gaps_by_group for pct in (25, 50, 75, 90, 99)
    ]
    for ecosystem, phase, pct, n, days in estimated:
        gaps = gaps_by_group[ecosystem, phase]
        assert n == len(gaps)
        assert bisect_right(gaps, days) >= (pct / 100 - 0.005) * n - 1
        assert bisect_left(gaps, days) <= (pct / 100 + 0.005) * n + 1
