"""Tests for the physical plan properties that determine query scalability."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from ripeness import queries
from ripeness.plans import curation
from tests.support import get_executed_plan


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        queries.curate_dependencies,
        queries.activity_snapshots,
        queries.candidate_shortlist,
        queries.stable_adoption,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample_dump, query
):
    plan = get_executed_plan(query(spark, sample_dump))
    assert not re.search(
        "Python|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.curate_releases,
        queries.release_steps,
        queries.package_summary,
        queries.classify_requirements,
    ],
)
def test_plan_has_exactly_one_shuffle(spark, sample_dump, query):
    assert _count_shuffles(get_executed_plan(query(spark, sample_dump))) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dump):
    plan = get_executed_plan(queries.npm_ranges(spark, sample_dump))
    assert "EqualTo(platform,NPM)" in plan
    assert "ReadSchema: struct<platform:string,requirement:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "curate_dependencies",
        "permissiveness_snapshot",
        "candidate_shortlist",
        "registry_overview",
    ],
)
def test_release_status_is_evaluated_once(spark, sample_dump, monkeypatch, name):
    release_status_spy = Mock(wraps=curation.release_status)
    monkeypatch.setattr(curation, "release_status", release_status_spy)
    result = getattr(queries, name)(spark, sample_dump)
    assert release_status_spy.call_count == 1
    assert not any("dump_versions" in path for path in result.inputFiles())
