"""Test that every query with a SQL definition returns the same rows as that reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from ripeness import definitions, queries
from tests.support import assert_same_rows, run_sql, write_dump

DEFINED_QUERIES = [name for name in definitions.names() if hasattr(queries, name)]


def _run_query_and_reference_sql(
    spark: SparkSession, name: str, dump_dir: str
) -> tuple[pa.Table, pa.Table]:
    return getattr(queries, name)(spark, dump_dir).toArrow(), run_sql(
        definitions.build_statement(name), dump_dir
    )


@pytest.fixture(scope="module")
def results(
    request, spark, strained_spark, sample_dump, awkward_dump, tmp_path_factory
) -> Iterator[dict]:
    """Yield futures for the selected test cases, run concurrently because planning time dominates small queries."""
    inputs = {
        "sample": (spark, sample_dump),
        "awkward": (strained_spark, awkward_dump),
        "empty": (spark, write_dump(tmp_path_factory.mktemp("empty"))),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(4)
    for case in cases:
        session, dump_dir = inputs[case["dump"]]
        futures[case["name"], case["dump"]] = pool.submit(
            _run_query_and_reference_sql, session, case["name"], dump_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dump", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_reference_sql(results, name, dump):
    actual, expected = results[name, dump].result()
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or dump != "sample"
