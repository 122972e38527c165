"""Test input, shuffle and per-task row counts on skewed data where every application depends on one package."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from ripeness import Dump, Study, definitions, queries
from ripeness.config import ECOSYSTEMS
from ripeness.jobs.convert import convert
from ripeness.jobs.extract import extract
from ripeness.jobs.study import curated_dir, raw_dir, run_study
from ripeness.operators import scratch
from ripeness.operators.joins import count_keys, count_key_sets
from ripeness.operators.skew import MAX_GROUP_ROWS_SETTING
from ripeness.sources.stage_tables import StageTables
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    run_sql,
    to_sorted_tuples,
    write_dump,
)

SOURCES, RELEASES, LIBRARIES = 200, 10, 100
HUB_EDGE_COUNT = SOURCES * RELEASES
EDGE_COUNT = 6 * HUB_EDGE_COUNT
VERSIONS = SOURCES * RELEASES + 2 * (LIBRARIES + 1)


@dataclass
class DataMovementMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    most_rows_in_a_task: int = 0
    most_bytes_in_a_writing_task: int = 0


@pytest.fixture(scope="module")
def hub_dump(tmp_path_factory) -> str:
    """Write a synthetic dump where every application release depends on `hub` and five libraries."""
    target_packages = ["hub", *(f"lib{i}" for i in range(LIBRARIES))]
    release_dates = {"0.1.0": "2015-01-01", "1.0.0": "2018-05-15"}
    versions = [
        ("NPM", name, version, parse_utc(date))
        for name in target_packages
        for version, date in release_dates.items()
    ]
    dependencies = []
    for i in range(SOURCES):
        targets = ["hub", *(f"lib{(i + offset) % LIBRARIES}" for offset in range(5))]
        for minor in range(RELEASES):
            release = ("NPM", f"app{i}", f"0.{minor}.0")
            requirement = f"^0.1.{i % 50}" if minor < 7 else f"^1.0.{i % 50}"
            versions.append((*release, parse_utc(f"2018-{minor + 1:02d}-01")))
            dependencies += [
                (*release, target, "runtime", requirement, "NPM") for target in targets
            ]
    return write_dump(
        tmp_path_factory.mktemp("hub"),
        dump_versions=versions,
        dump_dependencies=dependencies,
    )


@pytest.fixture(scope="module")
def patchy_dump(tmp_path_factory) -> str:
    """Write a synthetic dump where every application depends on `hub` and one of many unpublished packages."""
    applications = [f"app{i}" for i in range(HUB_EDGE_COUNT)]
    versions = [
        ("NPM", name, "0.1.0", parse_utc("2018-01-01"))
        for name in ["hub", *applications]
    ]
    dependencies = [
        ("NPM", name, "0.1.0", target, "runtime", f"^{i % 2}.1.{i % 50}", "NPM")
        for i, name in enumerate(applications)
        for target in ("hub", f"missing{i % LIBRARIES}")
    ]
    return write_dump(
        tmp_path_factory.mktemp("patchy"),
        dump_versions=versions,
        dump_dependencies=dependencies,
    )


@pytest.fixture
def session(spark) -> SparkSession:
    """Create a session with auto-broadcast and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@contextmanager
def _measure_data_movement(session: SparkSession) -> Iterator[DataMovementMetrics]:
    jvm_context = session.sparkContext._jsc.sc()
    metrics = DataMovementMetrics()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 1000)
        for task_index in range(tasks.size()):
            if (metrics_option := tasks.apply(task_index).taskMetrics()).isDefined():
                task_metrics = metrics_option.get()
                shuffle_read_rows = task_metrics.shuffleReadMetrics().recordsRead()
                metrics.read_rows += task_metrics.inputMetrics().recordsRead()
                metrics.shuffled_rows += (
                    task_metrics.shuffleWriteMetrics().recordsWritten()
                )
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, shuffle_read_rows
                )
                if task_metrics.outputMetrics().recordsWritten():
                    peak_memory = task_metrics.peakExecutionMemory()
                    metrics.most_bytes_in_a_writing_task = max(
                        metrics.most_bytes_in_a_writing_task, peak_memory
                    )
    assert metrics.shuffled_rows > 0


def _measure_and_verify_query(
    session: SparkSession, name: str, dump_dir: str
) -> DataMovementMetrics:
    """Run a query, assert that it matches its reference SQL, and return its data movement metrics."""
    with _measure_data_movement(session) as metrics:
        actual = getattr(queries, name)(session, dump_dir).toArrow()
    assert_same_rows(actual, run_sql(definitions.build_statement(name), dump_dir))
    return metrics


@pytest.mark.parametrize("broadcast_rows", [scratch.MAX_BROADCAST_ROWS, 5])
def test_stable_adoption_distributes_hot_key_across_tasks(
    session, hub_dump, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_rows)
    session.conf.set(MAX_GROUP_ROWS_SETTING, "200")
    assert (
        _measure_and_verify_query(
            session, "stable_adoption", hub_dump
        ).most_rows_in_a_task
        < HUB_EDGE_COUNT
    )


@pytest.mark.parametrize(
    "name",
    [
        "curate_dependencies",
        "extract_dependencies",
        "stream_requirement_mix",
        "convert_registry",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    strained_spark, awkward_dump, monkeypatch, name
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    actual_df = getattr(queries, name)(strained_spark, awkward_dump)
    assert_same_rows(
        actual_df, run_sql(definitions.build_statement(name), awkward_dump)
    )


@pytest.mark.parametrize(
    ("name", "rows_per_edge"),
    [
        ("maturity_study", 4.5),
        ("stream_requirement_mix", 3.5),
        ("convert_registry", 3),
    ],
)
def test_shuffled_rows_per_edge_are_bounded(session, hub_dump, name, rows_per_edge):
    session.conf.set("spark.sql.shuffle.partitions", "4")
    assert (
        _measure_and_verify_query(session, name, hub_dump).shuffled_rows
        < rows_per_edge * EDGE_COUNT
    )


def test_both_forecasts_share_one_pass_over_edges(session, hub_dump):
    session.conf.set("spark.sql.shuffle.partitions", "4")
    with _measure_data_movement(session) as metrics:
        assert queries.forecast_scores(session, hub_dump).collect()
    assert metrics.shuffled_rows < 3 * EDGE_COUNT


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_all_ecosystems_are_written_in_one_pass_without_sorting(
    session, tmp_path, file_format
):
    edges = [
        (name, f"app{i}", "0.1.0", "hub", "runtime", None, name)
        for i in range(50)
        for name in ECOSYSTEMS
    ]
    dump = Dump.from_parquet(
        session, write_dump(tmp_path / "dump", dump_dependencies=edges)
    )
    raw_tables = StageTables.raw(session, str(tmp_path / "raw"))

    with _measure_data_movement(session) as metrics:
        dependencies_df = dump.dependencies.withColumnRenamed("platform", "ecosystem")
        raw_tables.write_each("dependencies", dependencies_df, ECOSYSTEMS, file_format)
        counts = to_sorted_tuples(
            raw_tables.read("dependencies", ECOSYSTEMS).groupBy("ecosystem").count()
        )

    assert counts == [(name, 50) for name in ECOSYSTEMS]
    assert metrics.read_rows == 2 * len(edges)
    assert metrics.most_bytes_in_a_writing_task == 0
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_study_reports_reuse_shared_aggregates(session, hub_dump, tmp_path):
    dump = Dump.from_parquet(session, hub_dump)
    study_dir = str(tmp_path)
    extract(dump, raw_dir(study_dir, Study()))
    convert(session, raw_dir(study_dir, Study()), curated_dir(study_dir, Study()))

    with _measure_data_movement(session) as metrics:
        summary = run_study(dump, study_dir).toArrow()

    assert_same_rows(
        summary, run_sql(definitions.build_statement("maturity_study"), hub_dump)
    )
    assert metrics.read_rows < 2 * EDGE_COUNT + 8 * VERSIONS


def test_convert_finds_targets_and_requirements_in_one_pass(
    session, hub_dump, tmp_path
):
    extract(Dump.from_parquet(session, hub_dump), str(tmp_path / "raw"))

    with _measure_data_movement(session) as metrics:
        report = convert(
            session, str(tmp_path / "raw"), str(tmp_path / "curated")
        ).toArrow()

    assert_same_rows(
        report, run_sql(definitions.build_statement("convert_registry"), hub_dump)
    )
    assert metrics.read_rows < 3 * EDGE_COUNT + 7 * VERSIONS


@pytest.mark.parametrize(
    "rows",
    [[], [("a", "x", "n"), ("a", None, "n"), (None, None, "n"), ("", "", None)] * 2],
)
def test_count_key_sets_matches_count_keys_with_nulls_and_duplicates(spark, rows):
    facts_df = make_df(
        spark, rows, "target string, requirement string, ecosystem string"
    )
    key_sets = [["target", "ecosystem"], ["requirement", "ecosystem"]]
    for key_cols, counts_df in zip(
        key_sets, count_key_sets(facts_df, *key_sets), strict=True
    ):
        assert_same_rows(counts_df, count_keys(facts_df, key_cols))
        assert_same_rows(count_keys(counts_df, key_cols), counts_df)


@pytest.mark.parametrize(
    ("max_group_rows", "rows_per_edge"), [(200_000, 3.5), (400, 7)]
)
def test_resolve_dependencies_scans_dependencies_only_twice(
    session, hub_dump, max_group_rows, rows_per_edge
):
    """The bounds also allow for reading the releases and, when `hub` exceeds the group limit, the materialized edges."""
    session.conf.set(MAX_GROUP_ROWS_SETTING, max_group_rows)
    assert (
        _measure_and_verify_query(session, "resolve_dependencies", hub_dump).read_rows
        < rows_per_edge * EDGE_COUNT
    )


@pytest.mark.parametrize(
    ("max_group_rows", "broadcast_rows"), [(200_000, 100), (3, 100), (1, -1)]
)
def test_resolve_dependencies_handles_missing_values_duplicates_and_placeholder_dates(
    session, tmp_path, monkeypatch, max_group_rows, broadcast_rows
):
    """Cover the cases where no target, only `lib`, or every target exceeds the group limit."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_rows)
    session.conf.set(MAX_GROUP_ROWS_SETTING, max_group_rows)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    versions = [
        ("NPM", "app", "1.0.0", parse_utc("2019-01-01")),
        ("NPM", "lib", "0.1.0", parse_utc("2018-01-01")),
        ("NPM", "lib", "v0.1.0", parse_utc("1970-01-01")),
        ("NPM", "lib", "0.1.1", parse_utc("1970-01-01")),
        ("NPM", "lib", "0.2.0", parse_utc("2018-06-01")),
        ("NPM", "undated", "1.0.0", parse_utc("1970-01-01")),
        ("NPM", None, "1.0.0", parse_utc("2018-01-01")),
    ]
    requirements = [
        ("lib", "^0.1.0"),
        ("lib", None),
        ("lib", ""),
        ("undated", "*"),
        ("missing", "*"),
        (None, "*"),
    ]
    edges = [
        ("NPM", "app", "1.0.0", target, "runtime", requirement, "NPM")
        for target, requirement in requirements
    ]
    dump_dir = write_dump(
        tmp_path, dump_versions=versions * 2, dump_dependencies=edges * 2
    )

    resolved = to_sorted_tuples(
        queries.resolve_dependencies(session, dump_dir),
        "target",
        "resolved_version",
        "newest_version",
    )

    assert resolved == [("lib", "0.1.0", "0.2.0"), ("undated", None, None)]
