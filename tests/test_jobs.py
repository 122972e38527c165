"""Test the output files of the batch jobs and their recovery from interrupted runs."""

from __future__ import annotations

import csv
import gzip
from dataclasses import replace
from itertools import cycle, product
from pathlib import Path

import pytest

from ripeness import Dump, Registry, SpamRule, Study, definitions, queries
from ripeness.config import ECOSYSTEMS, utc
from ripeness.jobs.convert import convert
from ripeness.jobs.extract import extract
from ripeness.jobs.feed_merge import ReleaseStore
from ripeness.jobs.release_history import export_releases, load_releases
from ripeness.jobs.study import reports_dir, run_study
from ripeness.sources.dump import read_version_feed
from ripeness.sources.schemas import MissingColumnsError
from ripeness.sources.stage_tables import RulesMismatchError, StageTables
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    parse_utc,
    run_sql,
    stop_before_publishing,
    to_sorted_tuples,
    write_dump,
)


def _run_reference_sql(name: str, dump_dir: str):
    return run_sql(definitions.build_statement(name), dump_dir)


def _files(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("*.csv.gz")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


@pytest.fixture(scope="module")
def dump(spark, awkward_dump) -> Dump:
    return Dump.from_parquet(spark, awkward_dump)


@pytest.fixture(scope="module")
def raw_dir(dump, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("raw")
    extract(dump, str(output_dir))
    return output_dir


def test_extract_writes_standard_gzip_csv(raw_dir, awkward_dump):
    written_packages = sorted(
        row["package"] for row in _read_csv_rows(raw_dir / "releases" / "ecosystem=NPM")
    )
    expected_rows = _run_reference_sql("raw_releases", awkward_dump).to_pylist()
    assert written_packages == sorted(
        row["package"] or "" for row in expected_rows if row["ecosystem"] == "NPM"
    )
    assert {path.name for path in raw_dir.iterdir()} == {
        "_rules",
        "dependencies",
        "releases",
        "report",
        "repositories",
    }


def test_extract_skips_completed_output(dump, raw_dir, awkward_dump):
    files_before = _files(raw_dir)
    assert_same_rows(
        extract(dump, str(raw_dir)), _run_reference_sql("extract_dump", awkward_dump)
    )
    assert _files(raw_dir) == files_before


def test_resumed_extract_rewrites_only_incomplete_partitions(
    spark, dump, awkward_dump, tmp_path
):
    extract(dump, str(tmp_path), Study(ecosystems=("Cargo",)))
    completed_files = _files(tmp_path)
    with stop_before_publishing("dependencies/ecosystem=Packagist"), pytest.raises(
        SimulatedStop
    ):
        extract(dump, str(tmp_path))
    incomplete_partition = tmp_path / "dependencies" / "ecosystem=Packagist"
    incomplete_partition.mkdir()
    (incomplete_partition / "part-0.csv.gz").write_text(
        "made up for the test: a file that was cut off"
    )

    report_df = extract(dump, str(tmp_path))

    assert_same_rows(report_df, _run_reference_sql("extract_dump", awkward_dump))
    written_df = StageTables.raw(spark, str(tmp_path)).read("dependencies", ECOSYSTEMS)
    assert_same_rows(
        written_df, _run_reference_sql("extract_dependencies", awkward_dump)
    )
    assert completed_files.items() <= _files(tmp_path).items()
    assert not list(tmp_path.rglob("_staging*"))


def test_extract_raises_on_missing_column(spark, dump, tmp_path):
    dump.versions.drop("published_at").write.parquet(
        str(tmp_path / "dump_versions.parquet")
    )
    with pytest.raises(MissingColumnsError, match="published_at"):
        extract(Dump.from_parquet(spark, str(tmp_path)), str(tmp_path / "raw"))


def test_report_raises_on_missing_column(spark, dump, tmp_path):
    dump.versions.withColumnRenamed("published_at", "date").write.parquet(
        str(tmp_path / "dump_versions.parquet")
    )
    with pytest.raises(MissingColumnsError, match="published_at"):
        queries.barrier_classes(spark, str(tmp_path))


def test_tables_with_mismatched_rules_are_rejected(spark, dump, raw_dir, tmp_path):
    with pytest.raises(RulesMismatchError, match="GitLab"):
        extract(dump, str(raw_dir), Study(repository_host="GitLab"))
    export_releases(Registry.from_dump(dump).curated_releases, str(tmp_path))
    with pytest.raises(RulesMismatchError):
        convert(spark, str(raw_dir), str(tmp_path), Study(spam=()))
    with pytest.raises(RulesMismatchError):
        Registry.from_curated(spark, str(tmp_path), Study(spam=()))


def test_convert_requires_complete_raw_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing or incomplete"):
        convert(spark, str(tmp_path / "raw"), str(tmp_path / "curated"))


def test_resumed_convert_to_csv_writes_sorted_curated_tables(
    strained_spark, raw_dir, awkward_dump, tmp_path
):
    with stop_before_publishing("releases/ecosystem=NPM"), pytest.raises(SimulatedStop):
        convert(strained_spark, str(raw_dir), str(tmp_path), file_format="csv")

    report_df = convert(strained_spark, str(raw_dir), str(tmp_path), file_format="csv")

    assert_same_rows(report_df, _run_reference_sql("convert_registry", awkward_dump))
    registry = Registry.from_curated(strained_spark, str(tmp_path))
    assert_same_rows(
        registry.curated_releases, _run_reference_sql("curate_releases", awkward_dump)
    )
    assert_same_rows(
        registry.curated_dependencies,
        _run_reference_sql("curate_dependencies", awkward_dump),
    )
    assert_same_rows(
        registry.curated_repositories,
        _run_reference_sql("curate_repositories", awkward_dump),
    )
    stored_order = [
        (row["package"], int(row["rank"]))
        for row in _read_csv_rows(tmp_path / "releases" / "ecosystem=NPM")
    ]
    assert stored_order == sorted(stored_order)


def test_convert_counts_distinct_packages_per_outcome(spark, tmp_path):
    releases = [
        ("a", "1.0.0"),
        ("a", "v1.0.0"),
        ("a", "1.0.0-rc"),
        ("a", None),
        (None, "1.0.0"),
        ("", "1.0.0"),
    ] * 2
    versions = [
        ("NPM", *release, parse_utc("2019-01-01"))
        for release in [*releases, ("b", "0.1.0"), ("c", "dev")]
    ]
    requirements = [("a", "*"), ("a", None), ("a", ""), ("c", "*"), (None, "*")] * 2
    edges = [
        ("NPM", "b", "0.1.0", target, "runtime", requirement, "NPM")
        for target, requirement in requirements
    ]

    report_df = queries.convert_registry(
        spark, write_dump(tmp_path, dump_versions=versions, dump_dependencies=edges)
    )

    assert to_sorted_tuples(
        report_df, "dataset", "outcome", "row_count", "packages"
    ) == [
        ("dependencies", "incomplete", 4, 1),
        ("dependencies", "kept", 2, 1),
        ("dependencies", "unknown_target", 2, 1),
        ("releases", "duplicate", 3, 1),
        ("releases", "incomplete", 6, 1),
        ("releases", "kept", 2, 2),
        ("releases", "non_compliant", 1, 1),
        ("releases", "prerelease", 2, 1),
    ]


def test_special_characters_and_extreme_dates_round_trip_through_export(
    spark, tmp_path
):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "a"]
    names = [
        "package",
        *(
            "".join(combination)
            for length in (1, 2, 3)
            for combination in product(characters, repeat=length)
        ),
    ]
    dates = [
        parse_utc("0001-01-01"),
        parse_utc("1582-10-10 01:02:03.000004"),
        parse_utc("9999-12-31 23:59:59.999999"),
    ]
    versions = [("NPM", name, "1.0.0", date) for name, date in zip(names, cycle(dates))]
    dump_dir = write_dump(tmp_path / "dump", dump_versions=versions)

    export_releases(
        Registry.from_dump(Dump.from_parquet(spark, dump_dir)).curated_releases,
        str(tmp_path),
    )

    loaded_df = Registry.from_curated(spark, str(tmp_path)).curated_releases
    assert set(
        to_sorted_tuples(loaded_df, "ecosystem", "package", "version", "published_at")
    ) == set(versions)


def test_load_releases_parses_decimal_formatted_version_numbers(spark, tmp_path):
    partition_dir = tmp_path / "releases" / "ecosystem=Cargo"
    partition_dir.mkdir(parents=True)
    (partition_dir / "_SUCCESS").touch()
    (partition_dir / "releases.csv").write_text(
        "package,version,major,minor,patch,rank,published_at,rank_date\n"
        "nan,1.0.9223372036854775807,1.0,0.0,9223372036854775807.0,2,2019-05-06 07:08:09,2\n"
        "nan,0.1.0,0.0,1.0,0.0,1,1970-01-01 00:00:00,1\n"
    )
    loaded_df = load_releases(spark, str(tmp_path), Study(ecosystems=("Cargo",))).drop(
        "version"
    )
    assert to_sorted_tuples(loaded_df) == [
        (
            "Cargo",
            "nan",
            1,
            0,
            2**63 - 1,
            2,
            parse_utc("2019-05-06 07:08:09"),
            2,
            ">=1.0.0",
        )
    ]


def test_incremental_merge_with_interruption_and_replays_matches_single_merge(
    spark, dump, awkward_dump, tmp_path
):
    feed_df = read_version_feed(spark, awkward_dump)
    store = ReleaseStore(spark, str(tmp_path))
    store.create(Registry.from_dump(dump).curated_releases)
    with stop_before_publishing("changes"), pytest.raises(SimulatedStop):
        store.merge(feed_df)
    assert_same_rows(store.read(), _run_reference_sql("curate_releases", awkward_dump))

    for batch_df in (feed_df.filter("event_id >= 200"), feed_df, feed_df):
        store.merge(batch_df)

    assert_same_rows(
        store.read_with_changes(),
        _run_reference_sql("merge_release_feed", awkward_dump),
    )


def test_study_counts_duplicate_rows_and_skips_incomplete_rows(spark, tmp_path):
    packages = [
        ("NPM", "app"),
        ("NPM", "lib"),
        ("NPM", None),
        ("NPM", ""),
        (None, "lib"),
        ("Cargo", "alone"),
    ]
    requirements = [
        ("lib", "^0.1.0"),
        ("lib", None),
        ("lib", ""),
        (None, "*"),
        ("", "*"),
    ]
    versions = [
        (platform, name, "0.1.0", parse_utc("2019-01-01"))
        for platform, name in packages
    ]
    edges = [
        ("NPM", "app", "0.1.0", target, "runtime", requirement, "NPM")
        for target, requirement in requirements
    ]
    dump_dir = write_dump(
        tmp_path / "dump", dump_versions=versions * 2, dump_dependencies=edges * 2
    )

    summary_df = run_study(Dump.from_parquet(spark, dump_dir), str(tmp_path))

    assert_same_rows(summary_df, _run_reference_sql("maturity_study", dump_dir))
    overview_df = spark.read.parquet(
        f"{reports_dir(str(tmp_path), Study())}/registry_overview"
    ).filter("packages > 0")
    assert to_sorted_tuples(overview_df, "ecosystem", "packages", "dependencies") == [
        ("Cargo", 1, 0),
        ("NPM", 2, 4),
        ("all", 3, 4),
    ]


def test_study_rerun_applies_new_spam_rule_and_reuses_raw_tables(spark, tmp_path):
    versions = [
        ("NPM", name, "0.1.0", parse_utc("2019-01-01"))
        for name in ("alpha", "freebie-1")
    ]
    dump = Dump.from_parquet(
        spark, write_dump(tmp_path / "dump", dump_versions=versions)
    )
    study_dir = tmp_path / "study"
    study = Study(ecosystems=("NPM",))
    assert to_sorted_tuples(run_study(dump, str(study_dir), study), "packages") == [
        (2,)
    ]
    raw_files = _files(study_dir / "raw")

    stricter_study = replace(study, spam=(SpamRule("NPM", prefixes=("freebie-",)),))

    assert to_sorted_tuples(
        run_study(dump, str(study_dir), stricter_study), "packages"
    ) == [(1,)]
    assert _files(study_dir / "raw") == raw_files


def test_reports_dir_depends_on_study_parameters():
    assert reports_dir("study", Study()) != reports_dir(
        "study", replace(Study(), censor=utc(2020, 1, 13))
    )
