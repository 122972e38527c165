"""End-to-end CLI tests, from CSV input to reports."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ripeness.cli import main
from ripeness.sources import schemas
from ripeness.sources.csv_records import LAYOUTS
from tests.support import make_arrow_table, parse_utc, to_sorted_tuples

RECORDS = {
    "versions": [
        "1,NPM,alpha,0.1.0,2017-01-01 00:00:00 UTC,",
        "2,NPM,alpha,0.2.0,2019-06-01 00:00:00 UTC,",
        "3,NPM,beta,1.0.0,2018-01-01 00:00:00 UTC,",
        "4,NPM,too few fields",
    ],
    "dependencies": [
        "1,NPM,beta,1.0.0,alpha,NPM,runtime,false,^0.1.0",
        "2,NPM,alpha,0.2.0,beta,NPM,runtime,false,0.x",
    ],
    "projects": [
        '1,NPM,alpha,"two\nlines",1,2,GitHub,https://forge.example/a,2016-01-01 00:00:00,3,4,5,6,7,8'
    ],
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command for the npm ecosystem and returns its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*map(str, args), "--ecosystems", "NPM", "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def csv_files(tmp_path) -> list:
    for kind, records in RECORDS.items():
        (tmp_path / f"{kind}.csv").write_text(
            "\n".join([",".join(LAYOUTS[kind].fields), *records, ""])
        )
    return [tmp_path / f"{kind}.csv" for kind in RECORDS]


def test_builds_shortlist_from_csv_files(run, csv_files, tmp_path):
    raw_dir = tmp_path / "raw"
    curated_dir = tmp_path / "curated"
    assert to_sorted_tuples(run("extract", raw_dir, "--csv", *csv_files)) == [
        ("NPM", 3, 2, 2, 2, 2, 1, 1)
    ]
    assert to_sorted_tuples(
        run("convert", raw_dir, curated_dir), "dataset", "outcome", "row_count"
    ) == [
        ("dependencies", "kept", 2),
        ("releases", "kept", 3),
        ("repositories", "kept", 1),
    ]
    staleness_df = run(
        "report",
        "staleness_summary",
        "--curated",
        curated_dir,
        "--censor",
        "2019-06-03",
    )
    assert to_sorted_tuples(staleness_df, "minimum") == [(2.0,)]
    low_threshold_args = [
        "--uncrossed-min-pre-releases",
        2,
        "--uncrossed-min-dependents",
        1,
    ]
    assert to_sorted_tuples(
        run("shortlist", "--curated", curated_dir, *low_threshold_args),
        "shortlist",
        "package",
    ) == [("uncrossed", "alpha")]


def test_updates_tables_from_version_feed(run, csv_files, tmp_path):
    dump_dir = tmp_path / "dump"
    feed_dir = tmp_path / "inbox"
    assert to_sorted_tuples(run("ingest", "versions", csv_files[0], dump_dir)) == [
        ("malformed", 1),
        ("ok", 3),
    ]
    feed_dir.mkdir()
    event = (
        1,
        "NPM",
        "alpha",
        "0.1.5",
        parse_utc("2020-02-01"),
        parse_utc("2020-02-01"),
    )
    pq.write_table(
        make_arrow_table([event], schemas.VERSION_FEED), feed_dir / "events.parquet"
    )

    changes_df = run("merge-feed", feed_dir, tmp_path / "store", "--dump", dump_dir)
    assert to_sorted_tuples(changes_df, "change", "count") == [
        ("inserted", 1),
        ("reranked", 1),
        ("unchanged", 2),
    ]
    assert to_sorted_tuples(
        run("stream", "daily-mix", feed_dir, tmp_path / "state"), "on_time", "pre_share"
    ) == [(1, 1.0)]


def test_ingests_delivery_and_applies_custom_spam_rule(run, csv_files, tmp_path):
    counts_df = run("ingest-delivery", *csv_files, tmp_path / "dump")
    assert to_sorted_tuples(counts_df.filter("status = 'ok'"), "count") == [
        (1,),
        (2,),
        (3,),
    ]
    summary_df = run(
        "report",
        "package_summary",
        "--dump",
        tmp_path / "dump",
        "--spam",
        "NPM:suffix:ta",
    )
    assert to_sorted_tuples(summary_df, "package") == [("alpha",)]


def test_imports_flat_release_files(run, tmp_path):
    (tmp_path / "NPM-releases.csv").write_text(
        "package,version,date\na,1.0.0,2019-03-04\nb,1.0.0,soon\n"
    )
    assert to_sorted_tuples(run("import-releases", tmp_path, tmp_path / "out")) == [
        ("NPM", "bad_date", 1),
        ("NPM", "ok", 1),
    ]


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("report", "barrier_classes", "--curated", tmp_path)
    assert "missing or incomplete" in capsys.readouterr().err
