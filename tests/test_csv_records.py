"""Tests for strict CSV parsing. The malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
import re
from random import Random

import pytest

from ripeness import Dump, Registry
from ripeness.jobs.extract import extract
from ripeness.jobs.ingest import import_releases, ingest, ingest_dump
from ripeness.sources.csv_records import LAYOUTS, parse_records, read_csv_file
from ripeness.sources.schemas import MissingColumnsError
from tests.support import parse_utc, make_df, to_sorted_tuples

LEAP_DAY_TIMESTAMP = parse_utc("2016-02-29 23:59:58")
VERSION_RECORD_CASES = {
    "1,NPM,a,1.0.0,2016-02-29 23:59:58 UTC,never checked": (
        "ok",
        "a",
        LEAP_DAY_TIMESTAMP,
    ),
    '1,NPM,"a,""b""\r\nc\\",1.0.0,"2016-02-29 23:59:58",': (
        "ok",
        'a,"b"\r\nc\\',
        LEAP_DAY_TIMESTAMP,
    ),
    '1,NPM,"",1.0.0,,': ("ok", None, None),
    "1,NPM, null ,1.0.0,,": ("ok", " null ", None),
    "1,NPM,a,1.0.0,2015-02-29 10:00:00,": ("bad_value", "a", None),
    "1,NPM,a,1.0.0,2015-02-28 24:00:00,": ("bad_value", "a", None),
    "1,NPM,a,1.0.0,2015-02-28T10:00:00,": ("bad_value", "a", None),
    "1,NPM,a,1.0.0,2015-02-28 10:00:00 CET,": ("bad_value", "a", None),
    "": ("malformed", None, None),
    "1,NPM,a,1.0.0,": ("malformed", None, None),
    "1,NPM,a,1.0.0,,,": ("malformed", None, None),
    "1,NPM,a,1.0.0,,\n": ("malformed", None, None),
    '1,NPM,a"b,1.0.0,,': ("malformed", None, None),
    '1,NPM,"a"b,1.0.0,,': ("malformed", None, None),
    '1,NPM,a,1.0.0,,"cut off': ("malformed", None, None),
}


def _parse(spark, kind, texts):
    return parse_records(
        make_df(spark, [(text,) for text in texts], "csv_text string"), LAYOUTS[kind]
    )


def test_assigns_expected_status_to_each_record(strained_spark):
    parsed_df = _parse(strained_spark, "versions", VERSION_RECORD_CASES).drop(
        "platform", "version"
    )
    assert {
        row[0]: row[1:] for row in to_sorted_tuples(parsed_df)
    } == VERSION_RECORD_CASES


def test_invalid_count_becomes_null_without_affecting_other_fields(spark):
    count_cases = {
        "12.0": 12,
        "-3": -3,
        "007": 7,
        '"1,024"': None,
        "3.5": None,
        "+1": None,
        " 1": None,
        "9" * 22: None,
    }
    stars_by_record = {
        f"1,NPM,a,,1,2,GitHub,url,,3,{text},5,6,7,8": stars
        for text, stars in count_cases.items()
    }
    parsed_df = _parse(spark, "projects", stars_by_record)
    for text, status, stars, forks in to_sorted_tuples(
        parsed_df, "csv_text", "status", "stars", "forks"
    ):
        assert (status, stars, forks) == (
            "bad_value" if stars_by_record[text] is None else "ok",
            stars_by_record[text],
            5,
        )


def test_parses_long_description_as_single_field(spark):
    description = 'word, ""quoted""\n' * 100_000
    parsed_df = _parse(
        spark, "projects", [f'1,NPM,a,"{description}",1,2,GitHub,url,,3,4,5,6,7,8']
    )
    assert to_sorted_tuples(parsed_df, "status", "contributors") == [("ok", 8)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_multiline_records_across_splits_and_quarantines_malformed_records(
    spark, tmp_path, line_end
):
    rng = Random(4)
    fragments = ["a", "b", "c", ",", '"', "\n", "\r\n", " ", "\\", "é"]
    names = [
        f"p{i}" + "".join(rng.choices(fragments, k=rng.randrange(7)))
        for i in range(600)
    ]
    malformed_records = [f'1.0.0,,"cut off {i}' for i in range(0, 600, 40)]
    path = tmp_path / "versions.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(
            ["Number", "Extra", "Project Name", "Published Timestamp", "Platform"]
        )
        for i, name in enumerate(names):
            if i % 40 == 0:
                file.write(malformed_records[i // 40] + line_end)
            writer.writerow(
                [
                    "1.0.0",
                    rng.choice(["", "x\ny"]),
                    name,
                    "2016-02-29 23:59:58 UTC",
                    "NPM",
                ]
            )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")

    ingested_df = ingest(session, "versions", str(path), str(tmp_path / "dump"))

    quarantined_df = ingested_df.filter("status != 'ok'")
    assert to_sorted_tuples(quarantined_df, "status", "csv_text") == sorted(
        ("malformed", text) for text in malformed_records
    )
    versions_df = Dump.from_parquet(spark, str(tmp_path / "dump")).versions
    assert to_sorted_tuples(versions_df) == sorted(
        ("NPM", name, "1.0.0", LEAP_DAY_TIMESTAMP) for name in names
    )


def _write_csv_files(directory, **records_by_kind) -> dict[str, str]:
    for kind, layout in LAYOUTS.items():
        lines = [",".join(layout.fields), *records_by_kind.get(kind, [])]
        (directory / f"{kind}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return {kind: str(directory / f"{kind}.csv") for kind in LAYOUTS}


def _session_with_split_size(spark, split_size: str):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    return session


def test_lines_inside_long_quoted_description_are_not_parsed_as_records(
    spark, tmp_path
):
    embedded_record = "2,NPM,invented,,1,2,GitHub,url,,3,4,5,6,7,8\n"
    description = (embedded_record + 'word, ""quoted""\n') * 50_000
    paths = _write_csv_files(
        tmp_path, projects=[f'1,NPM,real,"{description}",1,2,GitHub,url,,3,4,5,6,7,8']
    )
    records_df = read_csv_file(
        _session_with_split_size(spark, "400k"), paths["projects"], LAYOUTS["projects"]
    )
    assert to_sorted_tuples(
        records_df, "status", "package", "first_line", "line_count"
    ) == [("ok", "real", 2, 100_001)]


def test_record_boundaries_match_sequential_parse(spark, tmp_path):
    rng = Random(9)
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    fragments = [
        'a,b,c,"',
        '",e,f',
        ',",e,"',
        '",b,c,"',
        'x",,","',
        '","',
        '""',
        "a,b,c,d,e,f",
        'a"b',
        "",
        "\r",
        '",,,,,',
    ]
    lines = rng.choices(fragments, k=1500) + [',,",,,'] * 7
    expected, start = [], 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:stop])
            for stop in range(start + 1, min(start + 60, len(lines)) + 1)
        )
        text = next(
            (
                candidate
                for candidate in candidates
                if re.fullmatch(f"{field_pattern}(?:,{field_pattern}){{5}}", candidate)
            ),
            lines[start],
        )
        expected.append((start + 2, text.count("\n") + 1, text))
        start += expected[-1][1]
    paths = _write_csv_files(tmp_path, versions=lines)
    records_df = read_csv_file(
        _session_with_split_size(spark, "2k"), paths["versions"], LAYOUTS["versions"]
    )
    assert (
        to_sorted_tuples(records_df, "first_line", "line_count", "csv_text") == expected
    )
    assert sum(line_count > 1 for _, line_count, _ in expected) > 30


def test_ingest_dump_keeps_header_like_record_and_quarantines_unclosed_quote(
    spark, tmp_path
):
    header = ",".join(LAYOUTS["versions"].fields)
    unclosed_record = '1,NPM,"never closed'
    paths = _write_csv_files(
        tmp_path,
        versions=[unclosed_record, header, "2,NPM,a,1.0.0,,"],
        dependencies=[""],
    )

    records_df = ingest_dump(spark, paths, str(tmp_path / "dump"))

    assert to_sorted_tuples(
        records_df, "file_kind", "first_line", "status", "package"
    ) == [
        ("dependencies", 2, "malformed", None),
        ("versions", 2, "malformed", None),
        ("versions", 3, "bad_value", "Project Name"),
        ("versions", 4, "ok", "a"),
    ]
    dump = Dump.from_parquet(spark, str(tmp_path / "dump"))
    assert (to_sorted_tuples(dump.versions, "package"), dump.dependencies.count()) == (
        [("Project Name",), ("a",)],
        0,
    )
    (quarantined_row,) = spark.read.parquet(
        str(tmp_path / "dump/malformed/versions")
    ).collect()
    assert (
        quarantined_row.file.endswith("versions.csv"),
        quarantined_row.first_line,
        quarantined_row.csv_text,
    ) == (True, 2, unclosed_record)

    extract(Dump.from_csv(spark, **paths), str(tmp_path / "raw"))
    unreadable_df = spark.read.parquet(str(tmp_path / "raw/unreadable/versions"))
    assert to_sorted_tuples(unreadable_df, "first_line", "csv_text") == [
        (2, unclosed_record),
        (3, header),
    ]


def test_flat_files_accept_iso_8601_date_variants(strained_spark, tmp_path):
    date_cases = {
        "2019-03-04": parse_utc("2019-03-04"),
        "2019-03-04 10:00": parse_utc("2019-03-04 10:00"),
        "2019-03-04 10:00:01 UTC": parse_utc("2019-03-04 10:00:01"),
        "2019-03-04T10:00:02Z": parse_utc("2019-03-04 10:00:02"),
        "2019-03-04T10:00:03.250": parse_utc("2019-03-04 10:00:03.25"),
        "2019-03-04 12:00:04+02:00": parse_utc("2019-03-04 10:00:04"),
        "2019-03-04T04:30:05.123456789-0530": parse_utc("2019-03-04 10:00:05.123456"),
        **dict.fromkeys(
            [
                "unknown",
                "2019",
                "2019-02-29",
                "2019-03-04 24:00:00",
                "2019-03-04 10:00:00 CET",
            ]
        ),
    }
    lines = [
        "package,version,date",
        'null,"",',
        *(f"a,1.0.0,{text}" for text in date_cases),
    ]
    (tmp_path / "NPM-releases.csv").write_text("\n".join(lines))

    imported_df = import_releases(strained_spark, str(tmp_path), str(tmp_path / "out"))

    expected = {
        text: (timestamp, "ok" if timestamp else "bad_date")
        for text, timestamp in date_cases.items()
    }
    assert {row[3]: row[4:] for row in to_sorted_tuples(imported_df)} == expected | {
        None: (None, "no_date")
    }
    assert to_sorted_tuples(
        imported_df.filter("status = 'no_date'"), "ecosystem", "package", "version"
    ) == [("NPM", "null", None)]
    assert strained_spark.read.parquet(str(tmp_path / "out/bad_dates")).count() == 5
    assert (
        Dump.from_ecosystem_files(strained_spark, str(tmp_path))
        .unreadable("versions")
        .count()
        == 5
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "versions.csv").write_text(
        "Platform,Project Name,Published Timestamp\nNPM,a,\n"
    )
    with pytest.raises(MissingColumnsError, match="lacks the columns: Number"):
        read_csv_file(spark, str(tmp_path / "versions.csv"), LAYOUTS["versions"])


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Platform,Project Name,Number,Published Timestamp\n"
    )
    (tmp_path / "b.csv").write_text(
        "Project Name,Platform,Number,Published Timestamp\n"
    )
    with pytest.raises(ValueError, match="same header"):
        read_csv_file(spark, str(tmp_path), LAYOUTS["versions"])


def test_infers_ecosystem_from_flat_file_name(strained_spark, tmp_path):
    files = {
        "NPM-releases": "package,version,major,date\nnull,0.1.0,0.0,2016-02-29 23:59:58+00:00",
        "Cargo-releases": "package,version,major,date\nb,1.0.0,1.0,2016-02-29 23:59:58 UTC",
        "Cargo-dependencies": 'source,version,target,constraint\nb,1.0.0,b,">=1, <3"',
        "NPM-repositories": "package,repository,date,dependent_projects,stars,forks,watchers,issues,contributors,size\n"
        "null,url,2016-03-01T00:59:58+01,1,2.0,3,4,5,6,7.0",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(text.encode()))
    registry = Registry.from_dump(
        Dump.from_ecosystem_files(strained_spark, str(tmp_path))
    )

    releases = to_sorted_tuples(
        registry.curated_releases, "ecosystem", "package", "published_at"
    )
    assert releases == [
        ("Cargo", "b", LEAP_DAY_TIMESTAMP),
        ("NPM", "null", LEAP_DAY_TIMESTAMP),
    ]
    assert to_sorted_tuples(
        registry.curated_dependencies, "ecosystem", "intervals"
    ) == [("Cargo", "[1.0.0,3.0.0)")]
    assert to_sorted_tuples(
        registry.curated_repositories, "created_at", "stars", "size_kb"
    ) == [(LEAP_DAY_TIMESTAMP, 2, 7)]
