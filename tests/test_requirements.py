"""Tests for parsing Cargo, NPM, Packagist and Rubygems version requirements."""

from __future__ import annotations

from random import Random

import pytest

from ripeness import definitions, queries
from ripeness.config import ECOSYSTEMS
from ripeness.functions.ranges import FLAGS, contains_version, version_sort_key
from ripeness.operators.requirements import with_range_flags, with_ranges
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    to_sorted_tuples,
    write_dump,
)

ANY_UPDATE = "i_major i_minor i_patch"
EXAMPLES = [
    ("Cargo", "1.2.3", "[1.2.3,2.0.0)", "i_minor i_patch"),
    ("Cargo", "0.2", "[0.2.0,0.3.0)", "i_patch i_dev"),
    ("Cargo", "^0", "[0.0.0,1.0.0)", "i_minor i_patch i_dev"),
    ("Cargo", "^0.0", "[0.0.0,0.1.0)", "i_patch i_dev"),
    ("Cargo", "^0.0.3", "[0.0.3,0.0.4)", "i_dev"),
    ("Cargo", "~1", "[1.0.0,2.0.0)", "i_minor i_patch"),
    ("Cargo", "~1.2", "[1.2.0,1.3.0)", "i_patch"),
    ("Cargo", "*", "[0.0.0,inf)", ANY_UPDATE),
    ("Cargo", "0.3.*", "[0.3.0,0.4.0)", "i_patch i_dev"),
    ("Cargo", "1.*.7", "[1.0.0,2.0.0)", "i_minor i_patch"),
    ("Cargo", "= 0.4.1-beta.2", "[0.4.1,0.4.1]", "i_dev"),
    ("Cargo", ">= 0.2, < 0.5", "[0.2.0,0.5.0)", "i_patch i_dev"),
    ("Cargo", ">1.0.0, <1.0.1", "(1.0.0,1.0.1)", ""),
    (
        "Cargo",
        "9223372036854775807",
        "[9223372036854775807.0.0,9223372036854775808.0.0)",
        "i_minor i_patch",
    ),
    ("Rubygems", "1.2", "[1.2.0,1.2.0]", ""),
    ("Rubygems", "=\t01.0.0", "[1.0.0,1.0.0]", ""),
    ("Rubygems", "~> 0.4", "[0.4.0,1.0.0)", "i_minor i_patch i_dev"),
    ("Rubygems", "~> 0.4.2", "[0.4.2,0.5.0)", "i_patch i_dev"),
    ("Rubygems", "~> 1.2, >= 1.2.5", "[1.2.5,2.0.0)", "i_minor i_patch"),
    ("Rubygems", "< 1", "[0.0.0,1.0.0)", "i_minor i_patch i_dev"),
    ("Rubygems", "<= 1", "[0.0.0,1.0.0]", "i_minor i_patch"),
    ("Rubygems", "!= 1.5", "[0.0.0,1.5.0) (1.5.0,inf)", ANY_UPDATE),
    (
        "Rubygems",
        "!= 0, != 10, != 9, < 10",
        "(0.0.0,9.0.0) (9.0.0,10.0.0)",
        "i_minor i_patch",
    ),
    ("Rubygems", " ", "[0.0.0,inf)", ANY_UPDATE),
    ("Packagist", "v1.2", "[1.2.0,1.2.0]", ""),
    ("Packagist", "^0", "[0.0.0,0.1.0)", "i_patch i_dev"),
    ("Packagist", "^0.0.3", "[0.0.3,0.1.0)", "i_patch i_dev"),
    ("Packagist", "~0.3", "[0.3.0,1.0.0)", "i_minor i_patch i_dev"),
    ("Packagist", "~1.2.3", "[1.2.3,1.3.0)", "i_patch"),
    ("Packagist", ">=1.*", "[1.0.0,2.0.0)", "i_minor i_patch"),
    ("Packagist", "1.0.*@dev", "[1.0.0,1.1.0)", "i_patch"),
    ("Packagist", ">=1.1<1.4", "[1.1.0,1.4.0)", "i_patch"),
    ("Packagist", "^1.0 | ^2.0", "[1.0.0,3.0.0)", "i_minor i_patch"),
    ("Packagist", "1.0 - 2.0", "[1.0.0,2.1.0)", "i_minor i_patch"),
    (
        "Packagist",
        "v1.0.0-rc - v2.0.0, !=1.5",
        "[1.0.0,1.5.0) (1.5.0,2.0.0]",
        "i_minor i_patch",
    ),
    ("NPM", "", "[0.0.0,inf)", ANY_UPDATE),
    ("NPM", "1.2.3+build.5", "[1.2.3,1.2.3]", ""),
    ("NPM", "1.x", "[1.0.0,2.0.0)", "i_minor i_patch"),
    ("NPM", "^0.x", "[0.0.0,1.0.0)", "i_minor i_patch i_dev"),
    ("NPM", "^1.x.3", "[1.0.3,2.0.0)", "i_minor i_patch"),
    ("NPM", "~0.2.3-rc.1", "[0.2.3,0.3.0)", "i_patch i_dev"),
    ("NPM", ">=0.1.0 <1.0.0", "[0.1.0,1.0.0)", "i_minor i_patch i_dev"),
    ("NPM", "^0.2.0 || ^3.0.0", "[0.2.0,0.3.0) [3.0.0,4.0.0)", "i_patch"),
    ("NPM", "0.1.0 || >=2.0.0", "[0.1.0,0.1.0] [2.0.0,inf)", "i_major"),
    ("NPM", "<0.0.4 || >=0.0.4", "[0.0.0,inf)", ANY_UPDATE),
    ("NPM", "1.2 - 2", "[1.2.0,3.0.0)", "i_minor i_patch"),
    ("NPM", ">=1.2", "[1.2.0,1.3.0)", "i_patch"),
    ("NPM", "<2", "[2.0.0,3.0.0)", "i_minor i_patch"),
]
INVALID_OR_CONTRADICTORY = {
    "Cargo": [
        ">=2, <1",
        "^1.*",
        "!=1.0.0",
        "v1.0.0",
        "~> 1.0",
        "1.0.0+b7",
        ">=1 <2",
        "9223372036854775808",
    ],
    "Rubygems": ["~> 1", "= 1.2.3.4", ">= 1.0.0.beta", ">= 1,", "*", "^1", "< 0"],
    "Packagist": [
        "^1.0@dev",
        "dev-master",
        "1.2.x",
        "~>1.2",
        "1 ||",
        "1 ||| 2",
        "1.* - 2",
        ">=1.10 - 2",
    ],
    "NPM": [
        ">=1 <2",
        "^*",
        "latest",
        "01.0.0",
        "1.x - 2.x",
        "^1.0.0 ||",
        ">=1.0.0, <2.0.0",
        ">=1.0.0<2.0.0",
        "≥1",
    ],
}
CASES = EXAMPLES + [
    (ecosystem, text, "empty", "i_empty")
    for ecosystem, texts in INVALID_OR_CONTRADICTORY.items()
    for text in texts
]


def _make_requirements_df(spark, rows):
    return make_df(spark, rows, "ecosystem string, requirement string")


@pytest.fixture(scope="module")
def classified(spark) -> dict:
    rows = with_range_flags(
        _make_requirements_df(spark, [case[:2] for case in CASES])
    ).collect()
    return {(row.ecosystem, row.requirement): row for row in rows}


@pytest.mark.parametrize(("ecosystem", "text", "intervals", "flags"), CASES)
def test_requirement_parses_to_expected_intervals_and_flags(
    classified, ecosystem, text, intervals, flags
):
    row = classified[ecosystem, text]
    assert (row.intervals, [flag for flag in FLAGS if row[flag]]) == (
        intervals,
        flags.split(),
    )


def test_long_requirements_are_parsed_without_truncation(spark):
    exact_versions = " || ".join(f"1.0.{patch}" for patch in range(20_000))
    exclusions = ", ".join(f"!= 1.0.{patch}" for patch in range(20_000))
    ranges = with_ranges(
        _make_requirements_df(
            spark,
            [
                ("NPM", exact_versions),
                ("Rubygems", exclusions),
                ("Packagist", f"{exact_versions} oops"),
            ],
        )
    )
    range_counts = dict(
        to_sorted_tuples(ranges.selectExpr("ecosystem", "size(ranges)"))
    )
    assert range_counts == {"NPM": 20_000, "Packagist": 0, "Rubygems": 20_001}


def test_contains_version_respects_inclusive_and_exclusive_bounds(spark):
    ranges = with_ranges(
        _make_requirements_df(spark, [("Rubygems", "> 1.8, <= 1.11, != 1.10")])
    )
    minor_versions = ranges.selectExpr("ranges", "explode(sequence(0, 20)) AS minor")
    matching_versions = minor_versions.filter(
        contains_version("ranges", version_sort_key("1", "minor", "0"))
    )
    assert to_sorted_tuples(matching_versions, "minor") == [(9,), (11,)]


def _random_requirement(rng: Random) -> str:
    def make_constraint() -> str:
        components = rng.choices(
            ["0", "1", "2", "9", "10", "01", "*", "x"], [9, 7, 5, 2, 2, 1, 2, 1], k=3
        )
        version = ".".join(components[: rng.choice([1, 2, 3, 3])])
        operator = rng.choice(["", "", "=", "<", "<=", ">", ">=", "!=", "^", "~", "~>"])
        prefix = rng.choice([""] * 8 + [" ", "v"])
        suffix = rng.choice([""] * 12 + ["-rc.1", "+b", "@dev", "-x"])
        return f"{operator}{prefix}{version}{suffix}"

    separators = [", ", ",", " ", " ", " || ", "||", "|", " - ", ""]
    return make_constraint() + "".join(
        rng.choice(separators) + make_constraint() for _ in range(rng.randrange(4))
    )


def test_random_requirements_match_reference_sql(spark, tmp_path):
    rng = Random(3)
    requirements = [_random_requirement(rng) for _ in range(3000)]
    rows = [
        (ecosystem, None, None, None, None, text, None)
        for ecosystem in ECOSYSTEMS
        for text in requirements
    ]
    dump_dir = write_dump(tmp_path, dump_dependencies=rows)
    expected = run_sql(definitions.build_statement("classify_requirements"), dump_dir)
    assert expected["i_empty"].to_pylist().count(False) > 1000
    assert_same_rows(queries.classify_requirements(spark, dump_dir), expected)
