"""A small synthetic dump covering the edge cases the library must handle."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

from tests.support import parse_utc, write_dump

NAMES = [
    "alpha",
    "Alpha",
    "alpha ",
    " alpha",
    'comma,"quote"',
    "back\\slash",
    "line\nbreak",
    "carriage\r\nreturn",
    "#hash",
    "null",
    "nan",
    "café",
    "café",
    "～",
    "\U0001f4e6",
    "cool-x",
    "Cool-x",
    "x-cdn",
    "ghost-12",
    "ghost-12\n",
    "acme/watch-it",
    *(f"plain{i}" for i in range(12)),
]
EDGE_CASE_VERSIONS = [
    "",
    "1.2",
    "dev-master",
    "1.0.0-rc.1",
    "1.0.0-rc.10",
    "1.0.0+b7",
    "1.2.3.4",
    "1.0.0 ",
    "1.0.0\n",
    "١.0.0",
    "0.0.20190101120000",
    "0.9223372036854775807.0",
    "0.9223372036854775808.0",
    "0.0.0000000000000000000000007",
]
EDGE_CASE_DATES = [
    parse_utc("1970-01-01"),
    parse_utc("1969-12-31 23:59:59.999999"),
    parse_utc("1990-01-01"),
    parse_utc("2013-01-01"),
    parse_utc("2018-12-31 23:59:59.999999"),
    parse_utc("2019-01-01"),
    parse_utc("2020-01-01"),
    parse_utc("2020-01-12 05:00:00"),
]
REQUIREMENT_TEMPLATES = [
    "^{}",
    "~{}",
    "~> {}",
    "{}",
    "={}",
    ">={}",
    "<{}",
    "<={}",
    ">{}, <1.0.0",
    "!={}",
    "{} || ^2.0.0",
    "0.0.1 - {}",
    "*",
    " ",
    "",
    "latest",
]


def write_edge_case_dump(folder: Path) -> str:
    rng = Random(7)
    versions = _generate_versions(rng)
    return write_dump(
        folder,
        dump_versions=_inject_nulls_and_duplicates(rng, versions),
        dump_dependencies=_inject_nulls_and_duplicates(
            rng, _generate_dependencies(rng, versions)
        ),
        dump_projects=_inject_nulls_and_duplicates(
            rng, _generate_projects(rng, versions)
        ),
        version_feed=_generate_feed(rng, versions),
    )


def _random_version_number(rng: Random) -> str:
    return f"{rng.choice([0, 0, 0, 1, 2])}.{rng.choice([0, 1, 2, 9, 10])}.{rng.randrange(4)}"


def _random_version(rng: Random) -> str:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_VERSIONS)
    return rng.choice(["", "", "", "", "v", "V", "0"]) + _random_version_number(rng)


def _random_timestamp(rng: Random):
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_DATES)
    return parse_utc("2016-01-01") + timedelta(
        microseconds=rng.randrange(4 * 365 * 86_400_000_000)
    )


def _generate_versions(rng: Random) -> list[tuple]:
    """Generate randomly ordered version histories, so backports are common. One package has a third of the rows."""
    rows = [
        (platform, name, _random_version(rng), _random_timestamp(rng))
        for platform in ("Cargo", "NPM", "Packagist", "npm")
        for name in [*NAMES, ""]
        for _ in range(rng.choice([1, 1, 2, 4, 9]))
    ]
    rows += [
        ("NPM", "hub", _random_version(rng), _random_timestamp(rng))
        for _ in range(len(rows) // 2)
    ]
    rows += [
        ("NPM", "ancient", "1.0.0", parse_utc("1970-01-01")),
        ("Rubygems", "latecomer", "0.1.0", parse_utc("2020-01-05")),
    ]
    return rows


def _generate_dependencies(rng: Random, versions: list[tuple]) -> list[tuple]:
    return [
        (
            platform,
            package,
            version,
            rng.choice(
                [
                    "hub",
                    "alpha",
                    rng.choice([*NAMES, "ancient", "missing", ""]),
                    rng.choice(NAMES),
                ]
            ),
            rng.choice(
                ["runtime", "runtime", "runtime", "runtime", "normal", "Runtime"]
            ),
            rng.choice(REQUIREMENT_TEMPLATES).format(_random_version_number(rng)),
            platform if rng.random() < 0.95 else "Cargo",
        )
        for platform, package, version, _ in versions
        for _ in range(rng.randrange(8))
    ]


def _generate_projects(rng: Random, versions: list[tuple]) -> list[tuple]:
    return [
        (
            platform,
            package,
            rng.choice(["GitHub", "GitHub", "GitHub", "github"]),
            rng.choice(
                [
                    "https://forge.example/a",
                    "https://forge.example/b",
                    "https://forge.example/c",
                    "",
                ]
            ),
            _random_timestamp(rng),
            *(rng.choice([-3, 0, 0, 1, 2, 50, 4096]) for _ in range(8)),
        )
        for platform, package in sorted({row[:2] for row in versions})
        for _ in range(rng.randrange(3))
    ]


def _generate_feed(rng: Random, versions: list[tuple]) -> list[tuple]:
    events = []
    for event_id in range(400):
        platform, package, version, published_at = rng.choice(versions)
        if rng.random() < 0.8:
            version = _random_version(rng)
            published_at = parse_utc("2020-02-01") + timedelta(
                minutes=20 * rng.randrange(200), seconds=rng.randrange(2)
            )
        delay = rng.choice(
            [
                timedelta(seconds=-3),
                timedelta(days=7),
                timedelta(days=7, microseconds=1),
            ]
        )
        fields = _inject_nulls_and_duplicates(
            rng, [(platform, package, version, published_at)]
        )[0]
        events.append((event_id, *fields, published_at + delay))
    return events + rng.sample(events, 60)


def _inject_nulls_and_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows with a few fields set to null and a few rows duplicated."""
    rows_with_nulls = [
        tuple(None if rng.random() < 0.015 else field for field in row) for row in rows
    ]
    return rows_with_nulls + rng.sample(rows_with_nulls, len(rows_with_nulls) // 15)
