"""Test curation and the basic analyses against a small, hand-verified release history."""

from __future__ import annotations

import pytest

from ripeness import Dump, Registry, SpamRule, Study
from ripeness.config import utc
from ripeness.plans import activity, barrier, cadence, history, prevalence, versions
from ripeness.sources import schemas
from tests.support import parse_utc, make_df, to_sorted_tuples, write_dump

VERSIONS = [
    ("NPM", "alpha", "0.1.0", parse_utc("2018-01-01")),
    ("NPM", "alpha", "0.2.0", parse_utc("2018-01-31")),
    ("NPM", "alpha", "v0.2.0", parse_utc("2018-02-01")),
    ("NPM", "alpha", "1.0.0-rc.1", parse_utc("2018-03-01")),
    ("NPM", "alpha", "1.0.0", parse_utc("2018-04-01")),
    ("NPM", "alpha", "1.0.0", None),
    ("NPM", "alpha", "0.2.1", parse_utc("2019-06-01")),
    ("NPM", "beta", "0.0.1", parse_utc("1970-01-01")),
    ("NPM", "beta", "0.9.0", parse_utc("2018-12-01")),
    ("NPM", "beta", "0.10.0", parse_utc("2019-03-01")),
    ("NPM", "cool-x", "1.0.0", parse_utc("2019-01-01")),
    ("Cargo", "cool-x", "1.0.0", parse_utc("2019-01-01")),
    ("Cargo", "alpha", "2.0.0", parse_utc("2017-01-01")),
]
DEPENDENCIES = [
    ("NPM", "alpha", "0.2.0", "beta", "runtime", "^0.9.0", "NPM"),
    ("NPM", "alpha", "1.0.0", "beta", "runtime", "^0.10.0", "NPM"),
    ("NPM", "alpha", "1.0.0", "alpha", "runtime", "latest", "NPM"),
    ("NPM", "alpha", "1.0.0", "cool-x", "runtime", "*", "NPM"),
    ("NPM", "beta", "0.9.0", "alpha", "normal", "*", "NPM"),
    ("Cargo", "alpha", "2.0.0", "cool-x", "normal", "1", "Cargo"),
]


@pytest.fixture(scope="module")
def dump(spark, tmp_path_factory) -> Dump:
    dump_dir = tmp_path_factory.mktemp("history")
    return Dump.from_parquet(
        spark,
        write_dump(dump_dir, dump_versions=VERSIONS, dump_dependencies=DEPENDENCIES),
    )


@pytest.fixture(scope="module")
def npm(dump) -> Registry:
    return Registry.from_dump(dump, Study(ecosystems=("NPM",)))


def test_releases_are_deduplicated_and_ranked_by_version_and_date(dump):
    releases_df = Registry.from_dump(dump).curated_releases
    assert to_sorted_tuples(
        releases_df, "ecosystem", "package", "rank", "version", "rank_date"
    ) == [
        ("Cargo", "alpha", 1, "2.0.0", 1),
        ("Cargo", "cool-x", 1, "1.0.0", 1),
        ("NPM", "alpha", 1, "0.1.0", 1),
        ("NPM", "alpha", 2, "v0.2.0", 2),
        ("NPM", "alpha", 3, "0.2.1", 4),
        ("NPM", "alpha", 4, "1.0.0", 3),
        ("NPM", "beta", 1, "0.0.1", 1),
        ("NPM", "beta", 2, "0.9.0", 2),
        ("NPM", "beta", 3, "0.10.0", 3),
    ]


def test_edges_are_dropped_for_superseded_version_strings_and_repeated_for_duplicate_rows(
    npm,
):
    assert to_sorted_tuples(
        npm.curated_dependencies, "version", "rank", "target", "intervals"
    ) == [
        *[("1.0.0", 4, "alpha", "empty")] * 2,
        *[("1.0.0", 4, "beta", "[0.10.0,0.11.0)")] * 2,
    ]


def test_backport_is_flagged_and_does_not_affect_latest_release_or_activity(npm):
    assert to_sorted_tuples(
        history.release_steps(npm).filter("is_backport"), "version", "release_type"
    ) == [("0.2.1", "patch")]
    assert to_sorted_tuples(npm.latest, "version", "is_active") == [
        ("0.10.0", True),
        ("1.0.0", False),
    ]


def test_crossing_ecdf_counts_later_backport_as_update(npm):
    assert to_sorted_tuples(barrier.crossing_ecdf(npm), "measure", "reading") == [
        ("time", 3.0),
        ("updates", 3.0),
    ]


def test_placeholder_date_leaves_gap_in_ranks(npm):
    beta_df = history.package_summary(npm).filter("package = 'beta'")
    assert to_sorted_tuples(beta_df, "releases", "first_version", "highest_rank") == [
        (2, "0.9.0", 3)
    ]


@pytest.mark.parametrize(("observed_by", "events"), [("lowest", 1), ("highest", 0)])
def test_inactivity_survival_observes_events_by_lowest_or_highest_release(
    npm, observed_by, events
):
    assert to_sorted_tuples(
        activity.inactivity_survival(npm, observed_by).filter("phase = '0.y.z'"),
        "events",
    ) == [(events,)]


def test_single_ecosystem_has_no_pairwise_comparisons(npm):
    assert to_sorted_tuples(cadence.delay_between_ecosystems(npm)) == []


def test_study_period_and_spam_rules_are_configurable(dump):
    rule = SpamRule("NPM", suffixes=("eta",))
    study = Study(
        ("NPM",), start=utc(2018, 1, 1), end=utc(2019, 1, 1), snapshots=2, spam=(rule,)
    )
    assert to_sorted_tuples(
        prevalence.package_snapshots(Registry.from_dump(dump, study)),
        "k",
        "package",
        "version",
    ) == [
        (0, "alpha", "0.1.0"),
        (1, "alpha", "1.0.0"),
        (1, "cool-x", "1.0.0"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"ecosystems": ()},
        {"ecosystems": ("npm",)},
        {"start": utc(2021, 1, 1)},
        {"snapshots": 1},
    ],
)
def test_study_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Study(**settings)


def _make_versions_df(spark, version_strings):
    return make_df(
        spark,
        [("NPM", "alpha", version, None) for version in version_strings],
        schemas.DUMP_VERSIONS,
    )


def test_split_versions_parses_numbers_and_suffix(spark):
    expected = {
        "V0.10.0": ("release", "0.10.0"),
        "01.002.3": ("release", "1.2.3"),
        "0.0.9223372036854775807": ("release", "0.0.9223372036854775807"),
        "v01.2.3-rc.1": ("prerelease", "1.2.3-rc.1"),
        "1.2.3.4": ("prerelease", "1.2.3.4"),
        "1.2.3\n": ("prerelease", "1.2.3\n"),
        "0.0.9223372036854775808": ("non_compliant", None),
        "1.2": ("non_compliant", None),
        "=1.2.3": ("non_compliant", None),
        "": ("non_compliant", None),
    }
    parsed = to_sorted_tuples(
        versions.split_versions(_make_versions_df(spark, expected)),
        "version",
        "status",
        "canonical",
    )
    assert {
        version: (status, canonical) for version, status, canonical in parsed
    } == expected


def test_order_versions_sorts_numerically_with_prereleases_first(spark):
    expected_ranks = {
        "0.9.0": 1,
        "0.10.0": 2,
        "1.0.0-rc.10": 3,
        "1.0.0-rc.2": 4,
        "1.0.0": 5,
        "v1.0.0": 5,
    }
    assert (
        dict(
            to_sorted_tuples(
                versions.order_versions(_make_versions_df(spark, expected_ranks)),
                "version",
                "place",
            )
        )
        == expected_ranks
    )
