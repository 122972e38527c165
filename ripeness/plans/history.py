"""Release-level and package-level metrics derived from release history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.functions.times import DAY_US, MONTH_US, elapsed_us
from ripeness.functions.versions import NUMBERS, is_pre, phase
from ripeness.operators.ordered import OrderedGroups, running_max
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry


def with_previous_release(histories: OrderedGroups) -> OrderedGroups:
    """Add a `previous` struct with the components and version string of each release's next lower version."""
    return histories.scan(
        NUMBERS, previous=running_max(F.struct(*NUMBERS, "version")).before()
    )


def release_type() -> Column:
    """Classify a release by the most significant version component that differs from `previous`."""
    return F.expr("""CASE WHEN previous IS NULL THEN 'initial'
                WHEN major != previous.major THEN 'major'
                WHEN minor != previous.minor THEN 'minor'
                ELSE 'patch' END AS release_type""")


def release_steps(registry: Registry) -> DataFrame:
    """Compute each release's delta from the next lower version, its release type and a backport flag.

    A backport is a release published after a higher version of its package.
    """
    with_max_rank = registry.histories.scan(
        ["published_at", *NUMBERS], highest_so_far=running_max("rank")
    )
    releases = with_previous_release(with_max_rank).rows().select("*", release_type())
    return releases.selectExpr(
        "ecosystem",
        "package",
        "rank",
        "version",
        "previous.version AS previous_version",
        *(
            f"{component} - previous.{component} AS d_{component}"
            for component in NUMBERS
        ),
        "release_type",
        "highest_so_far > rank AS is_backport",
    )


def package_summary(registry: Registry) -> DataFrame:
    """Summarize each package's release counts, lowest and highest versions, and earliest release per phase."""
    summary = (
        registry.curated_releases.filter(registry.has_valid_date())
        .groupBy(PACKAGE_KEY)
        .agg(
            F.expr("count(*) AS releases"),
            F.expr("count_if(major = 0) AS pre_releases"),
            F.expr("count_if(major > 0) AS post_releases"),
            F.expr("min_by(version, rank) AS first_version"),
            F.expr("min_by(published_at, rank) AS first_at"),
            F.expr("max_by(version, rank) AS latest_version"),
            F.expr("max_by(published_at, rank) AS latest_at"),
            F.expr("max(rank) AS highest_rank"),
            phase(F.max("major") == 0).alias("phase"),
            F.expr("min_by(rank, if(major = 0, rank_date, NULL)) AS first_pre_rank"),
            F.expr("min(if(major = 0, published_at, NULL)) AS first_pre_at"),
            F.expr("min_by(rank, if(major > 0, rank_date, NULL)) AS first_post_rank"),
            F.expr("min(if(major > 0, published_at, NULL)) AS first_post_at"),
        )
    )
    return summary.selectExpr("ecosystem", "* EXCEPT (ecosystem)")


def phase_spans(registry: Registry) -> DataFrame:
    """Return the duration and release cadence of each package's pre-1.0.0 and post-1.0.0 phases.

    `delay_days` divides the time from the earliest to the latest date by the number of releases, not by
    the number of gaps between them.
    """
    return package_phases(registry).select(
        "ecosystem",
        "package",
        "phase",
        "releases",
        "age_months",
        "earliest_at",
        "latest_at",
        "delay_days",
    )


def package_phases(registry: Registry) -> DataFrame:
    """Compute the `phase_spans` columns plus `age_us`, the exact time from lowest to highest version."""
    spans = registry.releases.groupBy(*PACKAGE_KEY, phase(is_pre()).alias("phase")).agg(
        F.expr("count(*) AS releases"),
        F.expr(
            "min(struct(major, minor, patch, published_at)).published_at AS lowest_at"
        ),
        F.expr(
            "max(struct(major, minor, patch, published_at)).published_at AS highest_at"
        ),
        F.expr("min(published_at) AS earliest_at"),
        F.expr("max(published_at) AS latest_at"),
    )
    age = elapsed_us("lowest_at", "highest_at")
    # Divide only once so that equal fractions produce the same double and tie in rank tests.
    delay = elapsed_us("earliest_at", "latest_at") / F.expr(
        f"nullif(releases, 1) * {DAY_US}D"
    )
    return spans.withColumns(
        {"age_us": age, "age_months": age / MONTH_US, "delay_days": delay}
    )
