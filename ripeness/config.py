"""Study configuration. All dates are UTC timestamps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Supported registries, spelled as in the dump. Their order determines the order of ecosystem pairs.
ECOSYSTEMS = ("Cargo", "NPM", "Packagist", "Rubygems")


def utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


@dataclass(frozen=True)
class SpamRule:
    """Name patterns for an ecosystem's auto-published packages. Matching is case-sensitive; regexes use Java syntax."""

    ecosystem: str
    prefixes: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()
    fragments: tuple[str, ...] = ()
    whole_name_patterns: tuple[str, ...] = ()


# Package name patterns from known spam campaigns.
KNOWN_SPAM = (
    SpamRule(
        "NPM",
        prefixes=(
            "@ryancavanaugh/pkg",
            "all-packages-",
            "cool-",
            "neat-",
            "wowdude-",
            "npmdoc-",
            "npmtest-",
            "npm-ghost-",
        ),
        suffixes=("-cdn",),
        whole_name_patterns=(r"ghost-\d+",),
    ),
    SpamRule("Packagist", fragments=("/watch-",)),
)


@dataclass(frozen=True)
class Study:
    """The scope and time range of a study.

    Attributes:
        ecosystems: The registries to include.
        start: Start of the reporting range, inclusive.
        end: End of the reporting range, inclusive.
        censor: The dump's cutoff time. Events not observed by then are right-censored.
        earliest_valid: Earlier release dates are placeholders; the analyses ignore such releases.
        activity_window: Maximum age of a package's highest version for the package to count as active.
        snapshots: The number of evenly spaced snapshots from `start` to `end`, inclusive.
        repository_host: The only host whose repository records are used.
        spam: Rules matching the package names to drop.
    """

    ecosystems: tuple[str, ...] = ECOSYSTEMS
    start: datetime = utc(2013, 1, 1)
    end: datetime = utc(2020, 1, 1)
    censor: datetime = utc(2020, 1, 12)
    earliest_valid: datetime = utc(1990, 1, 1)
    activity_window: timedelta = timedelta(days=365)
    snapshots: int = 30
    repository_host: str = "GitHub"
    spam: tuple[SpamRule, ...] = KNOWN_SPAM

    def __post_init__(self) -> None:
        selected = set(self.ecosystems)
        if (
            not selected
            or not selected <= set(ECOSYSTEMS)
            or len(selected) < len(self.ecosystems)
        ):
            raise ValueError(
                f"ecosystems must be distinct names out of {ECOSYSTEMS}, not {self.ecosystems}"
            )
        if any(
            timestamp.tzinfo is None
            for timestamp in (self.start, self.end, self.censor, self.earliest_valid)
        ):
            raise ValueError("the dates of a study need a time zone")
        if self.start >= self.end:
            raise ValueError("the reporting range must start before it ends")
        if self.snapshots < 2:
            raise ValueError(
                "a study needs at least two snapshots, one at each end of the range"
            )

    @property
    def extraction_rules(self) -> str:
        """All settings that affect the raw tables, serialized as a string."""
        return repr({"repository_host": self.repository_host})

    @property
    def curation_rules(self) -> str:
        """All settings that affect the curated tables, serialized as a string."""
        return repr({"repository_host": self.repository_host, "spam": self.spam})

    @property
    def active_since(self) -> datetime:
        """The activity cutoff: a package is active at `end` if its highest version was published at or after it."""
        return self.end - self.activity_window

    @property
    def last_full_year(self) -> int:
        """The last complete calendar year as of the end of the reporting range."""
        return self.end.astimezone(timezone.utc).year - 1


@dataclass(frozen=True)
class ShortlistRules:
    """Criteria for shortlisting packages for maintainer interviews. Ages are relative to the censor date."""

    places: int = 5
    max_idle_days: int = 365
    min_age_days: int = 365
    min_pre_dependencies: int = 1
    crossed_max_days_ago: int = 364
    crossed_min_days_ago: int = 15
    crossed_min_pre_releases: int = 2
    crossed_min_post_releases: int = 2
    crossed_min_dependents: int = 5
    crossed_min_post_dependencies: int = 1
    uncrossed_min_pre_releases: int = 20
    uncrossed_min_dependents: int = 50
