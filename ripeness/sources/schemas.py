"""Explicit schemas for every table that the library reads. No types are inferred."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ripeness.functions.ranges import FLAGS

TEXT = StringType()
COUNT = LongType()
MOMENT = TimestampType()
FLAG = BooleanType()


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Collection[str], required: Iterable[str], source: str
) -> None:
    if missing := [name for name in required if name not in available]:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_REPOSITORY_COUNTS = dict.fromkeys(
    (
        "dependent_projects",
        "stars",
        "forks",
        "watchers",
        "issues",
        "contributors",
        "size_kb",
    ),
    COUNT,
)

DUMP_VERSIONS = _schema(platform=TEXT, package=TEXT, version=TEXT, published_at=MOMENT)
DUMP_DEPENDENCIES = _schema(
    platform=TEXT,
    source=TEXT,
    version=TEXT,
    target=TEXT,
    kind=TEXT,
    requirement=TEXT,
    target_platform=TEXT,
)
DUMP_PROJECTS = _schema(
    platform=TEXT,
    package=TEXT,
    host=TEXT,
    repository=TEXT,
    created_at=MOMENT,
    dependent_packages=COUNT,
    **_REPOSITORY_COUNTS,
)
DUMP_RECORDS = _schema(record_id=COUNT, file_kind=TEXT, csv_text=TEXT)
VERSION_FEED = _schema(
    event_id=COUNT,
    platform=TEXT,
    package=TEXT,
    version=TEXT,
    published_at=MOMENT,
    received_at=MOMENT,
)

# In the stage tables, `ecosystem` is a partition column derived from the folder name.
_REPOSITORIES = _schema(
    package=TEXT, repository=TEXT, created_at=MOMENT, **_REPOSITORY_COUNTS
)
RAW_TABLES = {
    "releases": _schema(package=TEXT, version=TEXT, published_at=MOMENT),
    "dependencies": _schema(source=TEXT, version=TEXT, target=TEXT, requirement=TEXT),
    "repositories": _REPOSITORIES,
    "report": _schema(
        releases=COUNT,
        packages=COUNT,
        dependencies_loaded=COUNT,
        dependencies_runtime=COUNT,
        dependencies_kept=COUNT,
        repositories_loaded=COUNT,
        repositories_kept=COUNT,
    ),
}
CURATED_TABLES = {
    "releases": _schema(
        package=TEXT,
        version=TEXT,
        major=COUNT,
        minor=COUNT,
        patch=COUNT,
        rank=COUNT,
        published_at=MOMENT,
        rank_date=COUNT,
    ),
    "dependencies": _schema(
        source=TEXT,
        version=TEXT,
        target=TEXT,
        requirement=TEXT,
        rank=COUNT,
        intervals=TEXT,
        **dict.fromkeys(FLAGS, FLAG),
    ),
    "repositories": _REPOSITORIES,
    "report": _schema(dataset=TEXT, outcome=TEXT, row_count=COUNT, packages=COUNT),
}
