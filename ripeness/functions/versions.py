"""Column expressions for parsing and formatting versions and classifying their phase (0.y.z or >=1.0.0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRE = "0.y.z"
POST = ">=1.0.0"
PHASES = (PRE, POST)

NUMBERS = ("major", "minor", "patch")


def _bounded_integer_pattern(max_value: int) -> str:
    """Build a regex matching a complete digit sequence no greater than `max_value`. Leading zeros are allowed."""
    digits = str(max_value)
    shorter_pattern = rf"\d{{1,{len(digits) - 1}}}+"
    same_length_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"(?>(?:{shorter_pattern}|0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])}))(?!\d))"


BIGINT_PATTERN = _bounded_integer_pattern(2**63 - 1)

_VERSION_CORE_PATTERN = (
    rf"\A[vV]?({BIGINT_PATTERN})\.({BIGINT_PATTERN})\.({BIGINT_PATTERN})"
)


def version_status(version_col: str = "version") -> Column:
    """Classify a version as `release` (major.minor.patch), `prerelease` (with any suffix) or `non_compliant`."""
    text = F.col(version_col)
    return (
        F.when(text.rlike(rf"{_VERSION_CORE_PATTERN}\z"), "release")
        .when(text.rlike(_VERSION_CORE_PATTERN), "prerelease")
        .otherwise("non_compliant")
    )


def version_parts(version_col: str = "version") -> dict[str, Column]:
    """Parse any string into major, minor, patch and misc (suffix) columns. Missing parts are null."""

    def extract_group(group: int) -> Column:
        return F.nullif(
            F.regexp_extract(version_col, rf"(?s){_VERSION_CORE_PATTERN}(.*)", group),
            F.lit(""),
        )

    components = {
        name: extract_group(group).cast("bigint")
        for group, name in enumerate(NUMBERS, start=1)
    }
    return {**components, "misc": extract_group(4)}


def release_numbers(version_col: str = "version") -> dict[str, Column]:
    """Extract major, minor and patch columns. A fast path for versions already validated as releases."""
    return {
        "major": F.expr(
            f"try_cast(trim(LEADING 'vV' FROM substring_index({version_col}, '.', 1)) AS BIGINT)"
        ),
        "minor": F.expr(
            f"try_cast(substring_index(substring_index({version_col}, '.', 2), '.', -1) AS BIGINT)"
        ),
        "patch": F.expr(f"try_cast(substring_index({version_col}, '.', -1) AS BIGINT)"),
    }


def format_version() -> Column:
    """Join the major, minor and patch columns with dots. Return null if any of them is null."""
    return F.expr("concat(string(major), '.', string(minor), '.', string(patch))")


def is_pre(major_col: str = "major") -> Column:
    """Check whether a version is below 1.0.0."""
    return F.col(major_col) == 0


def phase(pre_flag: Column | str) -> Column:
    """Map a pre-1.0.0 flag, such as `is_pre()` or `i_dev`, to its phase label."""
    return F.when(
        F.col(pre_flag) if isinstance(pre_flag, str) else pre_flag, PRE
    ).otherwise(POST)
