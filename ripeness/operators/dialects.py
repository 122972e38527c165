"""Version requirement syntax and semantics for each package registry.

A requirement is a disjunction of alternatives, an alternative is a conjunction of terms, and a term is an
operator applied to a version. All repetitions in the patterns are possessive, so input of any length is
validated in a single pass without recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

from ripeness.functions.versions import BIGINT_PATTERN

DOT = r"\s*+\.\s*+"


@dataclass(frozen=True)
class Dialect:
    """A registry's requirement syntax and its registry-specific semantics.

    Semantics are SQL expressions over the `term` struct, which has `operator`, zero-filled `major` and `minor`,
    `has_wildcard`, and `given`, the number of numeric components before any wildcard.

    Attributes:
        syntax: Regex matching a complete, valid, non-blank requirement.
        tag: Regex matching the ignored suffix that may follow a three-component version.
        default_operator: Operator applied to a version that has none.
        caret_keeps: Number of leading components pinned by `^`.
        tilde_keeps: Number of leading components pinned by `~` or `~>`.
        is_prefix: Condition under which a term matches every version it is a prefix of, regardless of operator.
        reads_past_wildcard: Condition under which a patch number is used even though it follows a wildcard.
    """

    syntax: str
    tag: str
    default_operator: str = "="
    caret_keeps: str = (
        "least(term.given, CASE WHEN term.major > 0 THEN 1 WHEN term.minor > 0 THEN 2 ELSE 3 END)"
    )
    tilde_keeps: str = "least(term.given, 2)"
    is_prefix: str = "term.has_wildcard"
    reads_past_wildcard: str = "false"


_ALL_BUT_LAST_NUMBER = "greatest(term.given - 1, 1)"
_V_PREFIX = r"(?:[vV]\s*+)?+"
_HYPHEN_TAG = r"\s*+-\s*+[0-9A-Za-z.-]++"
_NUMBER_OR_STAR = rf"(?:{BIGINT_PATTERN}|\*)"


def _version_pattern(component: str, tag: str, prefix: str = "") -> str:
    return rf"{prefix}{component}(?>(?:{DOT}{component}){{2}}(?:{tag})?+|{DOT}{component}|)"


def _list_pattern(item: str, separator: str) -> str:
    return rf"(?>{item})(?:{separator}(?>{item}))*+"


def _hyphen_range_pattern(version: str) -> str:
    return rf"{version}\s++-\s++{version}"


def _build_cargo_dialect() -> Dialect:
    with_operator = (
        rf"(?:[<>]=?|[=~^])\s*+{_version_pattern(BIGINT_PATTERN, _HYPHEN_TAG)}"
    )
    term = f"{with_operator}|{_version_pattern(_NUMBER_OR_STAR, _HYPHEN_TAG)}"
    return Dialect(_list_pattern(term, r"\s*+,\s*+"), _HYPHEN_TAG, default_operator="^")


def _build_npm_dialect() -> Dialect:
    number = rf"(?!0\d){BIGINT_PATTERN}"
    identifiers = _list_pattern("[0-9A-Za-z-]++", r"\.")
    tag = rf"(?:-{identifiers})?+(?:\+{identifiers})?+"
    operator = r"(?:[<>]=?|=|[~^](?=[\svV]*+\d))?+"
    term = rf"{operator}\s*+{_version_pattern(rf'(?:{number}|[xX*])', tag, _V_PREFIX)}"
    alternative = (
        _hyphen_range_pattern(_version_pattern(number, tag, _V_PREFIX))
        + "|"
        + _list_pattern(term, r"\s++")
    )
    return Dialect(
        _list_pattern(alternative, r"\s*+\|\|\s*+"),
        tag,
        is_prefix="term.given < 3 AND term.operator IN ('', '=', '<', '<=', '>', '>=')",
        reads_past_wildcard="term.operator = '^' AND term.major > 0",
    )


def _build_packagist_dialect() -> Dialect:
    tag = "[0-9A-Za-z@.-]++"
    comparator = (
        rf"(?:[<>!]=|[<>=~^])?+\s*+{_version_pattern(_NUMBER_OR_STAR, tag, _V_PREFIX)}"
    )
    term = f"{_hyphen_range_pattern(_version_pattern(BIGINT_PATTERN, tag, _V_PREFIX))}|{comparator}"
    return Dialect(
        _list_pattern(term, r"\s*+(?:,|\|\|?)?+\s*+"),
        tag,
        caret_keeps="if(term.major > 0, 1, 2)",
        tilde_keeps=_ALL_BUT_LAST_NUMBER,
    )


def _build_rubygems_dialect() -> Dialect:
    operator = rf"(?:[<>!]=|[<>=]|~>(?=\s*+\d++{DOT}))?+"
    term = rf"{operator}\s*+{_version_pattern(BIGINT_PATTERN, _HYPHEN_TAG)}"
    return Dialect(
        _list_pattern(term, r"\s*+,\s*+"), _HYPHEN_TAG, tilde_keeps=_ALL_BUT_LAST_NUMBER
    )


DIALECTS = {
    "Cargo": _build_cargo_dialect(),
    "NPM": _build_npm_dialect(),
    "Packagist": _build_packagist_dialect(),
    "Rubygems": _build_rubygems_dialect(),
}
