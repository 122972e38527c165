"""Parse requirement strings into the version ranges they match.

A requirement is split into an array of alternatives, each an array of terms. Every term becomes an interval,
the terms of an alternative are intersected, and the alternatives are unioned. Parsing uses Spark's array
functions, so it needs no shuffle and runs in time linear in the length of the string.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ripeness.functions import ranges
from ripeness.functions.ranges import AFTER, BEFORE, INFINITY, MIN_POSITION
from ripeness.operators.dialects import DIALECTS, DOT, Dialect

_COMPONENT = r"(?:\d++|[xX*])"
_VERSION = rf"{_COMPONENT}(?:{DOT}{_COMPONENT}){{0,2}}+"
_OPERATOR = "from|through|[<>=!~^]*+"
_TERM = rf"(?:{_OPERATOR})[\svV]*+{_VERSION}"

_MATCH_ALL = "*"
_MATCH_NONE = "<0.0.0"


def with_ranges(
    requirements_df: DataFrame, dialects: Mapping[str, Dialect] = DIALECTS
) -> DataFrame:
    """Add a `ranges` column parsed from `ecosystem` and `requirement`. Deduplicate the input first.

    A blank requirement matches every version. One that is invalid in its ecosystem or unsatisfiable keeps
    its row and matches no version.
    """
    terms_sql = _terms_to_intervals(
        _parse_terms(_normalize_requirement(dialects)), dialects
    )
    ranges_sql = ranges.union_sql(
        f"flatten(transform({terms_sql}, terms -> {ranges.intersection_sql('terms')}))"
    )
    # The generator blocks predicate pushdown, which would otherwise re-evaluate the parse expression in each filter.
    return requirements_df.selectExpr("*", f"explode(array({ranges_sql})) AS ranges")


def with_range_flags(
    requirements_df: DataFrame, dialects: Mapping[str, Dialect] = DIALECTS
) -> DataFrame:
    """Like `with_ranges`, but add the ranges as an `intervals` string and the `range_flags` columns."""
    range_cols = [
        ranges.format_ranges("ranges").alias("intervals"),
        *ranges.range_flags("ranges"),
    ]
    return with_ranges(requirements_df, dialects).select(
        *requirements_df.columns, *range_cols
    )


def _case_by_ecosystem(
    dialects: Mapping[str, Dialect], build_sql: Callable[[Dialect], str]
) -> str:
    ecosystems_by_sql: dict[str, list[str]] = {}
    for ecosystem, dialect in dialects.items():
        ecosystems_by_sql.setdefault(build_sql(dialect), []).append(f"'{ecosystem}'")
    cases = (
        f"WHEN ecosystem IN ({', '.join(names)}) THEN {sql}"
        for sql, names in ecosystems_by_sql.items()
    )
    return f"CASE {' '.join(cases)} END"


def _map_terms(alternatives_sql: str, **fields: str) -> str:
    """Build SQL that maps each `term` to a struct of the given fields."""
    struct_args = ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    return f"transform({alternatives_sql}, terms -> transform(terms, term -> named_struct({struct_args})))"


def _normalize_requirement(dialects: Mapping[str, Dialect]) -> str:
    """Build SQL that normalizes a requirement: strip tags, rewrite hyphen ranges and replace invalid input."""

    def strip_tags_if_valid(dialect: Dialect) -> str:
        tagged_version_pattern = (
            rf"({_COMPONENT}(?:{DOT}{_COMPONENT}){{2}}){dialect.tag}"
        )
        return rf"""if(requirement RLIKE r'\A\s*+{dialect.syntax}\s*+\z',
                       regexp_replace(requirement, r'{tagged_version_pattern}', '$1'), NULL)"""

    requirement_sql = rf"""coalesce({_case_by_ecosystem(dialects, strip_tags_if_valid)},
                         if(requirement RLIKE r'\A\s*+\z', '{_MATCH_ALL}', '{_MATCH_NONE}'))"""
    return (
        rf"regexp_replace({requirement_sql}, r'({_VERSION})\s++-', ' from $1 through')"
    )


def _parse_terms(requirement_sql: str) -> str:
    """Build SQL that parses a normalized requirement into one array of term structs per alternative (see `Dialect`)."""
    tokenized_sql = _map_terms(
        rf"transform(split({requirement_sql}, r'\|+'), alternative -> regexp_extract_all(alternative, r'{_TERM}', 0))",
        operator=f"regexp_extract(term, r'{_OPERATOR}', 0)",
        has_wildcard="term RLIKE '[xX*]'",
        leading=r"CAST(regexp_extract_all(regexp_extract(term, '[^xX*]*', 0), r'\d+', 0) AS ARRAY<BIGINT>)",
        third=r"bigint(concat('0', regexp_extract(term, r'\.[^.]*+\.\s*+(\d+)', 1)))",
    )
    return _map_terms(
        tokenized_sql,
        operator="term.operator",
        has_wildcard="term.has_wildcard",
        given="size(term.leading)",
        major="coalesce(get(term.leading, 0), 0L)",
        minor="coalesce(get(term.leading, 1), 0L)",
        third="term.third",
    )


def _terms_to_intervals(terms_sql: str, dialects: Mapping[str, Dialect]) -> str:
    """Map terms to `lo`, `hi` and `excluded`. If a term pins `kept` components, `hi` increments the last pinned one."""
    reads_past_wildcard_sql = _case_by_ecosystem(
        dialects, lambda dialect: dialect.reads_past_wildcard
    )
    resolved_terms_sql = _map_terms(
        terms_sql,
        operator=f"""CASE WHEN {_case_by_ecosystem(dialects, lambda dialect: dialect.is_prefix)} THEN 'prefix'
                          WHEN term.operator != '' THEN term.operator
                          ELSE {_case_by_ecosystem(dialects, lambda dialect: repr(dialect.default_operator))} END""",
        given="term.given",
        major="term.major",
        minor="term.minor",
        patch=f"if(term.given = 3 OR {reads_past_wildcard_sql}, term.third, 0L)",
    )
    pinned_terms_sql = _map_terms(
        resolved_terms_sql,
        operator="term.operator",
        numbers="array(term.major, term.minor, term.patch)",
        named=ranges.numbers_key_sql("array(term.major, term.minor, term.patch)"),
        kept=f"""CASE WHEN term.operator = '^' THEN {_case_by_ecosystem(dialects, lambda dialect: dialect.caret_keeps)}
                      WHEN term.operator LIKE '~%' THEN {_case_by_ecosystem(dialects, lambda dialect: dialect.tilde_keeps)}
                      WHEN term.operator = 'prefix' OR term.operator = 'through' AND term.given < 3 THEN term.given
                      ELSE 0 END""",
    )
    upper_bound_sql = ranges.numbers_key_sql(
        """transform(term.numbers, (number, place) -> CASE WHEN place + 1 < term.kept THEN string(number)
                                                           WHEN place + 1 = term.kept THEN string(number + 1BD)
                                                           ELSE '0' END)"""
    )
    return _map_terms(
        pinned_terms_sql,
        lo=f"""CASE WHEN term.operator IN ('<', '<=', '!=', 'through') THEN '{MIN_POSITION}'
                    ELSE concat(term.named, if(term.operator = '>', '{AFTER}', '{BEFORE}')) END""",
        hi=f"""CASE WHEN term.kept > 0 THEN concat({upper_bound_sql}, '{BEFORE}')
                    WHEN term.operator = '<' THEN concat(term.named, '{BEFORE}')
                    WHEN term.operator IN ('=', '<=', 'through') THEN concat(term.named, '{AFTER}')
                    ELSE '{INFINITY}' END""",
        excluded="if(term.operator = '!=', term.named, NULL)",
    )
