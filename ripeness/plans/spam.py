"""Detect families of auto-published packages that the hand-written spam rules miss.

Packages that share a name pattern form a candidate family. An organic family grows over years and its packages
vary, whereas a script publishes many at once from one template, and they are never updated or depended on.
Families are only ever aggregated, so there is no limit on their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.times import utc_date
from ripeness.operators.joins import lookup_join
from ripeness.operators.scratch import checkpoint
from ripeness.plans import extraction
from ripeness.plans.curation import is_spam
from ripeness.plans.keys import PACKAGE_KEY, SOURCE_TARGET_KEY
from ripeness.sources.dump import Dump

# Weight of each automation signal in a family's score.
SIGNAL_WEIGHTS = {
    "burst_share": 0.4,
    "template_share": 0.3,
    "single_release_share": 0.15,
    "unrequired_share": 0.15,
}

# Minimum count and share of a family's packages first published on one day for that day to count as a burst.
_BURST_PACKAGES = 3
_BURST_SHARE = 0.02

_FAMILY_KEY = ["family", "kind", "ecosystem"]

_ESCAPED_NAME = r"regexp_replace(package, r'[\p{Punct}&&[^-_/@]]', r'\\$0')"

# Expressions that extract the name patterns a family can share, in the format `SpamRule` expects.
_NAME_PATTERNS = (
    ("prefix", r"regexp_extract(package, r'\A[^-_./]++[-_./]', 0)"),
    ("prefix", r"regexp_extract(package, r'\A(?:[^-_./]++[-_./]){2}', 0)"),
    ("suffix", r"regexp_extract(package, r'[-_./][^-_./]++\z', 0)"),
    ("fragment", r"regexp_extract(package, r'/[^-_./]++[-_.]', 0)"),
    (
        "whole_name_pattern",
        rf"if(package RLIKE r'\d', regexp_replace({_ESCAPED_NAME}, r'\d+', r'\\d+'), '')",
    ),
)


def _build_package_features(dump: Dump, study: Study) -> DataFrame:
    """Return each package's first release time, single-release flag, dependency hash and usage. Includes spam."""
    first_at = F.min(
        F.when(F.col("published_at") >= study.earliest_valid, F.col("published_at"))
    )
    packages = (
        extraction.raw_releases(dump, study)
        .filter("package IS NOT NULL")
        .groupBy(PACKAGE_KEY)
        .agg(
            first_at.alias("first_at"),
            F.expr("min(xxhash64(version)) = max(xxhash64(version)) AS is_single"),
        )
    )
    edges = extraction.runtime_dependencies(dump.dependencies, study).select(
        SOURCE_TARGET_KEY
    )
    dependency_features = (
        edges.filter("source != target")
        .distinct()
        .selectExpr(
            "ecosystem",
            "stack(2, source, xxhash64(target), target, NULL) AS (package, requires)",
        )
        .groupBy(PACKAGE_KEY)
        .agg(
            F.expr("bit_xor(requires) AS template"),
            F.expr("bool_or(requires IS NULL) AS is_required"),
        )
    )
    return packages.join(dependency_features, PACKAGE_KEY, "left").withColumns(
        {"first_day": utc_date("first_at"), "is_known": is_spam(study.spam)}
    )


def spam_families(
    dump: Dump, study: Study = Study(), min_packages: int = 5, min_score: float = 0.5
) -> DataFrame:
    """Score each name family with at least `min_packages` packages on signals of automated publishing.

    - `burst_share`: share of packages first published in a burst.
    - `template_share`: share that repeat the family's most common dependency set.
    - `single_release_share` and `unrequired_share`: share never updated, and share with no dependents.
    - `known_share`: share already matched by the study's spam rules.

    `score` is the weighted sum of the first four. `verdict` is `known_spam` if the rules match most of the family,
    else `suspect` if the score is at least `min_score`, else `organic`. A suspect's `kind` and `family` can be
    used as a new spam rule.
    """
    stack_args = ", ".join(
        f"'{kind}', {pattern_expr}" for kind, pattern_expr in _NAME_PATTERNS
    )
    family_expr = f"stack({len(_NAME_PATTERNS)}, {stack_args}) AS (kind, family)"
    members = checkpoint(
        _build_package_features(dump, study)
        .selectExpr("*", family_expr)
        .filter("family != ''")
    )

    families = (
        members.groupBy(_FAMILY_KEY)
        .agg(
            F.expr("count(*) AS packages"),
            F.expr("min(package) AS example"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max(first_at) AS last_at"),
            F.expr("count_if(is_single) / count(*) AS single_release_share"),
            F.expr("count_if(is_required IS NOT TRUE) / count(*) AS unrequired_share"),
            F.expr("count_if(is_known) / count(*) AS known_share"),
        )
        .filter(F.col("packages") >= min_packages)
    )
    daily_counts = (
        members.filter("first_day IS NOT NULL")
        .groupBy(*_FAMILY_KEY, "first_day")
        .count()
    )
    bursts = (
        lookup_join(
            daily_counts.filter(f"count >= {_BURST_PACKAGES}"),
            families.select(*_FAMILY_KEY, "packages"),
            _FAMILY_KEY,
        )
        .filter(f"count >= {_BURST_SHARE} * packages")
        .groupBy(_FAMILY_KEY)
        .agg(F.sum("count").alias("in_bursts"))
    )
    shared_templates = (
        members.filter("template IS NOT NULL")
        .groupBy(*_FAMILY_KEY, "template")
        .count()
        .filter("count > 1")
    )
    templates = shared_templates.groupBy(_FAMILY_KEY).agg(
        F.max("count").alias("from_template")
    )

    return (
        families.join(bursts, _FAMILY_KEY, "left")
        .join(templates, _FAMILY_KEY, "left")
        .selectExpr(
            "ecosystem",
            "kind",
            "family",
            "* EXCEPT (ecosystem, kind, family, in_bursts, from_template)",
            "coalesce(in_bursts, 0) / packages AS burst_share",
            "coalesce(from_template, 0) / packages AS template_share",
            f"{' + '.join(f'{weight}D * {signal}' for signal, weight in SIGNAL_WEIGHTS.items())} AS score",
            f"""CASE WHEN known_share > 0.5 THEN 'known_spam'
                     WHEN score >= {min_score}D THEN 'suspect'
                     ELSE 'organic' END AS verdict""",
        )
    )
