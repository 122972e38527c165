"""Detect batches of script-published packages, even when they share a name token with legitimate packages.

`spam.spam_families` scores a name family as a whole, so thirty generated plugins go undetected among thousands of
real ones. This module sessionizes packages that share a word by publish time and scores each batch separately.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.times import elapsed_us, to_micros
from ripeness.operators.joins import lookup_join
from ripeness.operators.ordered import OrderedGroups, row_number, running_max
from ripeness.operators.scratch import scratch_table
from ripeness.plans import extraction
from ripeness.plans.curation import is_spam
from ripeness.plans.keys import PACKAGE_KEY, SOURCE_KEY, SOURCE_TARGET_KEY
from ripeness.sources.dump import Dump

_WORD_KEY = ["word", "ecosystem"]
_BATCH_KEY = [*_WORD_KEY, "first_place"]


def find_publishing_batches(
    dump: Dump,
    study: Study = Study(),
    max_gap: timedelta = timedelta(hours=2),
    min_packages: int = 10,
    min_similarity: float = 0.3,
) -> DataFrame:
    """Find batches of at least `min_packages` new packages that share a `word`, with gaps of at most `max_gap`.

    A word is a lowercased name token of three or more letters. Each package is dated by its first version with a
    valid date. `similarity` is the mean Jaccard similarity between the dependency sets of consecutive packages, so it
    stays high when a template changes gradually; two empty sets count as identical. The `verdict` is `known_spam` if
    the study's rules match most of the batch, else `suspect` if it reaches `min_similarity`, else `unrelated`.
    """
    batch_members = scratch_table(_sessionize_by_word(dump, study, max_gap))
    batches = scratch_table(
        batch_members.groupBy(_BATCH_KEY)
        .agg(
            F.expr("min(first_at) AS started_at"),
            F.expr("max(first_at) AS ended_at"),
            F.expr("count(*) AS packages"),
            F.expr("min_by(package, place) AS example"),
            F.avg(is_spam(study.spam).cast("int")).alias("known_share"),
        )
        .filter(F.col("packages") >= max(min_packages, 2))
    )
    sources = lookup_join(
        batch_members, batches.select(*_BATCH_KEY, "packages"), _BATCH_KEY
    ).withColumnRenamed("package", "source")
    dependencies = extraction.runtime_dependencies(dump.dependencies, study).filter(
        "target != ''"
    )
    distances = (
        lookup_join(
            dependencies.select(SOURCE_TARGET_KEY).distinct(), sources, SOURCE_KEY
        )
        .withColumn("step", F.expr("explode(array(place, place + 1))"))
        .filter("step > first_place AND step < first_place + packages")
        .groupBy(*_BATCH_KEY, "step", "target")
        .agg(F.expr("count(*) = 1 AS is_one_sided"))
        .groupBy(*_BATCH_KEY, "step")
        .agg(F.expr("avg(int(is_one_sided)) AS distance"))
        .groupBy(_BATCH_KEY)
        .agg(F.expr("sum(distance) AS distance"))
    )
    return batches.join(distances, _BATCH_KEY, "left").selectExpr(
        *(
            "ecosystem",
            "word",
            "started_at",
            "ended_at",
            "packages",
            "example",
            "known_share",
        ),
        "1 - coalesce(distance, 0) / (packages - 1) AS similarity",
        f"""CASE WHEN known_share > 0.5 THEN 'known_spam'
                 WHEN similarity >= {min_similarity}D THEN 'suspect'
                 ELSE 'unrelated' END AS verdict""",
    )


def _sessionize_by_word(dump: Dump, study: Study, max_gap: timedelta) -> DataFrame:
    """Return one row per package and word, with its publish order (`place`) and session start (`first_place`)."""
    valid_releases = extraction.raw_releases(dump, study).filter(
        F.col("published_at") >= study.earliest_valid
    )
    words = F.expr(
        r"explode(array_distinct(regexp_extract_all(lower(package), r'\p{L}{3,}', 0)))"
    )
    package_words = (
        valid_releases.groupBy(PACKAGE_KEY)
        .agg(F.min("published_at").alias("first_at"))
        .withColumn("word", words)
    )
    order_by = ["first_at", "package"]
    is_same_session = elapsed_us("previous_at", "first_at") <= to_micros(max_gap)
    return (
        OrderedGroups.of(package_words, _WORD_KEY)
        .scan(
            order_by, place=row_number(), previous_at=running_max("first_at").before()
        )
        .scan(
            order_by,
            first_place=running_max(
                F.when(is_same_session, None).otherwise(F.col("place"))
            ),
        )
        .rows()
    )
