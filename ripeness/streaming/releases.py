"""Live tables maintained from the release announcement feed.

Events may arrive years late, out of order and more than once. No table here drops late events: each is an
aggregation whose result is independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripeness.config import Study
from ripeness.functions.numeric import safe_divide
from ripeness.functions.times import (
    elapsed_months,
    elapsed_us,
    time_bucket,
    to_micros,
    utc_date,
)
from ripeness.functions.versions import NUMBERS, is_pre
from ripeness.operators.scratch import checkpoint
from ripeness.plans import curation
from ripeness.plans.candidates import candidate_profile
from ripeness.plans.extraction import in_ecosystems
from ripeness.plans.keys import PACKAGE_KEY
from ripeness.plans.registry import Registry
from ripeness.streaming.live_table import LiveTable
from ripeness.streaming.static_side import BucketedLookupTable

ON_TIME_LIMIT = timedelta(days=7)
SESSION_GAP = timedelta(hours=1)


def _is_on_time() -> Column:
    return elapsed_us("published_at", "received_at") <= to_micros(ON_TIME_LIMIT)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id` across all batches.

    Every event ID is kept in state, since a watermark would also drop late first deliveries. `session.SETTINGS`
    stores that state on disk in RocksDB.
    """
    return events.dropDuplicates(["event_id"])


def clean_releases(feed: DataFrame, folder: str, study: Study = Study()) -> LiveTable:
    """Return one row per release, deduplicated as in curation, with its first and last arrival times."""
    keys = ["ecosystem", "package", *NUMBERS]
    releases = curation.clean_release_rows(feed, study).groupBy(keys)
    arrival_aggs = [
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ]
    return LiveTable(
        releases.agg(*curation.latest_listing_aggs(), *arrival_aggs), keys, folder
    )


def rejected_events(feed: DataFrame, folder: str, study: Study = Study()) -> LiveTable:
    """Return the deduplicated events that `clean_releases` filters out, with the rejection `reason`."""
    reason = F.when(
        F.col("platform").isin(*study.ecosystems), curation.release_status(study)
    )
    labelled = feed.withColumn("ecosystem", F.col("platform")).withColumn(
        "reason", reason.otherwise("other_platform")
    )
    rejected = labelled.filter("reason != 'release'").drop("ecosystem")
    return LiveTable(deduplicate_events(rejected), ["event_id"], folder)


def daily_release_mix(
    feed: DataFrame, folder: str, study: Study = Study()
) -> LiveTable:
    """Count on-time and late events per ecosystem and publication day, with the share of on-time ones below 1.0.0."""
    valid_releases = curation.clean_release_rows(feed, study).filter(
        F.col("published_at") >= study.earliest_valid
    )
    events = deduplicate_events(valid_releases)
    counts = events.groupBy(
        "ecosystem", utc_date("published_at").alias("release_day")
    ).agg(
        F.count_if(_is_on_time()).alias("on_time"),
        F.count_if(~_is_on_time()).alias("late"),
        F.count_if(_is_on_time() & is_pre()).alias("pre_on_time"),
    )
    with_share = counts.withColumn("pre_share", safe_divide("pre_on_time", "on_time"))
    return LiveTable(with_share, ["ecosystem", "release_day"], folder)


class BarrierCrossings(LiveTable):
    """One alert per 0.y.z package in the registry that announces a stable release. Late events update the alert."""

    def __init__(self, feed: DataFrame, folder: str, registry: Registry):
        profiles = (
            candidate_profile(registry)
            .filter("post_releases = 0")
            .select(*PACKAGE_KEY, "created_at", "dependents")
        )
        self._watched = BucketedLookupTable(profiles, PACKAGE_KEY)
        first_stable_releases = (
            curation.clean_release_rows(feed, registry.study)
            .filter(registry.has_valid_date() & ~is_pre())
            .groupBy(PACKAGE_KEY)
            .agg(F.min(F.struct("published_at", *NUMBERS, "version")).alias("crossing"))
        )
        super().__init__(
            first_stable_releases,
            PACKAGE_KEY,
            folder,
            self._alerts(first_stable_releases, profiles).schema,
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        crossings = checkpoint(batch)
        super().store_batch(
            self._alerts(crossings, self._watched.matching(crossings)), batch_id
        )

    @staticmethod
    def _alerts(crossings: DataFrame, profiles: DataFrame) -> DataFrame:
        return crossings.join(profiles, PACKAGE_KEY).select(
            "ecosystem",
            "package",
            "crossing.version",
            F.expr("crossing.published_at AS crossed_at"),
            elapsed_months("created_at", "crossing.published_at").alias(
                "months_in_pre"
            ),
            F.expr("coalesce(dependents, 0) AS dependents"),
        )


class ReleaseBursts(LiveTable):
    """Publishing sessions per package: sequences of on-time announcements at most `gap` apart.

    The stream keeps one row per package and time bucket of width `gap`. All events in a bucket belong to
    one session, so reads only need to merge adjacent buckets, and a late event that bridges two sessions
    needs no retraction. A package's bucket count is bounded by the time range, regardless of event volume.
    """

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        study: Study = Study(),
        gap: timedelta = SESSION_GAP,
    ):
        self._gap_us = to_micros(gap)
        events = in_ecosystems(feed, study.ecosystems).filter(
            F.expr("package != ''") & _is_on_time()
        )
        buckets = (
            deduplicate_events(events)
            .groupBy(
                *PACKAGE_KEY, time_bucket("published_at", self._gap_us).alias("slot")
            )
            .agg(
                F.min("published_at").alias("started_at"),
                F.max("published_at").alias("ended_at"),
                F.count("*").alias("announcements"),
            )
        )
        super().__init__(buckets, [*PACKAGE_KEY, "slot"], folder)

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        package_window = Window.partitionBy(PACKAGE_KEY).orderBy("slot")
        is_same_session = (
            elapsed_us(F.lag("ended_at").over(package_window), "started_at")
            <= self._gap_us
        )
        buckets = (
            super()
            .read()
            .withColumn("opens", ~F.coalesce(is_same_session, F.lit(False)))
        )
        return (
            buckets.withColumn("session", F.count_if("opens").over(package_window))
            .groupBy("ecosystem", "package", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("announcements").alias("announcements"),
            )
            .drop("session")
        )
