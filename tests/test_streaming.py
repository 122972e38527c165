"""Tests that streaming jobs match their batch results after a crash, a restart and additional input."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ripeness import Dump, Registry, definitions
from ripeness.sources import schemas
from ripeness.sources.dump import read_version_feed
from ripeness.streaming import releases
from ripeness.streaming.dependencies import RequirementMix
from ripeness.streaming.live_table import run_streams
from ripeness.streaming.sources import file_stream, replay_as_stream
from ripeness.streaming.static_side import BucketedLookupTable
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    parse_utc,
    get_executed_plan,
    run_sql,
    stop_before_publishing,
    to_sorted_tuples,
)

JOBS = {
    "stream_curate_releases": lambda stream, state_dir, dump: releases.clean_releases(
        stream, state_dir
    ),
    "stream_daily_release_mix": lambda stream, state_dir, dump: releases.daily_release_mix(
        stream, state_dir
    ),
    "stream_release_bursts": lambda stream, state_dir, dump: releases.ReleaseBursts(
        stream, state_dir
    ),
    "stream_barrier_crossings": lambda stream, state_dir, dump: releases.BarrierCrossings(
        stream, state_dir, Registry.from_dump(dump)
    ),
    "stream_requirement_mix": RequirementMix,
}


def _write_input_files(input_dir: Path, *tables: pa.Table) -> None:
    input_dir.mkdir(exist_ok=True)
    for table in tables:
        pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def _make_events_table(*rows) -> pa.Table:
    return make_arrow_table(rows, schemas.VERSION_FEED)


def _make_release_event(event_id: int, published_at: str) -> tuple:
    return (
        event_id,
        "NPM",
        "alpha",
        f"0.0.{event_id}",
        parse_utc(published_at),
        parse_utc(published_at),
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, awkward_dump, tmp_path, name
):
    source = "dump_dependencies" if name == "stream_requirement_mix" else "version_feed"
    table = pq.read_table(f"{awkward_dump}/{source}.parquet")
    shuffled_indices = Random(6).sample(range(table.num_rows), table.num_rows)
    first_batch, second_batch, third_batch = (
        table.take(shuffled_indices[offset::3]) for offset in range(3)
    )

    def create_job():
        stream = file_stream(
            spark, str(tmp_path / "inbox"), TABLE_SCHEMAS[source], files_per_batch=1
        )
        return JOBS[name](
            stream, str(tmp_path / "state"), Dump.from_parquet(spark, awkward_dump)
        )

    _write_input_files(tmp_path / "inbox", first_batch, second_batch)
    with stop_before_publishing("1-changes"), pytest.raises(
        StreamingQueryException, match="SimulatedStop"
    ):
        run_streams(create_job())
    _write_input_files(tmp_path / "inbox", third_batch)
    job = create_job()
    run_streams(job)

    assert_same_rows(
        job.read(), run_sql(definitions.build_statement(name), awkward_dump)
    )
    if isinstance(job, RequirementMix):
        assert_same_rows(
            job.edges(),
            run_sql(definitions.build_statement("curate_dependencies"), awkward_dump),
        )


def test_rejected_events_are_deduplicated_and_stored_with_reason(spark, tmp_path):
    now = parse_utc("2020-02-01")
    events = {
        "release": (1, "NPM", "alpha", "1.0.0", now, now),
        "other_platform": (2, None, "alpha", "1.0.0", now, now),
        "incomplete": (3, "NPM", "", "1.0.0", now, now),
        "spam": (4, "NPM", "cool-x", "1.0.0", now, now),
        "non_compliant": (5, "NPM", "alpha", "1.0", now, now),
        "prerelease": (6, "NPM", "alpha", "1.0.0-rc", now, now),
    }
    _write_input_files(
        tmp_path / "inbox",
        _make_events_table(*events.values()),
        _make_events_table(*events.values()),
    )
    feed = file_stream(spark, str(tmp_path / "inbox"), schemas.VERSION_FEED, 1)
    rejected = releases.rejected_events(feed, str(tmp_path / "state"))
    run_streams(rejected)
    assert to_sorted_tuples(rejected.read()) == [
        (*event, reason) for reason, event in events.items() if reason != "release"
    ]


def test_out_of_order_event_merges_two_sessions(spark, tmp_path):
    start_event = _make_release_event(1, "2020-02-01 10:30:00")
    end_event = _make_release_event(2, "2020-02-01 12:30:00")
    _write_input_files(tmp_path / "inbox", _make_events_table(start_event, end_event))
    feed = file_stream(spark, str(tmp_path / "inbox"), schemas.VERSION_FEED, 1)
    bursts = releases.ReleaseBursts(feed, str(tmp_path / "state"))
    run_streams(bursts)
    assert to_sorted_tuples(bursts.read(), "announcements") == [(1,), (1,)]

    _write_input_files(
        tmp_path / "inbox",
        _make_events_table(start_event, _make_release_event(3, "2020-02-01 11:30:00")),
    )
    run_streams(bursts)

    assert to_sorted_tuples(bursts.read()) == [
        ("NPM", "alpha", start_event[4], end_event[4], 3)
    ]


def test_event_arriving_months_late_is_counted_in_disk_backed_state(spark, tmp_path):
    feed = file_stream(spark, str(tmp_path), schemas.VERSION_FEED, 1)
    daily_mix = releases.daily_release_mix(feed, str(tmp_path / "_state"))
    events = []
    for event_id, day in enumerate(["2020-09-01", "2020-10-01", "2020-02-01"]):
        events.append(_make_release_event(event_id, day))
        _write_input_files(tmp_path, _make_events_table(*events))
        run_streams(daily_mix)
    assert to_sorted_tuples(daily_mix.read(), "on_time") == [(1,)] * 3
    assert list((tmp_path / "_state").rglob("*.changelog"))


def _batch_sizes(stream, checkpoint_dir: Path) -> list[int]:
    sizes = []
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: sizes.append(batch.count())
    )
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(
        availableNow=True
    ).start().awaitTermination()
    return sizes


def test_replay_delivers_all_rows_in_multiple_batches(spark, awkward_dump, tmp_path):
    stream = replay_as_stream(
        spark, f"{awkward_dump}/version_feed.parquet", schemas.VERSION_FEED, batches=4
    )
    sizes = _batch_sizes(stream, tmp_path)
    assert (len(sizes), sum(sizes)) == (
        4,
        read_version_feed(spark, awkward_dump).count(),
    )


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    _write_input_files(
        tmp_path / "feed",
        *[_make_events_table(_make_release_event(1, "2020-02-01"))] * 6,
    )
    stream = replay_as_stream(spark, str(tmp_path / "feed"), schemas.VERSION_FEED)
    in_place_stream = stream.filter(
        f"contains(_metadata.file_path, '{tmp_path}/feed/')"
    )
    assert _batch_sizes(in_place_stream, tmp_path / "progress") == [2, 2, 2]


def test_small_batch_prunes_lookup_buckets_without_shuffle(spark):
    lookup_table = BucketedLookupTable(
        spark.range(5000).selectExpr("string(id) AS key", "id AS value"), ["key"]
    )
    matched_df = lookup_table.matching(
        spark.sql("SELECT explode(array('7', '7', '4999', 'unknown', NULL)) AS key")
    )
    assert sorted(map(tuple, matched_df.collect())) == [("4999", 4999), ("7", 7)]
    assert "PushedFilters: [In(_bucket" in get_executed_plan(
        matched_df
    ) and "Exchange hash" not in get_executed_plan(matched_df)
    assert (
        lookup_table.matching(
            spark.range(3000, 6000).selectExpr("string(id) AS key")
        ).count()
        == 2000
    )


def test_dependency_batches_enable_aqe_for_skew_joins(spark, awkward_dump, tmp_path):
    aqe_flags = set()

    class Probe(RequirementMix):
        def store_batch(self, batch, batch_id):
            aqe_flags.add(
                "AdaptiveSparkPlan"
                in get_executed_plan(batch.groupBy("target").count())
            )

    dependencies = replay_as_stream(
        spark, f"{awkward_dump}/dump_dependencies.parquet", schemas.DUMP_DEPENDENCIES
    )
    run_streams(
        Probe(dependencies, str(tmp_path), Dump.from_parquet(spark, awkward_dump))
    )
    assert aqe_flags == {True}
