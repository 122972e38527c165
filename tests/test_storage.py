"""Tests for keyed table upserts and scratch storage."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ripeness.operators import scratch
from ripeness.operators.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    cleanup_scratch,
    create_scratch_folder,
    scratch_table,
)
from ripeness.session import with_concurrent_writers
from ripeness.sources.folders import Folder
from ripeness.sources.keyed_table import KeyedTable
from tests.support import make_df, to_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value long"


def _make_keyed_table(spark, table_dir: Path, **options) -> KeyedTable:
    return KeyedTable(
        spark, str(table_dir), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], **options
    )


def test_upsert_replaces_by_key_is_idempotent_and_compacts(spark, tmp_path):
    table = _make_keyed_table(spark, tmp_path, max_parts=2, keep_history=True)
    assert (table.last_commit(), to_sorted_tuples(table.read())) == (None, [])

    expected = {}
    for commit_id, rows in enumerate(
        [{"a": 9, "b": 9}, {"b": 5, "c": 5}, {"b": 1}, {}, {"a": None}]
    ):
        table.upsert(make_df(spark, rows.items(), KEY_VALUE_SCHEMA), commit_id)
        table.upsert(make_df(spark, [("repeat", 0)], KEY_VALUE_SCHEMA), commit_id)
        expected |= rows
        assert to_sorted_tuples(table.read()) == sorted(expected.items())

    assert to_sorted_tuples(table.read(as_of=1)) == [("a", 9), ("b", 5), ("c", 5)]
    assert all("2-part" in path for path in table.read(as_of=2).inputFiles())


def test_small_upserts_avoid_rewriting_large_parts_and_keep_storage_bounded(
    spark, tmp_path
):
    table = _make_keyed_table(spark, tmp_path)
    table.upsert(spark.range(100_000).selectExpr("string(id) AS key", "0L AS value"), 0)
    for commit_id in range(1, 101):
        table.upsert(spark.sql(f"SELECT '{commit_id}' AS key, 1L AS value"), commit_id)

    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 100_300
    )
    assert len(list(tmp_path.glob("*-part-*"))) < 20
    reopened = _make_keyed_table(spark, tmp_path)
    assert reopened.last_commit() == 100
    assert to_sorted_tuples(reopened.read().selectExpr("count(*)", "sum(value)")) == [
        (100_000, 100)
    ]


def test_scratch_data_is_stored_in_configured_checkpoint_dir_until_cleanup(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    monkeypatch.setattr(scratch, "_own_folders", {})
    (tmp_path / "another-application").mkdir()
    assert all(
        str(tmp_path) in path for path in scratch_table(session.range(3)).inputFiles()
    )
    checkpointed_df = checkpoint(session.range(3))
    assert list(tmp_path.rglob("rdd-*")) and checkpointed_df.count() == 3

    cleanup_scratch(session)

    assert [path.name for path in tmp_path.iterdir()] == ["another-application"]


def test_checkpoints_are_deleted_on_application_exit(tmp_path):
    script = f"""
from pathlib import Path
from ripeness.operators.scratch import checkpoint
from ripeness.session import build_session
spark = build_session("local[1]", {{"{CHECKPOINT_SETTING}": "{tmp_path}"}})
checkpoint(spark.range(3))
assert list(Path("{tmp_path}").rglob("rdd-*"))
spark.stop()
"""
    # Capturing output until EOF also waits for the JVM to exit, because it inherits the pipes.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
    )
    assert [
        path
        for path in tmp_path.rglob("*")
        if path.is_file() or "ripeness" in path.name
    ] == []


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.passing_table(spark.range(3)) as table:
        folder = Folder(spark, table.inputFiles()[0]).parent
        assert folder.exists() and table.count() == 3
    assert not folder.exists()


def test_discard_rejects_folder_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).discard()


def test_write_once_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "table").write_text("someone's data")
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path / "table").write_once(spark.range(3))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["someone's data"]


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(session, "table")


def test_concurrent_writers_inherit_session_config_without_mutating_it(strained_spark):
    original_conf = strained_spark.conf.getAll
    df = with_concurrent_writers(strained_spark.range(3), folders=2)
    assert strained_spark.conf.getAll == original_conf
    assert original_conf.items() < df.sparkSession.conf.getAll.items()
    assert to_sorted_tuples(df) == [(0,), (1,), (2,)]
