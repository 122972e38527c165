"""A Parquet table with one row per key and atomic, idempotent upserts."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripeness.operators.grouping import last_per_group, union_all
from ripeness.sources.folders import Folder

_MANIFEST = "parts.json"
# A part is compacted once the newer parts total this fraction of its row count.
_COMPACTION_RATIO = 0.5


class _Part(NamedTuple):
    folder: str
    rows: int


class KeyedTable:
    """A merge-on-read table of parts in decreasing size, where newer parts override older ones. Keys must not be null.

    Each upsert writes its rows as a new part. Once there are `max_parts` parts, it also compacts the preceding small
    ones, but rewrites a large part only when the changes reach half its size. This keeps write amplification
    logarithmic, however large the table is.

    Each commit publishes a manifest of the active parts, so the table stays readable after an interruption and no
    directory listing is needed. Concurrent writers are not supported. Without `keep_history`, a superseded part
    written by this instance is deleted at the next compaction, which limits how far back `as_of` can read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_parts: int = 8,
        keep_history: bool = False,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._max_parts = max_parts
        self._keep_history = keep_history
        self._known_commits = 0
        self._own_parts: dict[str, Folder] = {}
        self._superseded: list[Folder] = []

    def last_commit(self) -> int | None:
        """Return the latest commit ID, found by exponential search, or None if there are no commits."""

        def is_missing(commit_id: int) -> bool:
            return not self._commit_folder(commit_id).is_complete()

        step = 1
        while not is_missing(self._known_commits + step - 1):
            self._known_commits, step = self._known_commits + step, 2 * step
        search_range = range(self._known_commits, self._known_commits + step - 1)
        self._known_commits += bisect_left(search_range, True, key=is_missing)
        return self._known_commits - 1 if self._known_commits else None

    def upsert(self, df: DataFrame, commit_id: int) -> None:
        """Insert or replace rows, which must have unique keys. Commit IDs count from zero, like streaming batch IDs.

        Replaying a commit leaves the table unchanged but still evaluates `df`, as stateful streaming requires.
        """
        if self._commit_folder(commit_id).is_complete():
            df.write.format("noop").mode("overwrite").save()
            return
        parts = self._parts(commit_id - 1)
        retained_count = self._parts_to_keep(parts)
        new_part = self._write(df, commit_id)
        parts_to_compact = (
            [*parts[retained_count:], new_part] if retained_count < len(parts) else []
        )
        if parts_to_compact:
            new_part = self._write(
                self._overlay(parts_to_compact).hint("rebalance"), commit_id
            )
        self._commit_folder(commit_id).write_text_once(
            _MANIFEST, json.dumps([*parts[:retained_count], new_part])
        )
        if parts_to_compact and not self._keep_history:
            self._retire(parts_to_compact)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at commit `as_of`."""
        parts = self._parts(self.last_commit() if as_of is None else as_of)
        if not parts:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._folder.spark.range(0).select(null_columns)
        return self._overlay(parts)

    def _parts(self, commit_id: int | None) -> list[_Part]:
        if commit_id is None or commit_id < 0:
            return []
        if not self._commit_folder(commit_id).is_complete():
            raise FileNotFoundError(f"{self._folder.path} has no commit {commit_id}")
        return [
            _Part(*part)
            for part in json.loads(self._commit_folder(commit_id).read_text(_MANIFEST))
        ]

    def _parts_to_keep(self, parts: list[_Part]) -> int:
        """Return how many of the oldest parts the next upsert excludes from compaction."""
        if len(parts) >= self._max_parts:
            for index, part in enumerate(parts[:-1]):
                if (
                    sum(newer_part.rows for newer_part in parts[index + 1 :])
                    >= _COMPACTION_RATIO * part.rows
                ):
                    return index
        return len(parts)

    def _overlay(self, parts: list[_Part]) -> DataFrame:
        """Return the latest row for each key. The first and largest part is only anti-joined, not aggregated."""
        base_df, *deltas = (self._load(part.folder) for part in parts)
        if not deltas:
            return base_df
        changes_df = union_all(
            delta.withColumn("_layer", F.lit(index))
            for index, delta in enumerate(deltas)
        )
        value_columns = [name for name in self._schema.names if name not in self._keys]
        latest_df = last_per_group(
            changes_df, self._keys, ["_layer", *value_columns]
        ).select(self._schema.names)
        return latest_df.unionByName(base_df.join(changes_df, self._keys, "left_anti"))

    def _retire(self, compacted: list[_Part]) -> None:
        for folder in self._superseded:
            folder.discard()
        self._superseded = [
            self._own_parts.pop(part.folder)
            for part in compacted
            if part.folder in self._own_parts
        ]

    def _write(self, df: DataFrame, commit_id: int) -> _Part:
        folder = self._folder.new_child(f"{commit_id:010d}-part")
        self._own_parts[folder.name] = folder
        df.select(self._schema.names).write.mode("append").parquet(folder.path)
        return _Part(folder.name, self._load(folder.name).count())

    def _load(self, name: str) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(
            (self._folder / name).path
        )

    def _commit_folder(self, commit_id: int) -> Folder:
        return self._folder / f"{commit_id:010d}-changes"
