"""Read WARC files in parallel byte ranges by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so tasks first emit every
candidate with the offset of its successor. The real records are exactly those reachable from offset zero, and are
found by pointer jumping: each task compresses the chains within its range, then Spark doubles the remaining pointers.
The number of iterations is logarithmic in the number of ranges per file. Only offsets are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.llm.files import MANIFEST, open_for_reading, read_manifest
from ripeness.llm.text import SLICE_BYTES
from ripeness.llm.warc.records import (
    NO_URL,
    PAGE_ID_FIELD,
    ArchiveRange,
    Record,
    sha1_base32,
)
from ripeness.llm.workers import Batches, rows_to_batch, map_batches
from ripeness.operators.joins import lookup_join
from ripeness.operators.scratch import checkpoint, scratch_table
from ripeness.operators.skew import get_shuffle_partitions
from ripeness.sources.folders import Folder

RANGE_BYTES = 1 << 23

_RANGE_COLUMNS = ("path", "length", "start")
_CANDIDATE_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        *((name, pa.int64()) for name in ("length", "offset", "successor")),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        *(
            (name, pa.string())
            for name in ("record_type", "record_id", "refers_to_record", "date", "url")
        ),
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Run `read_archives` on the files in a folder's manifest, falling back to all its `.warc` and `.warc.gz` files."""
    if (Folder(spark, folder) / MANIFEST).exists():
        return read_archives(read_manifest(spark, folder), range_bytes)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return read_archives(files, range_bytes)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return one row per record in the files given by `path` and `length`, either uncompressed or gzipped per record.

    The columns are `path`, `offset`, `record_type`, `record_id`, `refers_to_record`, `date`, `url`, `page_id`, and the
    stored `payload` with its `payload_bytes` and `payload_digest` (base32 SHA-1). Missing fields are null.

    Record boundaries are verified eagerly. A file whose record chain does not end at EOF is corrupt and raises a
    `ValueError` with the offset. Empty files produce no records. `range_bytes` does not affect the result.
    """
    spark = files.sparkSession
    archives = checkpoint(
        files.select("path", "length").filter("length > 0").distinct()
    )
    n_ranges = f"(length + {range_bytes - 1}) div {range_bytes}"
    max_ranges, total_ranges = archives.selectExpr(
        f"nvl(max({n_ranges}), 1)", f"nvl(sum({n_ranges}), 1)"
    ).first()
    n_tasks = min(total_ranges, 4 * get_shuffle_partitions(spark))

    def iter_ranges(batches: Batches) -> Iterator[tuple[str, int, int, ArchiveRange]]:
        for batch in batches:
            for path, length, start in zip(
                *(batch[name].to_pylist() for name in _RANGE_COLUMNS)
            ):
                stop = min(length, (start // range_bytes + 1) * range_bytes)
                with open_for_reading(path) as file:
                    yield path, length, start, ArchiveRange(file, start, stop)

    def find_candidates(batches: Batches) -> Batches:
        for path, length, _, archive in iter_ranges(batches):
            offsets, successors = (
                np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T
            )
            pointers = zip(
                offsets.tolist(), _find_exit_offsets(offsets, successors).tolist()
            )
            yield rows_to_batch(
                [(path, length, *pointer) for pointer in pointers], _CANDIDATE_SCHEMA
            )

    def read_records(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for path, _, start, archive in iter_ranges(batches):
            for offset, record in archive.records_from(start):
                rows.append((path, offset, *_record_to_row(record)))
                if (
                    buffered_bytes := buffered_bytes + len(record.block) + 1
                ) > 4 * SLICE_BYTES:
                    yield rows_to_batch(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield rows_to_batch(rows, _RECORD_SCHEMA)

    ranges = archives.selectExpr(
        "*", f"explode(sequence(0, length - 1, {range_bytes})) AS start"
    ).repartition(n_tasks)
    candidates = scratch_table(map_batches(ranges, find_candidates, _CANDIDATE_SCHEMA))
    entry_points = _find_reachable_candidates(candidates, max_ranges)
    _validate_record_chains(archives, entry_points)
    verified_ranges = entry_points.selectExpr(
        "path", "length", "offset AS start"
    ).repartition(n_tasks)
    return map_batches(verified_ranges, read_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced record, and add that record's page id as `refers_to`.

    These columns are null if the referenced record is missing. `records` is scanned twice, so materialize it first,
    and drop `payload` if only its size and digest are needed.
    """
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    targets = originals.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    )
    revisits = records.filter(is_revisit).drop("refers_to", *payload_columns)
    resolved = lookup_join(
        revisits,
        targets.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    return originals.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate in a range, return the first offset on its chain that is not a candidate in that range."""
    successor_indices = np.minimum(
        np.searchsorted(offsets, successors), len(offsets) - 1
    )
    pointers = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    while (pointers != (doubled := pointers[pointers])).any():
        pointers = doubled
    return successors[pointers]


def _find_reachable_candidates(
    candidates: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return the candidates reachable from offset zero: the first real record of each range that has one.

    After `k` iterations the first `2^k` nodes of each chain are marked, and every `jump` spans `2^k` pointers.
    """
    target_offsets = candidates.selectExpr(
        "path", "explode(array(0L, successor)) AS offset"
    ).distinct()
    entry_points = candidates.join(target_offsets, ["path", "offset"], "left_semi")
    chains = scratch_table(
        entry_points.selectExpr("*", "successor AS jump", "offset = 0 AS is_reached")
    )
    for _ in range((max_chain_length - 1).bit_length()):
        newly_reached = chains.filter("is_reached").selectExpr(
            "path", "jump AS offset", "true AS is_reached_now"
        )
        next_jumps = chains.selectExpr("path", "offset AS jump", "jump AS doubled")
        joined = chains.join(newly_reached, ["path", "offset"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        is_reached_expr = "is_reached OR is_reached_now IS NOT NULL AS is_reached"
        chains = scratch_table(
            joined.selectExpr(
                *_CANDIDATE_SCHEMA.names, "doubled AS jump", is_reached_expr
            )
        )
    return chains.filter("is_reached")


def _validate_record_chains(archives: DataFrame, entry_points: DataFrame) -> None:
    ends = archives.selectExpr("*", "0L AS successor").union(
        entry_points.select("path", "length", "successor")
    )
    corrupt_file = (
        ends.groupBy("path", "length")
        .agg(F.max("successor").alias("end"))
        .filter("end != length")
        .first()
    )
    if corrupt_file:
        raise ValueError(
            f"{corrupt_file.path} is damaged: no whole record starts at offset {corrupt_file.end}"
        )


def _record_to_row(record: Record) -> tuple:
    field_names = ("warc-type", "warc-record-id", "warc-refers-to", "warc-date")
    url = record.fields.get("warc-target-uri")
    page_id = record.fields.get(PAGE_ID_FIELD.lower(), "")
    payload = record.payload
    return (
        *map(record.fields.get, field_names),
        None if url == NO_URL else url,
        int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        len(payload),
        sha1_base32(payload),
        payload,
    )
