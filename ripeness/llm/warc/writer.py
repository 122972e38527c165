"""Write pages to WARC files with payload deduplication.

Only digests are shuffled to find duplicate payloads. Pages are not shuffled unless there are too many duplicate
digests to broadcast.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.llm.files import (
    prepare_output_dir,
    commit_manifest,
    open_for_writing,
    make_task_file_name,
)
from ripeness.llm.frames import text_or_empty
from ripeness.llm.text import iter_slices
from ripeness.llm.warc.records import NO_URL, PAGE_ID_FIELD, serialize, sha1_base32
from ripeness.llm.workers import Batches, rows_to_batch, map_batches
from ripeness.operators.scratch import store

TARGET_FILE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string()), ("length", pa.int64()), ("n_records", pa.int64())]
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = False,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the file manifest.

    Among duplicate payloads of at least `min_revisit_bytes`, the page with the largest id is written as a `response`
    and the others as `revisit` records that refer to it. Rows that tie for that id are all responses sharing one record
    id, as are duplicates whose ids are all null. A null `html` becomes an empty payload, and a null `url` is read back
    as null. Spaces and control characters in a URL are percent-encoded.

    With `compress`, each record is a gzip member. Records are timestamped with `captured_at`, which defaults to now.
    Empty input produces no files. The manifest has the columns `file`, `length`, `n_records` and `path`.
    """
    folder = prepare_output_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = text_or_empty("html").cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digest_groups = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = digest_groups.agg(
        F.expr("if(count(*) > 1, max(page_id), NULL) AS original_id")
    )
    duplicates = store(originals.filter("original_id IS NOT NULL"))

    def write_archives(batches: Batches) -> Batches:
        records = _serialize_records(batches, date)
        for file_idx, first in zip(count(), records):
            name = make_task_file_name(file_idx, ".warc.gz" if compress else ".warc")
            length = 0
            n_records = 0
            with open_for_writing(f"{folder}/{name}") as file:
                for record in chain([first], records):
                    length += file.write(
                        gzip.compress(record, compresslevel=6, mtime=0)
                        if compress
                        else record
                    )
                    n_records += 1
                    if length >= file_bytes:
                        break
            yield rows_to_batch([(name, length, n_records)], _MANIFEST_SCHEMA)

    joined = payloads.join(duplicates.join_side, "digest", "left").select(
        "page_id", "url", "payload", "original_id"
    )
    return commit_manifest(
        map_batches(joined, write_archives, _MANIFEST_SCHEMA), folder
    )


def _serialize_records(batches: Batches, date: str) -> Iterator[bytes]:
    for batch in batches:
        for rows in iter_slices(batch["payload"]):
            for page in zip(*(column.to_pylist() for column in batch[rows])):
                yield _record(*page, date)


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original_id not in (None, page_id)

    def make_record_id(target_page_id: int | None) -> str:
        """Derive a deterministic id from the page and payload, so a revisit can refer to its response without a lookup."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            NO_URL if url is None else re.sub(r"[\x00-\x20\x7f]", _percent_encode, url)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"
