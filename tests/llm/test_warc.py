"""WARC round-trip tests. The pages, fake records and corrupt files are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from ripeness import definitions
from ripeness.llm.queries import archived_pages
from ripeness.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpus import sort_nulls_last, generate_text, with_clashing_columns
from tests.support import assert_same_rows, parse_utc, make_df, to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def _record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  file:x\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return header + block + b"\r\n\r\n"


FAKE_RECORD = _record(b"forged").decode()
# The last fake record ends at the same offset as its enclosing record, so it is followed by a real record.
FAKE_RECORD_PAYLOADS = [
    FAKE_RECORD * 40,
    "WARC/1.1\r\n" * 900,
    f"x\r\n\r\n{FAKE_RECORD}y",
    FAKE_RECORD[:-4],
]
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(FAKE_RECORD_PAYLOADS)
    ),
    (10, None, None),
    (11, "", ""),
    (12, "http://example.com/é", "same 🙂"),
    (None, "http://example.com/none", "same 🙂"),
    *[(14, "http://example.com/twice", "same 🙂")] * 2,
    (15, "http://example.com/long", generate_text(1, 20_000)),
]


def _list_warc_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("*.warc*"))


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_small_byte_ranges(spark, tmp_path, compress):
    output_dir = tmp_path / "with space%20"
    pages_df = with_clashing_columns(make_df(spark, PAGES, PAGE_SCHEMA)).coalesce(1)
    manifest_df = write_warc(
        pages_df, str(output_dir), compress=compress, file_bytes=1500
    )
    assert (
        sum(count for (count,) in to_sorted_tuples(manifest_df, "n_records"))
        == len(PAGES)
        and len(_list_warc_files(output_dir)) > 1
    )

    records_df = resolve_revisits(read_warc(spark, str(output_dir), range_bytes=700))
    expected = sort_nulls_last(
        (page_id, url, (html or "").encode()) for page_id, url, html in PAGES
    )
    assert to_sorted_tuples(records_df, "page_id", "url", "payload") == expected
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert to_sorted_tuples(revisits_df, "page_id", "refers_to", "payload_bytes") == [
        (10, 11, 0),
        (12, 14, 9),
        (None, 14, 9),
    ]


def test_record_follows_warc_format_and_url_cannot_inject_headers(spark, tmp_path):
    page_df = make_df(
        spark, [(7, "http://example.com/a b\r\nContent-Length: 0", "hi")], PAGE_SCHEMA
    )
    write_warc(page_df, str(tmp_path), captured_at=parse_utc("2024-05-06 07:08:09"))
    warc_header, http_header, payload, remainder = (
        _list_warc_files(tmp_path)[0].read_bytes().split(b"\r\n\r\n")
    )
    assert (payload, remainder) == (b"hi", b"") and http_header.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert {
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2024-05-06T07:08:09Z",
        "WARC-Target-URI: http://example.com/a%20b%0D%0AContent-Length:%200",
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC",
        f"Content-Length: {len(http_header) + 6}",
    } <= set(warc_header.decode().split("\r\n"))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    shuffling_spark, tmp_path
):
    pages_df = make_df(
        shuffling_spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    actual = to_sorted_tuples(
        read_warc(shuffling_spark, str(tmp_path)),
        "page_id",
        "record_type",
        "payload_bytes",
    )
    assert actual == [
        (1, "response", 2),
        (2, "response", 2),
        (3, "revisit", 0),
        (4, "response", 3),
    ]


def test_reads_third_party_files_without_parsing_nested_gzip_members_as_records(
    spark, tmp_path
):
    blocks = [gzip.compress(_record(b"inner")) * 3, b"plain"]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(_record(block), compresslevel=0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), range_bytes=150)
    assert to_sorted_tuples(records_df, "payload", "url", "page_id") == sorted(
        (block, "file:x", None) for block in blocks
    )


def test_corrupt_file_error_includes_byte_offset(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        _record(b"whole") + _record(b"cut off")[:-6] + _record(b"after the cut")
    )
    with pytest.raises(
        ValueError, match=f"cut.warc is damaged.* {len(_record(b'whole'))}$"
    ):
        read_warc(spark, str(tmp_path))


def test_ignores_failed_attempt_files_and_does_not_overwrite_committed_output(
    spark, tmp_path
):
    pages_df = make_df(spark, [(1, "u", "a")], PAGE_SCHEMA)
    (tmp_path / "0000000-00000-lost.warc").write_bytes(_record(b"lost")[:20])
    write_warc(pages_df, str(tmp_path))
    assert to_sorted_tuples(read_warc(spark, str(tmp_path)), "payload") == [(b"a",)]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        _list_warc_files(tmp_path)
        == resolve_revisits(read_warc(spark, str(tmp_path))).collect()
        == []
    )


def test_archived_pages_match_reference_sql_on_sample_data(spark, sample_dump):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{sample_dump}/pages.parquet'"
        )
        expected = pa.table(
            connection.sql(definitions.build_statement("archived_pages"))
        )
    assert_same_rows(archived_pages(spark, sample_dump), expected)
