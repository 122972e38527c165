"""Tests for the corpus pipeline, end to end and per stage, on a synthetic corpus."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from ripeness.llm.token_shards import read_token_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import make_arrow_table, make_df, to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 400) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 400).replace(" ", " | ") for doc_id in range(100, 110)
}
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[0],
    201: CLEAN_DOCS[2].replace("the ", "The  "),
    202: f"{generate_text(202, 200)} {BENCHMARK_ITEM}",
    203: None,
}


def _write_tables(data_dir, texts: dict) -> str:
    tables = {
        "documents": (
            [
                (doc_id, text, "en", "ab"[doc_id % 2], None)
                for doc_id, text in texts.items()
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(doc_id, 1, 0) for doc_id in range(40)] + [(100, 0, None)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, (rows, schema_ddl) in tables.items():
        pq.write_table(
            make_arrow_table(rows, StructType.fromDDL(schema_ddl)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_shards_reflect_filtering_deduplication_and_sampling(spark, tmp_path):
    data_dir = _write_tables(tmp_path, CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS)
    output_dir = str(tmp_path / "shards")
    index_df = corpus_pipeline.run(spark, data_dir, output_dir)

    copy_counts = Counter(
        doc_id
        for (doc_id,) in to_sorted_tuples(
            read_token_shards(spark, output_dir), "doc_id"
        )
    )
    assert (
        copy_counts.keys() <= CLEAN_DOCS.keys()
        and index_df.count() == copy_counts.total()
    )
    # Two equally sized sources with weights 5 and 2 get sampling rates of 10/7 and 4/7.
    assert {copy_counts[doc_id] for doc_id in CLEAN_DOCS if doc_id % 2 == 0} == {1, 2}
    assert {copy_counts[doc_id] for doc_id in CLEAN_DOCS if doc_id % 2 == 1} == {0, 1}


@pytest.mark.parametrize(
    "stage, n_rows",
    [
        (stage, n_rows)
        for (_, stage), n_rows in zip(
            corpus_pipeline.STAGES, [4, 7, 11, 11, 11], strict=True
        )
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, stage, n_rows):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_text(1, 50_000)),
        (11, CLEAN_DOCS[3]),
        (11, CLEAN_DOCS[3]),
        (None, CLEAN_DOCS[4]),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA)
    )
    data_dir = _write_tables(tmp_path, {})

    result_df = stage(spark, docs_df, data_dir)

    assert result_df.count() == n_rows
    assert (
        stage is corpus_pipeline.write_token_ids or result_df.columns == docs_df.columns
    )
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
