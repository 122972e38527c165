"""Tests for Python worker memory usage during and after a task."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa

from ripeness.llm import token_shards, workers
from ripeness.llm.queries import TRAINING_LAYOUT, TRAINING_TOKENIZER
from ripeness.llm.text import SLICE_BYTES
from ripeness.llm.vocabularies import read_tokenizer_definition


def test_encodes_large_batch_in_bounded_slices():
    text = "some words " * 1000
    batch = pa.record_batch({"doc_id": range(400), "text": [text] * 400})
    encoded_slices = token_shards._encode_batches(
        iter([batch]), read_tokenizer_definition(TRAINING_TOKENIZER), TRAINING_LAYOUT
    )
    doc_counts = [len(encoded_slice.doc_ids) for encoded_slice in encoded_slices]
    assert sum(doc_counts) == 400 and max(doc_counts) * len(text) <= SLICE_BYTES


def test_task_releases_unused_memory_on_completion(monkeypatch):
    mock_pool, mock_df = Mock(), Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    monkeypatch.setattr(workers, "ship_library", Mock())
    batch = pa.record_batch({"id": [1]})
    workers.map_batches(mock_df, lambda batches: batches, batch.schema)
    task_fn, _ = mock_df.mapInArrow.call_args.args
    assert list(task_fn(iter([batch]))) == [batch]
    mock_pool.release_unused.assert_called_once()
