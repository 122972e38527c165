"""Store token ids in Arrow files of fixed-length sequences that a trainer can memory-map and index.

Documents are encoded in ascending id order, each followed by an end id, and packed contiguously into sequences.
A shard is an Arrow IPC file: a stream of fixed-size record batches and a footer with their offsets. Its columns are

- `input_ids`: fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary
- `attention_mask`: fixed-size list of booleans, false only for the padding of the shard's last sequence
- `doc_ids`, `doc_ends`: the documents that end in the sequence, and the position after each one's end id

The last two delimit documents, since the end id may also be an ordinary token. No document spans two shards, so tasks
write independently. The manifest lists the shards in order, with their global token and sequence offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.llm.arrays import offsets_to_segment_ids
from ripeness.llm.encoding import encoder_for
from ripeness.llm.files import (
    prepare_output_dir,
    commit_manifest,
    open_for_reading,
    open_for_writing,
    read_manifest,
    make_task_file_name,
)
from ripeness.llm.frames import select_id_and_text
from ripeness.llm.text import Texts, iter_slices
from ripeness.llm.vocabularies import TokenizerDefinition, read_tokenizer_definition
from ripeness.llm.workers import Batches, rows_to_batch, map_batches
from ripeness.operators.ordered import OrderedGroups, running_sum
from ripeness.operators.skew import get_shuffle_partitions

_SIZE_FIELDS = [
    (name, pa.int64()) for name in ("n_documents", "n_tokens", "n_sequences")
]
_SHARD_SCHEMA = pa.schema([("file", pa.string()), *_SIZE_FIELDS])
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class ShardLayout:
    """Shard format settings. A shard is closed after the group of documents that takes it to `shard_tokens` or more."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    shard_tokens: int = 1 << 28

    def __post_init__(self) -> None:
        sizes = (self.sequence_length, self.sequences_per_batch, self.shard_tokens)
        if min(sizes) < 1 or min(self.end_id, self.pad_id) < 0:
            raise ValueError("sizes must be positive, and ids must not be negative")


@dataclass(frozen=True)
class _TokenChunk:
    """Contiguous token ids, with the ids and exclusive end offsets of the documents that end in the chunk."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def then(self, other: _TokenChunk) -> _TokenChunk:
        ends = np.concatenate([self.ends, other.ends + len(self.ids)])
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            ends,
        )

    def split(self, size: int) -> tuple[_TokenChunk, _TokenChunk]:
        n_head_docs = np.searchsorted(self.ends, size, "right")
        head = _TokenChunk(
            self.ids[:size], self.doc_ids[:n_head_docs], self.ends[:n_head_docs]
        )
        return head, _TokenChunk(
            self.ids[size:], self.doc_ids[n_head_docs:], self.ends[n_head_docs:] - size
        )


class TokenShard:
    """Random-access shard reader that also works outside Spark. Indexing is zero-copy on a mounted file system."""

    def __init__(self, path: str):
        self._file = open_for_reading(path)
        self._reader = pa.ipc.open_file(self._file)
        self._sequences_per_batch = int(
            self._reader.schema.metadata[b"sequences_per_batch"]
        )

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return last_batch_idx * self._sequences_per_batch + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __getitem__(self, idx: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file."""
        if not 0 <= idx < len(self):
            raise IndexError(idx)
        batch_idx, row = divmod(idx, self._sequences_per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Batches:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_shards(
    documents: DataFrame, folder: str, tokenizer: str | PathLike, layout: ShardLayout
) -> DataFrame:
    """Write token shards and return the manifest. The folder must not already contain committed output.

    The manifest columns are `file`, `n_documents`, `n_tokens`, `n_sequences`, `first_token`, `first_sequence` and
    `path`.

    Every row is written, including duplicates. A null or empty text produces only the end id. Null ids sort last and
    ties are broken by text hash, so the token order is deterministic. Empty input produces no shards.
    """
    folder, definition = prepare_output_dir(
        documents.sparkSession, folder
    ), read_tokenizer_definition(tokenizer)

    def write_shards(batches: Batches) -> Batches:
        chunks = _encode_batches(batches, definition, layout)
        for shard_idx, first in zip(count(), chunks):
            name = make_task_file_name(shard_idx, ".arrow")
            yield rows_to_batch(
                [(name, *_write_shard(f"{folder}/{name}", first, chunks, layout))],
                _SHARD_SCHEMA,
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = OrderedGroups.of(
        map_batches(sorted_df, write_shards, _SHARD_SCHEMA).withColumn(
            "all", F.lit(True)
        ),
        ["all"],
    )
    totals = shards.scan(
        ["file"], tokens=running_sum("n_tokens"), sequences=running_sum("n_sequences")
    ).rows()
    offset_exprs = [
        "tokens - n_tokens AS first_token",
        "sequences - n_sequences AS first_sequence",
    ]
    return commit_manifest(
        totals.selectExpr(*_SHARD_SCHEMA.names, *offset_exprs), folder
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`, including the end id.

    `ids` holds little-endian unsigned 32-bit integers. Padding is neither returned nor counted.
    """
    manifest = read_manifest(spark, folder)
    shards = manifest.select("path", "first_token")
    n_tasks = max(shards.count(), 1)

    def read_documents(batches: Batches) -> Batches:
        for batch in batches:
            for path, first_token in zip(
                batch["path"].to_pylist(), batch["first_token"].to_pylist()
            ):
                with TokenShard(path) as shard:
                    yield from _read_shard_documents(shard, first_token)

    repartitioned = shards.repartitionByRange(
        min(n_tasks, 4 * get_shuffle_partitions(spark)), "first_token"
    )
    return map_batches(repartitioned, read_documents, _DOCUMENT_SCHEMA)


def _encode_batches(
    batches: Batches, definition: TokenizerDefinition, layout: ShardLayout
) -> Iterator[_TokenChunk]:
    for batch in batches:
        encoder = encoder_for(definition)
        id_type = np.promote_types(
            encoder.id_type, np.min_scalar_type(max(layout.end_id, layout.pad_id))
        )
        for rows in iter_slices(batch["text"]):
            ids, bounds = encoder.encode(Texts.of(batch["text"][rows]))
            terminated_ids = np.insert(
                ids.astype(id_type, copy=False), bounds[1:], layout.end_id
            )
            yield _TokenChunk(
                terminated_ids,
                batch["doc_id"][rows],
                bounds[1:] + np.arange(1, len(bounds)),
            )


def _write_shard(
    path: str, first: _TokenChunk, rest: Iterable[_TokenChunk], layout: ShardLayout
) -> tuple[int, int, int]:
    """Write chunks until the shard is full, and return its document, token and sequence counts."""
    length = layout.sequence_length
    batch_tokens = layout.sequence_length * layout.sequences_per_batch
    schema = pa.schema(
        [
            ("input_ids", pa.list_(pa.from_numpy_dtype(first.ids.dtype), length)),
            ("attention_mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_ends", pa.list_(pa.int32())),
        ],
        {
            name: str(getattr(layout, name))
            for name in ("end_id", "pad_id", "sequences_per_batch")
        },
    )
    n_docs = n_tokens = 0
    pending, _ = first.split(0)
    with open_for_writing(path) as file, pa.ipc.new_file(file, schema) as writer:
        for chunk in chain([first], rest):
            n_docs, n_tokens, pending = (
                n_docs + len(chunk.ends),
                n_tokens + len(chunk.ids),
                pending.then(chunk),
            )
            while len(pending.ids) > batch_tokens:
                batch_chunk, pending = pending.split(batch_tokens)
                writer.write_batch(_pack_sequences(batch_chunk, schema, layout))
            if n_tokens >= layout.shard_tokens:
                break
        writer.write_batch(_pack_sequences(pending, schema, layout))
    return n_docs, n_tokens, -(-n_tokens // length)


def _pack_sequences(
    chunk: _TokenChunk, schema: pa.Schema, layout: ShardLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    ids = np.pad(
        chunk.ids, (0, -len(chunk.ids) % length), constant_values=layout.pad_id
    )
    list_offsets = pa.array(
        np.searchsorted(chunk.ends, np.arange(0, len(ids) + 1, length), "right"),
        pa.int32(),
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(ids, length),
        pa.FixedSizeListArray.from_arrays(
            np.pad(np.ones(len(chunk.ids), bool), (0, len(ids) - len(chunk.ids))),
            length,
        ),
        pa.ListArray.from_arrays(list_offsets, chunk.doc_ids),
        pa.ListArray.from_arrays(
            list_offsets, pa.array((chunk.ends - 1) % length + 1, pa.int32())
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _read_shard_documents(shard: TokenShard, start: int) -> Batches:
    pending = _TokenChunk(
        np.zeros(0, "<u4"), pa.array([], pa.int64()), np.zeros(0, np.int64)
    )
    for batch in shard.batches():
        ids = batch["input_ids"].values.to_numpy()[
            : batch["attention_mask"].values.true_count
        ]
        sequence_starts = (
            offsets_to_segment_ids(batch["doc_ends"].offsets.to_numpy())
            * batch["input_ids"].type.list_size
        )
        ends = sequence_starts + batch["doc_ends"].values.to_numpy()
        pending = pending.then(_TokenChunk(ids, batch["doc_ids"].values, ends))
        if len(pending.ends):
            complete, pending = pending.split(pending.ends[-1])
            bounds = np.concatenate([[0], complete.ends])
            buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(complete.ids)]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(complete.ends), buffers
            ).cast(pa.binary())
            yield pa.record_batch(
                [complete.doc_ids, start + bounds[:-1], np.diff(bounds), packed],
                schema=_DOCUMENT_SCHEMA,
            )
            start += len(complete.ids)
