"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

A long text is split into overlapping chunks that are encoded in different tasks. Tokenisation is unreliable near chunk
edges, so adjacent chunks are merged at an anchor in their overlap: a position where both start a new pre-token and
agree on the offsets and ids of the pre-tokens before and after it.

An anchor is also a token boundary in the full text. The left chunk is correct from its previous anchor until lookahead
reaches its end. The pre-tokenizer scans left to right without lookbehind, so the right chunk is also correct from a
true boundary onwards, and no token merge crosses a pre-token boundary. If an overlap has no anchor, e.g. inside a very
long word, the text is split again with a larger overlap, which in the worst case produces a single chunk.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.llm.encoding import encoder_for
from ripeness.llm.frames import select_id_and_text
from ripeness.llm.text import SLICE_BYTES, Texts, iter_slices
from ripeness.llm.vocabularies import (
    TokenizerDefinition,
    TokensWithOffsets,
    read_tokenizer_definition,
)
from ripeness.llm.workers import Batches, rows_to_batch, map_batches
from ripeness.operators.grouping import union_all
from ripeness.operators.scratch import CountedFrame, checkpoint
from ripeness.operators.skew import get_shuffle_partitions

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256

_OVERLAP_GROWTH_FACTOR = 8
# Maximum split-pattern lookahead past a pre-token (e.g. for contractions), in addition to the longest special string.
_LOOKAHEAD_CHARS = 4

_COUNT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())]
)
_DOCUMENT_FIELDS = [
    ("doc_id", pa.int64()),
    ("digest", pa.binary()),
    ("n_bytes", pa.int64()),
    ("n_chunks", pa.int64()),
]
_CHUNK_SCHEMA = pa.schema(
    [*_DOCUMENT_FIELDS, ("chunk", pa.int64()), ("text", pa.string())]
)
_ANCHOR_TYPE = pa.struct(
    [("seam", pa.int64()), ("context", pa.binary()), ("surplus", pa.int64())]
)
_ENCODED_CHUNK_SCHEMA = pa.schema(
    [
        *_DOCUMENT_FIELDS,
        ("chunk", pa.int64()),
        ("n_tokens", pa.int64()),
        ("anchors", pa.list_(_ANCHOR_TYPE)),
    ]
)


def count_tokens(
    documents: DataFrame,
    tokenizer: str | PathLike,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_chunks` (the number of merged chunks) for each row.

    Counts match encoding the full text with `tokenizers`, or sentencepiece for a `.model` file, without added special
    tokens, truncation or padding. Chunk and overlap sizes only affect how work is distributed. Null or empty texts have
    zero tokens. Ids may be null or duplicated, and each row is counted independently. Long texts are counted eagerly,
    the rest lazily.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must hold at least one character")
    definition = read_tokenizer_definition(tokenizer)
    texts = select_id_and_text(documents)
    is_long = F.octet_length("text") > chunk_chars + overlap_chars
    count_dfs = [
        _count_unchunked(texts.filter(~is_long), definition).withColumn(
            "n_chunks", F.lit(1).cast("long")
        )
    ]

    pending = long_texts = texts.filter(is_long)
    while True:
        stride = max(chunk_chars, overlap_chars)
        chunks = _split_into_chunks(pending, stride, overlap_chars)
        merged = checkpoint(
            _merge_chunk_counts(
                _encode_chunks(chunks, definition, stride, overlap_chars)
            )
        )
        exploded = merged.filter("is_aligned").withColumn(
            "copy", F.explode(F.expr("sequence(1, copies)"))
        )
        count_dfs.append(exploded.select(*_COUNT_SCHEMA.names, "n_chunks"))
        unaligned = merged.filter("NOT is_aligned").select("digest")
        if not (failures := CountedFrame(unaligned, unaligned.count())).count:
            return union_all(count_dfs)
        pending = long_texts.join(
            failures.join_side, F.expr("unhex(sha2(text, 256)) = digest"), "left_semi"
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR


def _count_unchunked(texts: DataFrame, definition: TokenizerDefinition) -> DataFrame:
    def count_whole_texts(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"], 4 * SLICE_BYTES):
                text_slice = Texts.of(batch["text"][rows])
                counts = encoder_for(definition).count(text_slice)
                yield pa.record_batch(
                    [batch["doc_id"][rows], np.diff(text_slice.bounds), counts],
                    schema=_COUNT_SCHEMA,
                )

    return map_batches(texts, count_whole_texts, _COUNT_SCHEMA)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts so that chunk `i` covers the characters from `i * stride` up to `(i + 1) * stride + overlap`."""

    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text, data = value.as_py(), value.as_buffer()
                starts = range(0, max(len(text) - overlap, 1), stride)
                doc_values = (
                    doc_id,
                    hashlib.sha256(data).digest(),
                    len(data),
                    len(starts),
                )
                rows = [
                    (
                        *doc_values,
                        start // stride,
                        text[start : start + stride + overlap],
                    )
                    for start in starts
                ]
                yield rows_to_batch(rows, _CHUNK_SCHEMA)

    chunks = map_batches(texts, split_texts, _CHUNK_SCHEMA)
    return chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc_id", "digest", "chunk"
    )


def _encode_chunks(
    chunks: DataFrame, definition: TokenizerDefinition, stride: int, overlap: int
) -> DataFrame:
    """Return the token count and candidate anchors of each chunk.

    An anchor's `seam` is `i` for the overlap of chunks `i - 1` and `i`. Its `surplus` is the number of tokens between
    the anchor and the chunk's edge on that side.
    """

    def encode_with_offsets(batches: Batches) -> Batches:
        for batch in batches:
            vocabulary = encoder_for(definition).vocabulary
            margin = _LOOKAHEAD_CHARS + vocabulary.longest_special_string
            for rows in iter_slices(batch["text"]):
                encoded = []
                for *doc_values, n_chunks, chunk, text in zip(
                    *(column.to_pylist() for column in batch[rows])
                ):
                    tokens, anchors = vocabulary.locate(text), []
                    if chunk > 0:
                        anchors += [
                            (chunk, context, idx)
                            for context, idx in _find_anchors(
                                tokens, 0, overlap, margin
                            )
                        ]
                    if chunk + 1 < n_chunks:
                        end_anchors = _find_anchors(tokens, stride, overlap, margin)
                        anchors += [
                            (chunk + 1, context, len(tokens.ids) - idx)
                            for context, idx in end_anchors
                        ]
                    encoded.append(
                        (*doc_values, n_chunks, chunk, len(tokens.ids), anchors)
                    )
                yield rows_to_batch(encoded, _ENCODED_CHUNK_SCHEMA)

    return map_batches(chunks, encode_with_offsets, _ENCODED_CHUNK_SCHEMA)


def _find_anchors(
    tokens: TokensWithOffsets, overlap_start: int, overlap: int, margin: int
) -> Iterator[tuple[bytes, int]]:
    """Yield (context, token index) for each boundary between complete pre-tokens in an overlap, excluding margins."""

    def relative_start(idx: int) -> int:
        return tokens.start_of(idx) - overlap_start

    first, stop = (
        bisect_left(range(len(tokens.ids)), pos, key=relative_start)
        for pos in (margin, overlap - margin)
    )
    boundaries = filter(tokens.opens_word, range(max(first, 1), stop))
    for (before, idx), (_, after) in pairwise(pairwise(boundaries)):
        context = [
            relative_start(before),
            relative_start(idx),
            relative_start(after),
            idx - before,
            *tokens.ids[before:after],
        ]
        yield np.array(context, "<u4").tobytes(), idx


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum chunk token counts per distinct row, subtracting both chunks' surplus at one shared anchor per overlap."""
    doc_columns = [name for name, _ in _DOCUMENT_FIELDS]
    # Append each chunk's token count as an extra entry, keyed by the overlap at the start of the chunk.
    count_entry = (
        "named_struct('seam', chunk, 'context', binary(NULL), 'surplus', n_tokens)"
    )
    entries = encoded.selectExpr(
        *doc_columns, "chunk", f"inline(array_append(anchors, {count_entry}))"
    )
    anchor_stats = entries.groupBy(*doc_columns, "seam", "context").agg(
        F.expr("max(surplus) FILTER (WHERE chunk < seam) AS in_left"),
        F.expr("max(surplus) FILTER (WHERE chunk = seam) AS in_right"),
        F.expr("count(*) AS entries"),
    )
    overlap_stats = anchor_stats.groupBy(*doc_columns, "seam").agg(
        F.expr("max(in_right) FILTER (WHERE context IS NULL) AS tokens"),
        F.expr("max(entries) FILTER (WHERE context IS NULL) AS copies"),
        F.expr("if(seam = 0, 0, min(in_left + in_right)) AS surplus"),
    )
    return overlap_stats.groupBy(*doc_columns).agg(
        F.expr("sum(tokens - surplus) AS n_tokens"),
        F.expr("count(surplus) = n_chunks AS is_aligned"),
        F.expr("max(copies) AS copies"),
    )
