"""Tests for token counts and token shards against the tokenizer libraries' output on unchunked texts."""

from __future__ import annotations

import json
import zlib
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ripeness.llm import encoding, queries
from ripeness.llm.encoding import Encoder
from ripeness.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from ripeness.llm.text import Texts
from ripeness.llm.token_counts import count_tokens
from ripeness.llm.token_shards import (
    ShardLayout,
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from ripeness.llm.vocabularies import read_tokenizer_definition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples

TOKENIZERS = [COUNTING_TOKENIZER, TRAINING_TOKENIZER]
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Contractions, special tokens, combining marks, uppercase Greek, and assorted Unicode whitespace.
TEXT_FRAGMENTS = [
    *"a the Word 12 ' 's 're ll ! ?! <| <|endoftext|> <|startoftext|> é é ̖ ΟΣ İ 🙂 日本 » \x00".split(),
    *" " * 8,
    *"\n\t\r\x0b\x1c\x85    　",
    "long" * 7,
]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition(name))


@cache
def _load_sentencepiece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=read_tokenizer_definition(SENTENCEPIECE_MODEL_FILE)
    )


def _reference_token_ids(name: str, text: str | None) -> list[int]:
    if name == SENTENCEPIECE_MODEL_FILE:
        return _load_sentencepiece_model().encode(text or "")
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def _generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def _assert_encoder_matches_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert encoder.count(Texts.of(pa.array(texts))).tolist() == list(map(len, expected))


@pytest.mark.parametrize("slot_bits", [6, 21])
@pytest.mark.parametrize("name", TOKENIZERS)
def test_cached_word_encoding_matches_full_text_encoding(name, slot_bits, monkeypatch):
    monkeypatch.setattr(encoding, "_SLOT_BITS", slot_bits)
    encoder = Encoder(read_tokenizer_definition(name))
    shared_prefix_texts = [
        f"a {'x' * length}{suffix}" for length in range(30) for suffix in "yz"
    ]
    for texts in (
        _generate_edge_case_texts(3000, 25),
        _generate_edge_case_texts(2000, 8),
        shared_prefix_texts,
        shared_prefix_texts,
        [""],
    ):
        _assert_encoder_matches_tokenizer(encoder, _tokenizer(name), texts)


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(change):
    definition = json.loads(read_tokenizer_definition(COUNTING_TOKENIZER))
    definition["pre_tokenizer"] |= change
    modified_json = json.dumps(definition)
    _assert_encoder_matches_tokenizer(
        Encoder(modified_json),
        Tokenizer.from_str(modified_json),
        _generate_edge_case_texts(300, 25),
    )


@pytest.mark.parametrize("name", [*TOKENIZERS, SENTENCEPIECE_MODEL_FILE])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    unsplittable_texts = [
        "x" * 900,
        " " * 700 + "a",
        generate_text(1, 30) + "9" * 500 + generate_text(2, 30),
        "a" + "̖" * 300 + "́",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *_generate_edge_case_texts(300, 400),
        *unsplittable_texts,
    ]
    rows = [
        *enumerate(texts),
        (0, generate_text(3, 99)),
        *[(None, generate_text(4, 99))] * 2,
    ]
    counts_df = count_tokens(
        with_clashing_columns(create_documents_df(spark, rows)),
        name,
        chunk_chars=101,
        overlap_chars=90,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(_reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_nulls_last(expected)
    assert counts_df.filter("n_chunks > 3").count() > 20


def test_chunk_boundary_inside_long_word_widens_overlap(spark):
    text = f"{generate_text(1, 1000)} {'ab' * 200} {generate_text(2, 1000)}"
    corpus_df = create_documents_df(spark, [(1, text)])
    (row,) = count_tokens(
        corpus_df, COUNTING_TOKENIZER, chunk_chars=100, overlap_chars=100
    ).collect()
    assert (row.n_tokens, row.n_chunks) == (
        len(_reference_token_ids(COUNTING_TOKENIZER, text)),
        -(-len(text) // 800) - 1,
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, SENTENCEPIECE_MODEL_FILE])
def test_counts_tokens_of_long_text_in_chunks(spark, name):
    text = generate_text(1, 150_000)
    (row,) = count_tokens(create_documents_df(spark, [(1, text)]), name).collect()
    assert row.n_tokens == len(_reference_token_ids(name, text)) and row.n_chunks > 20


def test_token_counts_match_reference_on_sample_data(spark, sample_dump):
    docs = read_sample_rows(sample_dump, "documents", "doc_id", "text")
    expected_counts = [
        (
            doc_id,
            len(text.encode()),
            len(_reference_token_ids(COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in docs
    ]
    result_df = queries.token_counts(spark, sample_dump).drop("n_chunks")
    assert to_sorted_tuples(result_df) == sorted(
        (*row, row[2] > 1024) for row in expected_counts
    )


def test_sample_data_round_trips_in_doc_id_order(spark, sample_dump):
    docs = sorted(read_sample_rows(sample_dump, "documents", "doc_id", "text"))
    token_arrays = [
        np.array([*_reference_token_ids(TRAINING_TOKENIZER, text), 2], "<u4")
        for _, text in docs
    ]
    start_offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(docs, start_offsets, token_arrays)
    ]
    assert to_sorted_tuples(queries.token_shard_index(spark, sample_dump)) == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_small_shards_round_trip_edge_cases_and_index_every_sequence(
    strained_spark, tmp_path, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        "# is also id 2 #",
        generate_text(1, 3000),
        *_generate_edge_case_texts(150, 30),
    ]
    rows = [*enumerate(texts), (500, "twice"), (500, "twice"), (None, "no id")]
    layout = ShardLayout(
        end_id, pad_id=9, sequence_length=8, sequences_per_batch=3, shard_tokens=100
    )
    session = strained_spark.newSession()
    for key, value in [
        ("spark.sql.execution.arrow.maxRecordsPerBatch", 7),
        ("spark.ripeness.maxGroupRows", 5),
    ]:
        session.conf.set(key, value)
    corpus_df = with_clashing_columns(create_documents_df(session, rows))

    manifest_df = write_token_shards(
        corpus_df, str(tmp_path), TRAINING_TOKENIZER, layout
    )

    expected = [
        [*_reference_token_ids(TRAINING_TOKENIZER, text), end_id] for _, text in rows
    ]
    actual = to_sorted_tuples(
        read_token_shards(session, str(tmp_path)), "start", "doc_id", "ids"
    )
    start_offsets = accumulate(map(len, expected), initial=0)
    assert actual == [
        (start, row[0], np.array(ids, "<u4").tobytes())
        for start, row, ids in zip(start_offsets, rows, expected)
    ]

    token_stream = []
    n_sequences = 0
    shards = to_sorted_tuples(manifest_df, "first_token", "first_sequence", "path")
    for first_token, first_sequence, path in shards:
        assert (first_token, first_sequence) == (len(token_stream), n_sequences)
        with TokenShard(path) as shard:
            n_sequences += len(shard)
            for ids, mask in shard:
                assert len(ids) == len(mask) == 8 and not ids.flags.owndata
                assert set(ids[mask.true_count :]) <= {9}
                token_stream += ids[mask.to_pylist()].tolist()
    assert token_stream == sum(expected, []) and len(shards) > 10


def test_shard_is_arrow_ipc_file_of_fixed_size_lists(spark, tmp_path):
    write_token_shards(
        create_documents_df(spark, [(1, generate_text(1, 200_000))]),
        str(tmp_path),
        TRAINING_TOKENIZER,
        ShardLayout(2),
    )
    (path,) = tmp_path.glob("*.arrow")
    table = pa.ipc.open_file(path).read_all()
    assert table.schema.types[:2] == [
        pa.list_(pa.uint16(), 2048),
        pa.list_(pa.bool_(), 2048),
    ]
    (ids,) = read_token_shards(spark, str(tmp_path)).select("ids").first()
    assert np.frombuffer(ids, "<u4").tolist() == [
        *_reference_token_ids(TRAINING_TOKENIZER, generate_text(1, 200_000)),
        2,
    ]


def test_shards_round_trip_sentencepiece_token_ids(spark, tmp_path):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "<s> </s>", *_generate_edge_case_texts(50, 30)])
    )
    write_token_shards(
        create_documents_df(spark, rows),
        str(tmp_path),
        SENTENCEPIECE_MODEL_FILE,
        ShardLayout(2),
    )
    expected = [
        (
            doc_id,
            np.array(
                [*_reference_token_ids(SENTENCEPIECE_MODEL_FILE, text), 2], "<u4"
            ).tobytes(),
        )
        for doc_id, text in rows
    ]
    assert (
        to_sorted_tuples(read_token_shards(spark, str(tmp_path)), "doc_id", "ids")
        == expected
    )


def test_empty_input_produces_no_counts_or_shards(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert count_tokens(empty_df, COUNTING_TOKENIZER).collect() == []
    assert (
        write_token_shards(
            empty_df, str(tmp_path), TRAINING_TOKENIZER, ShardLayout(2)
        ).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
