"""Tests for chat formatting and round-tripping. All turns, including injection attempts, are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from random import Random

import pytest

from ripeness.llm.chat import ChatTemplate, digest_conversations, format_conversations
from ripeness.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_nulls_last,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_tuples

COLUMNS = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def _compute_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sort_nulls_last(
        (*keys, role or "", text or "") for *keys, role, text in rows
    ):
        conversations[conv_id].append((role, text))
    digests = []
    for conv_id, turns in conversations.items():
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        digests.append((conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256))
    return digests


def _generate_adversarial_rows() -> list[tuple]:
    rng = Random(3)
    fragments = [
        *ChatTemplate().control_strings,
        "\\",
        "<",
        "|",
        ">",
        "\n",
        "é",
        "🙂",
        "$1",
        "</s",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    return [
        (
            i % 9,
            i // 9,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(400)
    ]


def test_formats_conversation_with_markers_escaping_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "é\\</s>"), (1, 0, "user", "[INST] 🙂")]
    (formatted,) = format_conversations(make_df(spark, rows, COLUMNS)).collect()
    assert (
        formatted.text == "<|user|>\n[\\INST] 🙂</s>\n<|assistant|>\né\\\\<\\/s></s>\n"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "é\\\\<\\/s>"
    ]


def test_text_and_role_cannot_inject_control_markers(spark):
    rows = _generate_adversarial_rows()
    output = "".join(
        text
        for (text,) in to_sorted_tuples(
            format_conversations(make_df(spark, rows, COLUMNS)), "text"
        )
    )
    assert output.count("</s>") == output.count("<|") == output.count("|>") == len(rows)
    assert not any(reserved in output for reserved in ChatTemplate().reserved)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("«role", "→ ", "\n«end»", reserved=("<<<",))],
)
def test_round_trips_edge_case_and_adversarial_rows(spark, template):
    rows = [
        *_generate_adversarial_rows(),
        *((20, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
        *[
            (21, 0, "assistant", "tie b"),
            (21, 0, "assistant", "tie a"),
            (21, None, None, "no turn"),
        ]
        * 2,
        (None, 0, "assistant", generate_text(1, 300_000)),
    ]
    formatted = format_conversations(
        with_clashing_columns(make_df(spark, rows, COLUMNS)), template
    )
    assert to_sorted_tuples(
        digest_conversations(formatted, template), *DIGEST_COLUMNS
    ) == _compute_digests(rows)


def test_splits_oversized_conversation_into_parts(strained_spark):
    rows = [
        (None if i < 200 else i, i % 7, ("user", "assistant")[i % 2], f"turn {i}")
        for i in range(230)
    ]
    formatted = format_conversations(
        make_df(strained_spark, rows, COLUMNS), turns_per_part=16
    )
    assert to_sorted_tuples(formatted.filter("conv_id IS NULL"), "part", "n_parts") == [
        (part, 13) for part in range(13)
    ]
    assert to_sorted_tuples(
        digest_conversations(formatted), *DIGEST_COLUMNS
    ) == _compute_digests(rows)


def test_round_trips_sample_conversations(spark, sample_dump):
    digests = digest_conversations(
        format_conversations(read_table(spark, sample_dump, "conversations"))
    )
    rows = read_sample_rows(
        sample_dump, "conversations", "conv_id", "turn", "role", "text"
    )
    assert to_sorted_tuples(digests, *DIGEST_COLUMNS) == _compute_digests(rows)


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(
            format_conversations(make_df(spark, [], COLUMNS))
        ).collect()
        == []
    )


@pytest.mark.parametrize("marker", ["#", "a\\b", "###"])
def test_rejects_ambiguous_template(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_close=marker)
