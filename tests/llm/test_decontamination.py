"""Tests for benchmark leak detection against a reference edit distance. Items and their edited copies are synthetic."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripeness.llm.benchmark_index import (
    BenchmarkIndex,
    MatchRules,
    find_approximate_matches,
)
from ripeness.llm.cgk import calibrated_hasher
from ripeness.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from ripeness.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _min_edit_distance(item: list, text: list, anywhere: bool = True) -> int:
    """Return the word-level edit distance from `item` to the closest span of `text`, or all of it if not `anywhere`."""
    row = [0 if anywhere else pos for pos in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_word != text_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def _apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[pos : pos + 1] = rng.choice([[], ["other"], ["extra", words[pos]]])
    return " ".join(words)


def _search(
    items: list[str], texts: list[str], rules: MatchRules = MatchRules()
) -> list[tuple]:
    return sorted(
        BenchmarkIndex(pa.array(range(len(items))), pa.array(items), rules).search(
            pa.array(texts)
        )
    )


def test_embedding_repeats_symbols_in_order_then_pads():
    sequence = np.random.default_rng(1).integers(1, 1 << 64, (1, 30), np.uint64)
    for walk in calibrated_hasher(30, 6, 0.95, 0).embed(sequence)[:, :, 0].T:
        visited = list(dict.fromkeys(walk.tolist()))
        assert visited == [*sequence[0].tolist(), 0][: len(visited)] and 5 < len(
            visited
        ) < len(walk)


def test_higher_target_recall_requires_more_walks():
    assert calibrated_hasher(40, 0, 0.99, 0).n_walks == 1
    assert (
        calibrated_hasher(40, 8, 0.5, 0).n_walks
        < calibrated_hasher(40, 8, 0.99, 0).n_walks
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from("abc"), min_size=3, max_size=8),
    st.lists(st.sampled_from("abcd"), max_size=20),
)
def test_verification_matches_reference_edit_distance(item, text):
    matches = list(find_approximate_matches(item, text, 2))
    min_distance = _min_edit_distance(item, text)
    assert [distance for _, _, distance in matches[:1]] == [min_distance] * (
        min_distance <= 2
    )
    assert all(
        _min_edit_distance(item, text[start:end], anywhere=False) == distance
        for start, end, distance in matches
    )


def test_meets_target_recall_at_max_edit_distance_without_false_positives():
    rng = Random(2)
    items = [generate_text(seed, rng.randint(5, 70)) for seed in range(150)]
    edit_cases = [
        (item_id, len(item.split()) // 5 + extra_edits)
        for item_id, item in enumerate(items)
        for extra_edits in (0, 0, 2)
    ]
    texts = [
        f"{generate_text(1000 + row, row % 3 * 9)} {_apply_random_edits(items[item_id], n_edits, rng)} {generate_text(2000 + row, row % 2 * 9)}"
        for row, (item_id, n_edits) in enumerate(edit_cases)
    ]
    matches = _search(items, texts)

    for row, item_id, start, end, distance in matches:
        item_words = items[item_id].split()
        assert (
            _min_edit_distance(
                item_words, texts[row][start:end].split(), anywhere=False
            )
            == distance
            <= len(item_words) // 5
        )
    expected_leaks = {
        (row, item_id)
        for row, (item_id, _) in enumerate(edit_cases)
        if _min_edit_distance(items[item_id].split(), texts[row].split())
        <= len(items[item_id].split()) // 5
    }
    assert len(expected_leaks) >= 300 and len(
        expected_leaks & {match[:2] for match in matches}
    ) >= 0.95 * len(expected_leaks)


@pytest.mark.parametrize(
    "item, before, copy",
    [
        ("What is the capital of Élan?", "🙂 é «", "WHAT is\n the—capital, of élan"),
        ("日本の首都はどこですか", "質問：", "日本の首都は、どこですか"),
    ],
)
def test_matching_ignores_case_punctuation_and_whitespace(item, before, copy):
    assert _search([item], [f"{before} {copy}。 after"]) == [
        (0, 0, len(before) + 1, len(before) + 1 + len(copy), 0)
    ]


def test_finds_every_occurrence_without_matching_across_documents():
    item = generate_text(1, 20)
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    assert [
        match[0] for match in _search([item], [*halves, f"{item} {item} {item}"])
    ] == [2, 2, 2]


def test_matches_excerpt_of_long_item_and_ignores_too_short_item():
    item = generate_text(1, 300)
    assert [
        match[:2] for match in _search([item, "the"], [" ".join(item.split()[60:160])])
    ] == [(0, 0)]


def test_handles_edge_case_rows_across_multiple_blocks(shuffling_spark):
    first_item = generate_text(1, 30)
    second_item = generate_text(2, 12)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark = make_df(shuffling_spark, items, BENCHMARK_SCHEMA)
    long_text = f"{generate_text(3, 200_000)} {first_item}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, second_item),
        (11, second_item),
        (None, first_item),
        (12, generate_text(4, 500)),
    ]
    corpus = with_clashing_columns(create_documents_df(shuffling_spark, rows))

    leaks = find_leaks(corpus, with_clashing_columns(benchmark), block_bytes=50)

    expected_starts = [
        (10, 1, len(long_text) - len(first_item)),
        (11, None, 0),
        (11, None, 0),
        (None, 1, 0),
    ]
    assert to_sorted_tuples(leaks, "doc_id", "item_id", "start") == expected_starts
    flagged = flag_contaminated(corpus, leaks)
    assert to_sorted_tuples(flagged.filter("contaminated"), "doc_id", "n_leaks") == [
        (10, 1),
        (11, 2),
        (11, 2),
        (None, 1),
    ]
    assert_clashing_columns_survive(flagged)
    assert to_sorted_tuples(drop_contaminated(corpus, leaks), "doc_id", "text") == [
        *enumerate(EDGE_CASE_TEXTS),
        rows[-1],
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    text = generate_text(1, 30)
    assert (
        find_leaks(
            create_documents_df(spark, []),
            make_df(spark, [(1, text)], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, [(1, text)]),
            make_df(spark, [], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_flags_contaminated_sample_documents_without_false_positives(
    spark, sample_dump
):
    items = [
        _words(text) for (text,) in read_sample_rows(sample_dump, "benchmark", "text")
    ]
    words_by_doc = {
        doc_id: _words(text)
        for doc_id, text in read_sample_rows(sample_dump, "documents", "doc_id", "text")
    }
    phrases = [f" {' '.join(item)} " for item in items]
    exact_match_ids = {
        doc_id
        for doc_id, words in words_by_doc.items()
        if any(map(f" {' '.join(words)} ".__contains__, phrases))
    }
    flags = dict(
        to_sorted_tuples(
            benchmark_contamination(spark, sample_dump), "doc_id", "contaminated"
        )
    )
    flagged_ids = {doc_id for doc_id, is_flagged in flags.items() if is_flagged}
    assert (
        flags.keys() == words_by_doc.keys()
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    for doc_id in flagged_ids - exact_match_ids:
        assert any(
            _min_edit_distance(item, words_by_doc[doc_id]) <= len(item) // 5
            for item in items
        )
