"""Tests for quality metrics against a reference implementation, and for filtering against held-out labels."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ripeness.llm.quality import (
    LikelihoodRatio,
    QualityRules,
    assess_quality,
    filter_by_quality,
    select_trusted_documents,
)
from ripeness.llm.queries import document_quality, read_table
from ripeness.llm.text import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import get_executed_plan, make_df, to_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ZERO_WEIGHT_MODEL = LikelihoodRatio(np.zeros(4))


def _reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rng, fragments = Random(1), ["a ", "a ", "a ", "é ", "b\n", "\n", " \r\n", "#|"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    repeated_text = " ".join(f"w{i % 15}" for i in range(30))
    boundary_texts = [
        " ".join([repeated_text, *map(str, range(n_filler_words))])
        for n_filler_words in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        generate_text(2, 19),
        generate_text(2, 20),
        generate_text(3, 250_000) + " " + generate_text(3, 100),
    ]
    rows = [*enumerate(texts), (0, "same id"), (None, "no id"), (None, "no id")]
    assessed_df = assess_quality(
        with_clashing_columns(create_documents_df(spark, rows)), ZERO_WEIGHT_MODEL
    )
    assert to_sorted_tuples(assessed_df, *BASE_COLUMNS) == sort_nulls_last(
        (doc_id, *_reference_base_metrics(text)) for doc_id, text in rows
    )
    assert_clashing_columns_survive(assessed_df)


@pytest.mark.parametrize("text", [None, "", "a b c"])
def test_base_metrics_match_reference_on_single_short_document(spark, text):
    assert to_sorted_tuples(
        assess_quality(create_documents_df(spark, [(1, text)]), ZERO_WEIGHT_MODEL),
        *BASE_COLUMNS,
    ) == [(1, *_reference_base_metrics(text))]


def test_base_metrics_match_reference_on_sample_data(spark, sample_dump):
    expected = [
        (doc_id, *_reference_base_metrics(text))
        for doc_id, text in read_sample_rows(sample_dump, "documents", "doc_id", "text")
    ]
    assert to_sorted_tuples(
        document_quality(spark, sample_dump), *BASE_COLUMNS
    ) == sorted(expected)


def test_score_is_mean_log_likelihood_ratio_of_unigrams_and_bigrams(spark):
    model = LikelihoodRatio.fit(
        create_documents_df(spark, [(1, "a b")]),
        create_documents_df(spark, [(1, "a b"), (2, "a!")]),
    )
    trusted_probs = np.array([1, 0, 0]) / 3 + 1 / 3
    raw_probs = np.array([2, 1, 1]) / 6 + 1 / 3
    scores = model.score(Texts.of(pa.array(["a  !", ""])))
    assert scores == pytest.approx([np.log(trusted_probs / raw_probs).mean(), 0])


def test_model_separates_low_quality_from_clean_documents_on_held_out_labels(
    spark, sample_dump
):
    corpus_df, labels_df = (
        read_table(spark, sample_dump, name) for name in ("documents", "labels")
    )
    model = LikelihoodRatio.fit(
        select_trusted_documents(corpus_df, labels_df.filter("doc_id % 2 = 0")),
        corpus_df,
    )
    held_out_df = (
        assess_quality(corpus_df, model)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    confusion_matrix = Counter(to_sorted_tuples(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_filter_uses_inclusive_threshold_and_does_not_shuffle(spark):
    corpus_df = with_clashing_columns(
        make_df(
            spark, [(1, generate_text(1, 40)), (2, None)], "doc_id long, text string"
        )
    )
    filtered_df = filter_by_quality(
        corpus_df, ZERO_WEIGHT_MODEL, QualityRules(min_score=0)
    )
    assert (
        to_sorted_tuples(filtered_df, "doc_id") == [(1,)]
        and filtered_df.columns == corpus_df.columns
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert filter_by_quality(
        corpus_df, ZERO_WEIGHT_MODEL, QualityRules(min_score=1e-9)
    ).isEmpty()


def test_only_base_rules_apply_without_trusted_documents(spark):
    empty_df = create_documents_df(spark, [])
    corpus_df = create_documents_df(spark, [(1, generate_text(1, 40))])
    model = LikelihoodRatio.fit(empty_df, corpus_df)
    assert to_sorted_tuples(assess_quality(corpus_df, model), "kept", "score") == [
        (True, 0.0)
    ]
    assert assess_quality(empty_df, model).collect() == []
