"""Tests for source mixing, using hand-computed targets and the resulting copy counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from ripeness.llm.mixing import assign_copies, mix_sources, plan_mixture
from ripeness.llm.queries import source_mixture
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def _make_docs_with_sizes(spark, sizes: dict):
    return make_df(
        spark,
        [
            (doc_id, source, "w " * size)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
        DOCUMENT_SCHEMA,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order with nulls last, the weights are 5, 2, 1, 5. Capping "B" at 30 pushes "a" over its cap of 240.
    plan = plan_mixture(
        _make_docs_with_sizes(spark, {None: 400, "é": 510, "a": 80, "B": 10}), [5, 2, 1]
    )
    targets = dict(to_sorted_tuples(plan.rows, "source", "target"))
    assert targets == pytest.approx(
        {"B": 30, "a": 240, "é": 730 / 6, None: 730 * 5 / 6}
    )


def test_named_weights_exclude_unlisted_sources_and_drop_excess_over_caps(spark):
    plan = plan_mixture(
        _make_docs_with_sizes(spark, {"a": 10, None: 20, "c": 500, "empty": 0}),
        {"a": 1, None: 1, "empty": 9},
    )
    assert to_sorted_tuples(plan.rows, "source", "target", "rate") == [
        ("a", 30, 3),
        ("c", 0, 0),
        ("empty", 0, 0),
        (None, 60, 3),
    ]


def test_ranks_many_sources_in_slices(strained_spark):
    sizes = {f"s{i:03d}": 1 for i in range(60)}
    plan = plan_mixture(_make_docs_with_sizes(strained_spark, sizes), [5, 2, 1])
    assert to_sorted_tuples(plan.rows, "source", "weight") == [
        (source, (5, 2, 1)[rank % 3]) for rank, source in enumerate(sizes)
    ]


def test_copy_counts_use_reproducible_stochastic_rounding(shuffling_spark):
    corpus = shuffling_spark.range(8000).selectExpr(
        "id AS doc_id", "if(id < 2000, 'a', 'b') AS source", "'w' AS text"
    )
    plan = plan_mixture(corpus, {"a": 9, "b": 7})
    mixed = to_sorted_tuples(mix_sources(corpus, plan), "source", "doc_id")
    copy_histogram = Counter(
        (source, count) for (source, _), count in Counter(mixed).items()
    )
    assert set(copy_histogram) == {("a", 2), ("a", 3), ("b", 1)}
    assert copy_histogram["a", 3] == pytest.approx(500, abs=80) and copy_histogram[
        "b", 1
    ] == pytest.approx(3500, abs=160)
    assert (
        to_sorted_tuples(mix_sources(corpus.repartition(7), plan), "source", "doc_id")
        == mixed
    )
    assert (
        to_sorted_tuples(mix_sources(corpus, plan, seed=1), "source", "doc_id") != mixed
    )
    assigned = to_sorted_tuples(
        assign_copies(corpus, plan).filter("copies > 0"), "source", "doc_id", "copies"
    )
    assert assigned == [(*row, count) for row, count in Counter(mixed).items()]


def test_preserves_edge_case_rows_at_sampling_rate_one(spark):
    rows = [
        (1, None, None),
        (2, None, ""),
        (3, None, generate_text(1, 100_000)),
        (None, None, "a b"),
        (None, None, "a b"),
    ]
    corpus = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    mixed = mix_sources(corpus, plan_mixture(corpus, [5, 2, 1]))
    assert (
        to_sorted_tuples(mixed, "doc_id", "source", "text") == rows
        and mixed.columns == corpus.columns
    )
    assert_clashing_columns_survive(mixed)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    corpus = make_df(spark, rows, DOCUMENT_SCHEMA)
    assert mix_sources(corpus, plan_mixture(corpus, [1])).collect() == []


def test_sample_source_totals_are_within_tolerance_of_targets(spark, sample_dump):
    rows = source_mixture(spark, sample_dump).collect()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in read_sample_rows(sample_dump, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source, row.target].append(row)
        assert row.taken <= 3 * row.size
    assert sum(target for _, target in by_source) == pytest.approx(sum(sizes.values()))
    for (_, target), source_rows in by_source.items():
        max_stddev = math.sqrt(sum(row.size**2 for row in source_rows)) / 2
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=4 * max_stddev
        )
