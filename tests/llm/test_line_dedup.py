"""Tests for near-duplicate line removal against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random

import pytest

from ripeness.llm import line_dedup
from ripeness.llm.line_dedup import remove_similar_lines
from ripeness.operators.scratch import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    create_documents_df,
    with_clashing_columns,
    split_words,
)
from tests.support import get_executed_plan, to_sorted_tuples
from tests.test_data_movement import _measure_data_movement


def _brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    min_jaccard = Fraction(str(threshold))
    seen_word_sets = []
    result = []
    for doc_id, text in sorted(rows):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = set(split_words(line))
            if words and any(
                Fraction(len(words & other), len(words | other)) >= min_jaccard
                for other in seen_word_sets
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        result.append((doc_id, "\n".join(retained_lines), removed_indices))
    return result


def _generate_near_duplicate_docs(seed: int) -> list[tuple]:
    """Generate documents whose lines are mostly edits of earlier ones, so many pairs fall near any threshold."""
    rng = Random(seed)
    vocabulary = [f"w{i}" for i in range(150)]
    lines = [rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 9, 10, 20, 45, 140)]
    for _ in range(350):
        line = [word for word in rng.choice(lines) if rng.random() > 0.08]
        lines.append(
            rng.sample(line, len(line)) + rng.choices(vocabulary, k=rng.randrange(3))
        )
    texts = [
        rng.choice([" ", "  ", "\t"]).join(line)
        for line in rng.sample(lines, len(lines))
    ]
    return [
        (start * 7 % 361, "\n".join(texts[start : start + 6]))
        for start in range(0, len(texts), 6)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_dedup_matches_brute_force(spark, threshold):
    rows = _generate_near_duplicate_docs(1)
    cleaned = remove_similar_lines(
        create_documents_df(spark, rows), threshold, rarity_buckets=1024
    )
    assert to_sorted_tuples(
        cleaned, "doc_id", "text", "removed_lines"
    ) == _brute_force_dedup(rows, threshold)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(cleaned)
    )


def test_blockwise_join_on_frequent_words_matches_brute_force(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_FREQUENT_LEVEL", 12)
    monkeypatch.setattr(line_dedup, "_PARTNERS_PER_BLOCK", 3)
    rows = _generate_near_duplicate_docs(2)
    cleaned = remove_similar_lines(
        create_documents_df(shuffling_spark, rows), rarity_buckets=256
    )
    assert to_sorted_tuples(
        cleaned, "doc_id", "text", "removed_lines"
    ) == _brute_force_dedup(rows, 0.8)


def test_large_near_duplicate_cluster_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    n_docs = 6000
    pair_counts = []
    original_verify = line_dedup._verify

    def counting_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verify", counting_verify)
    corpus = spark.range(n_docs).selectExpr(
        "id AS doc_id", "concat('a b c d e f g h i j k l ', id) AS text"
    )
    cleaned = remove_similar_lines(corpus, rarity_buckets=1 << 16)
    assert to_sorted_tuples(cleaned.where("text != ''"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 20 * n_docs


def test_lines_without_candidate_matches_are_not_reshuffled(spark):
    session = spark.newSession()
    n_docs = 5000
    threshold = Fraction(4, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    text_expr = "if(id < 2, concat('a b c d e f g h i j k l ', id), concat('x', id, ' y', id, ' z', id))"
    texts = session.range(n_docs).selectExpr("id AS document", f"{text_expr} AS text")
    signatures = scratch_table(
        line_dedup._compute_signatures(line_dedup._hash_lines(texts), 1024, threshold)
    )
    postings = line_dedup._filter_candidate_postings(signatures, threshold)
    with _measure_data_movement(session) as movement:
        assert line_dedup._find_similar_lines(
            postings, signatures, texts, threshold
        ).select("place.*").collect() == [(1, 0)]
    assert movement.shuffled_rows < n_docs / 10


def test_frequency_table_is_read_from_subquery_and_not_copied_per_row(spark):
    texts = spark.range(3).selectExpr("id AS document", "string(id) AS text")
    plan = get_executed_plan(
        line_dedup._compute_signatures(
            line_dedup._hash_lines(texts), 16, Fraction(4, 5)
        )
    )
    assert re.search(r"lambdafunction\(.*Subquery", plan) and "AS levels" not in plan


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"a b c d e\n\n\n{long_line}"),
        (10, f"a b c d e\n\n\n{long_line}"),
        (11, f"{long_line} more\n\ne d c b\r\na b c x y\none"),
        (None, "a b c x y\nlast"),
    ]
    cleaned = remove_similar_lines(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    unchanged = [
        (doc_id, text, len(text.split("\n")) if text else 0, [])
        for doc_id, text in rows[:-2]
    ]
    changed = [(11, "\na b c x y", 5, [0, 2, 4]), (None, "last", 2, [0])]
    assert (
        to_sorted_tuples(cleaned, "doc_id", "text", "n_lines", "removed_lines")
        == unchanged + changed
    )
    assert_clashing_columns_survive(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_similar_lines(
            create_documents_df(spark, []), rarity_buckets=16
        ).collect()
        == []
    )
