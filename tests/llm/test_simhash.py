"""Tests for SimHash grouping and the trie join against brute-force reference implementations."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ripeness.llm import queries
from ripeness.llm.hamming_trie import find_spanning_edges, find_pairs_within_distance
from ripeness.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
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
from tests.support import make_df, to_sorted_tuples


def _reference_simhash(text: str | None, width: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def _find_near_pairs(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    }


def _connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def _generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints sampled from random walks of single-bit flips, plus a dense 5-bit hypercube and boundary values."""
    rng = Random(seed)
    fingerprints = {*range(32), 2**64 - 1, 2**63}
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            fingerprint ^= 1 << rng.randrange(64)
            if rng.random() < 0.5:
                fingerprints.add(fingerprint)
    return sorted(fingerprints)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB É\n\t ", max_size=30), min_size=1),
    st.integers(1, 4),
)
def test_fingerprints_match_reference(texts, width):
    expected = [_reference_simhash(text, width) for text in texts]
    assert (
        compute_fingerprints(pa.array(texts, pa.string()), width).tolist() == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_trie_traversal_finds_each_pair_exactly_once(distance):
    fingerprints = _generate_clustered_fingerprints(distance)
    pairs = []
    for subtries in (
        [fingerprints[::2]],
        [fingerprints[1::2]],
        [fingerprints[::2], fingerprints[1::2]],
    ):
        flattened = sum(subtries, [])
        for left_indices, right_indices in find_pairs_within_distance(
            [np.array(subtrie, np.uint64) for subtrie in subtries], distance
        ):
            pairs += [
                tuple(sorted((flattened[a], flattened[b])))
                for a, b in zip(left_indices, right_indices)
            ]
    assert sorted(pairs) == sorted(_find_near_pairs(fingerprints, distance))


def test_splitting_oversized_trie_nodes_preserves_connected_components(shuffling_spark):
    skewed_fingerprints = {0xAB << 56 | value << 48 for value in range(0, 256, 5)}
    fingerprints = sorted(
        {*_generate_clustered_fingerprints(7), *skewed_fingerprints} - set(range(8, 32))
    )
    signed_df = make_df(
        shuffling_spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in to_sorted_tuples(
            find_spanning_edges(signed_df, 2, max_node_size=20)
        )
    ]
    assert _connected_components(fingerprints, edges) == _connected_components(
        fingerprints, _find_near_pairs(fingerprints, 2)
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_dump):
    fingerprints = {
        doc_id: _reference_simhash(text)
        for doc_id, text in read_sample_rows(sample_dump, "documents", "doc_id", "text")
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component))
        for component in _connected_components(fingerprints, edges)
        for doc_id in component
    ]
    assert to_sorted_tuples(queries.simhash_groups(spark, sample_dump)) == sorted(
        expected
    )


LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 10),
    (1, LONG_TEXT),
    (1, LONG_TEXT),
    (2, LONG_TEXT.upper().replace("É", "é").replace("Ü", "ü") + " more"),
    (None, LONG_TEXT),
    (None, generate_text(2, 50)),
    (None, generate_text(2, 50)),
    (2, generate_text(3, 50)),
]


def test_assigns_group_to_every_edge_case_row(spark):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    expected_blank = [(10, 10), (11, 10), (12, 10), (16, 10)]
    expected_non_blank = [
        (1, 1),
        (1, 1),
        (2, 1),
        (None, 1),
        (None, None),
        (None, None),
        (2, 2),
        (13, 13),
        (14, 14),
        (15, 15),
    ]
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == sort_nulls_last(
        expected_blank + expected_non_blank
    )


def test_deduplication_keeps_exactly_one_row_per_group(shuffling_spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(create_documents_df(shuffling_spark, EDGE_CASE_ROWS))
    )
    expected = [
        (1, LONG_TEXT),
        (2, generate_text(3, 50)),
        (10, None),
        *enumerate(EDGE_CASE_TEXTS[3:6], 13),
        (None, generate_text(2, 50)),
    ]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == expected
    assert_clashing_columns_survive(deduplicated_df)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
