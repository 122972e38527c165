"""Near-duplicate document detection with SimHash (Charikar 2002; Manku et al. 2007).

Texts are scanned once and reduced to 64-bit fingerprints. Fingerprints are deduplicated before the trie join,
so the join processes one value per distinct fingerprint regardless of group size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.llm.arrays import lengths_to_offsets, concat_ranges, sum_segments
from ripeness.llm.frames import (
    join_lookup,
    text_or_empty,
    filter_by_ids,
    exclude_by_ids,
)
from ripeness.llm.hamming_trie import MAX_NODE_SIZE, find_spanning_edges
from ripeness.llm.text import Texts, iter_slices
from ripeness.llm.workers import ship_library
from ripeness.operators.graph import weak_components
from ripeness.operators.scratch import CountedFrame, checkpoint, scratch_table, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, signed `fingerprint` and `component_id` (the minimum id in its group).

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` words joined by spaces, or all
    words of a shorter text. Each fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes,
    counting duplicates. Groups are connected components of fingerprints within Hamming distance `max_distance`.

    Null, empty and blank texts have fingerprint zero and are grouped together. Duplicate rows are preserved. The
    minimum ignores null ids, so `component_id` is null only if every id in the group is null; `group`, one of the
    group's fingerprints, still identifies it. `max_node_size` limits the work per task without affecting the result.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    return _assign_components(fingerprints, max_distance, max_node_size)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each group found by `find_near_duplicate_groups`.

    If several rows in a group share that id, or all ids are null, an arbitrary one of them is kept.
    """
    groups = checkpoint(
        find_near_duplicate_groups(documents, shingle_words, max_distance)
    )
    id_flags = groups.groupBy("doc_id").agg(
        F.expr("count(*) > 1 AS is_shared"),
        F.expr("bool_or(doc_id <=> component_id) AS leads"),
    )
    excluded_ids = store(id_flags.filter("is_shared OR NOT leads"))
    retained = exclude_by_ids(documents, excluded_ids)
    ambiguous = excluded_ids.rows.filter("leads")
    if ambiguous.isEmpty():
        return retained

    # These ids are not unique, so recompute the fingerprints to disambiguate their rows.
    ambiguous_ids = CountedFrame(ambiguous, excluded_ids.count)
    representatives = filter_by_ids(
        groups.filter("doc_id <=> component_id"), ambiguous_ids
    )
    group_lookup = store(
        representatives.selectExpr(
            "struct(doc_id, fingerprint) AS key", "group AS value"
        ).distinct()
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        _fingerprint_column(shingle_words).alias("fingerprint"),
    )
    candidates, group_col = join_lookup(
        filter_by_ids(documents, ambiguous_ids), join_key, group_lookup
    )
    return retained.union(
        candidates.filter(F.col(group_col).isNotNull())
        .dropDuplicates([group_col])
        .drop(group_col)
    )


def compute_fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the unsigned 64-bit SimHash fingerprint of each text in an Arrow column."""
    hashes, offsets = _hash_shingles(Texts.of(pc.ascii_lower(column)), shingle_words)
    fingerprints = np.zeros(len(column), np.uint64)
    for bit in range(64):
        set_bit_counts = sum_segments((hashes >> bit & 1).view(np.int64), offsets)
        fingerprints |= (2 * set_bit_counts > np.diff(offsets)).astype(np.uint64) << bit
    return fingerprints


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Shingles are sliced from a single buffer of space-joined words."""
    words = texts.words()
    word_list = pa.LargeListArray.from_arrays([0, len(words)], words.to_arrow())
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_starts = lengths_to_offsets(words.lengths + 1)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_indices = concat_ranges(words.bounds[:-1], shingle_counts)
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    byte_ranges = zip(
        memoryview(word_starts[start_indices]),
        memoryview(word_starts[start_indices + widths] - 1),
    )
    shingles = (joined[start:end] for start, end in byte_ranges)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(start_indices),
    )
    return hashes, lengths_to_offsets(shingle_counts)


def _fingerprint_column(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        chunks = [
            compute_fingerprints(column[row_slice], shingle_words)
            for row_slice in iter_slices(column)
        ]
        return pa.array(np.concatenate(chunks).view(np.int64))

    return simhash(text_or_empty())


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    ship_library(documents.sparkSession)
    fingerprint = _fingerprint_column(shingle_words).alias("fingerprint")
    return scratch_table(documents.select(F.col("doc_id").cast("long"), fingerprint))


def _assign_components(
    fingerprints: DataFrame, max_distance: int, max_node_size: int
) -> DataFrame:
    """Assign connected components. Only duplicated or linked fingerprints are joined back, as most are singletons."""
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(doc_id) AS least_id"), F.expr("count(*) AS copies")
        )
    )
    edges = store(
        find_spanning_edges(distinct_fingerprints, max_distance, max_node_size),
        scratch_table,
    )
    components = weak_components(edges).selectExpr("node AS fingerprint", "component")
    members = store(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least_id", "coalesce(component, fingerprint) AS group"
        )
    )
    min_ids = store(
        members.rows.groupBy("group").agg(F.expr("min(least_id) AS leader"))
    )
    group_lookup = CountedFrame(
        checkpoint(members.rows.join(min_ids.join_side, "group").drop("least_id")),
        members.count,
    )
    return fingerprints.join(group_lookup.join_side, "fingerprint", "left").selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(leader, doc_id) AS component_id",
        "coalesce(group, fingerprint) AS group",
    )
