"""Corpus-wide near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao et al. 2008) with Spark built-in functions. Each line's distinct words are sorted by ascending
frequency, and candidate pairs must pass the prefix, length and positional filters. Two parity bitmaps (Sandes et al.
2020) prune most remaining false positives. The surviving candidates are verified against their actual words.

A line needs only one earlier match to be removed, so a cluster of similar lines is never expanded into all its pairs:

1. Deduplicate identical lines, keeping the first occurrence.
2. Use a semi join, which short-circuits on the first match, to keep lines with at least one candidate.
3. Probe the earliest line in each prefix word's posting list, then grow the range 16x per round until it is exhausted.
   Matched lines stop probing, and long posting lists are split into blocks to spread them across tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.llm.frames import join_lookup, unique_column_name, text_or_empty
from ripeness.operators.joins import lookup_join
from ripeness.operators.scratch import (
    CountedFrame,
    checkpoint,
    passing_table,
    scratch_table,
    store,
)
from ripeness.operators.skew import get_shuffle_partitions

THRESHOLD = 0.8
FREQUENCY_BUCKETS = 1 << 21

# A word's key is its frequency level (two levels per doubling of its count) followed by this many hash bits. Distinct
# words keep separate entries even if their keys collide, so a collision only adds a candidate.
_HASH_BITS = 25
_MAX_LEVEL = 63
# Words at or above this level (16,384 lines) bypass the semi join, which would send all their lines to one task.
_FREQUENT_LEVEL = 28
# One parity bitmap is selective enough for lines of up to this many words; longer lines get a second bitmap.
_WORDS_PER_BITMAP = 64
_INITIAL_CANDIDATES = 1
_GROWTH_FACTOR = 16
_PARTNERS_PER_BLOCK = 4096
_ENTRIES_PER_ROW = 4

_DIGEST_COLUMNS = ["digest", "set_digest"]


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    rarity_buckets: int = FREQUENCY_BUCKETS,
) -> DataFrame:
    """Remove lines from `text` whose Jaccard similarity to any earlier line is at least `threshold`.

    Lines are split on line feeds and compared as sets of words delimited by ASCII whitespace. They are ordered by
    `doc_id` (nulls last), then by position in the text; the earlier line may itself be removed. All rows are preserved,
    with two added columns: `n_lines` (original line count) and `removed_lines` (sorted zero-based line numbers).

    Blank lines and null texts are preserved. Different texts with the same id are ordered by hash; rows with the same
    id and text are treated as one document and get the same result. Words are counted in `rarity_buckets` hash buckets
    (a power of two, at least 8), which bounds the size of the table sent to every task without affecting the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    if rarity_buckets < 8 or rarity_buckets.bit_count() > 1:
        raise ValueError(
            f"the buckets must be a power of two from 8 up, not {rarity_buckets}"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(
        _document_key().alias("document"), text_or_empty().alias("text")
    )
    with passing_table(_hash_lines(texts)) as hashed_lines:
        exact_duplicates, distinct_lines = _split_exact_duplicates(hashed_lines)
        signatures = scratch_table(
            _compute_signatures(distinct_lines, rarity_buckets, similarity)
        )
    matched = _find_similar_lines(
        _filter_candidate_postings(signatures, similarity),
        signatures,
        texts,
        similarity,
    )
    removed = exact_duplicates.union(matched).select("place.*")

    joined, removed_col = join_lookup(
        documents, _document_key(), _group_by_document(removed, F.col("number"))
    )
    lines_col = unique_column_name(joined, "lines")
    cleaned_text_sql = f"array_join(transform(array_except(sequence(0, size({lines_col}) - 1), {removed_col}), at -> {lines_col}[at]), '\\n')"
    output_columns = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            F.expr(cleaned_text_sql)
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines_col))
        .otherwise(0)
        .cast("long"),
        "removed_lines": F.coalesce(removed_col, F.array().cast("array<int>")),
    }
    return (
        joined.withColumn(lines_col, F.split("text", "\n"))
        .withColumns(output_columns)
        .drop(lines_col, removed_col)
    )


def _document_key() -> Column:
    """Build the key used to identify and sort documents."""
    max_id = F.lit((1 << 63) - 1)
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), max_id).alias("id"),
        F.xxhash64("text").alias("version"),
    )


def _words(line_col: str) -> Column:
    """Split a line into words, keeping empty strings. Lines delimited only by spaces take a faster, regex-free path."""
    has_other_whitespace = " OR ".join(
        f"contains({line_col}, char({code}))" for code in (0x09, 0x0B, 0x0C, 0x0D)
    )
    return F.when(
        F.expr(has_other_whitespace), F.split(line_col, r"[\x20\x09-\x0D]")
    ).otherwise(F.split(line_col, " "))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's id, location, distinct word count, truncated word hashes and two digests.

    Words are deduplicated by 64-bit hash because Spark builds sets of integers much faster than sets of strings.
    """
    all_hashes = F.transform(_words("content"), lambda word: F.xxhash64(word))
    hashes = F.array_except(all_hashes, F.array(F.xxhash64(F.lit(""))))
    return (
        texts.select(
            "document", F.posexplode(F.split("text", "\n")).alias("number", "content")
        )
        .select(
            "document",
            "number",
            F.xxhash64("content").alias("digest"),
            hashes.alias("hashes"),
        )
        .selectExpr(
            "monotonically_increasing_id() AS line",
            "struct(document, number) AS place",
            "size(hashes) AS size",
            f"transform(hashes, word_hash -> int(shiftrightunsigned(word_hash, {64 - _HASH_BITS}))) AS hashes",
            "digest",
            "xxhash64(hashes) AS set_digest",
        )
        .filter("size > 0")
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized locations of exact duplicates of earlier lines, and one row per distinct line."""
    groups = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.expr("if(count(*) > 1, min(struct(place, line)), NULL) AS first")
    )
    joined = lines.join(
        store(groups.filter("first IS NOT NULL"), scratch_table).join_side,
        _DIGEST_COLUMNS,
        "left",
    )
    duplicates = scratch_table(joined.filter("place != first.place").select("place"))
    return duplicates, joined.filter("coalesce(first.line, line) = line")


def _compute_frequency_levels(lines: DataFrame, num_buckets: int) -> DataFrame:
    """Materialize a single row containing an array of word frequency levels, indexed by hash bucket."""
    # Partial aggregation emits at most one row per bucket per task, so using fewer tasks reduces the shuffle.
    spark = lines.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 8
    )
    words = lines.coalesce(num_partitions).selectExpr("explode(hashes) AS word_hash")
    counts = words.groupBy(F.expr(f"word_hash & {num_buckets - 1} AS bucket")).count()

    # Pack eight buckets into each long and 512 longs into each row.
    level_sql = f"least(floor(2 * log2(count)), {_MAX_LEVEL})"
    populated_cells = counts.selectExpr(
        "bucket div 8 AS cell", f"shiftleft({level_sql}, 8 * (bucket % 8)) AS packed"
    )
    zero_cells = spark.range(num_buckets // 8).selectExpr("id AS cell", "0L AS packed")
    cells = (
        populated_cells.union(zero_cells)
        .groupBy("cell")
        .agg(F.expr("bit_or(packed) AS packed"))
    )
    pages = cells.groupBy(F.expr("cell div 512 AS page")).agg(
        F.expr("sort_array(collect_list(struct(cell, packed))).packed AS cells")
    )
    sorted_cells_sql = "flatten(sort_array(collect_list(struct(page, cells))).cells)"
    unpack_sql = ", ".join(
        f"tinyint(shiftright(packed, {8 * byte_index}) & {_MAX_LEVEL})"
        for byte_index in range(8)
    )
    return scratch_table(
        pages.selectExpr(
            f"flatten(transform({sorted_cells_sql}, packed -> array({unpack_sql}))) AS levels"
        )
    )


def _compute_signatures(
    lines: DataFrame, num_buckets: int, similarity: Fraction
) -> DataFrame:
    """Replace each line's word hashes with its parity bitmaps and prefix keys.

    Each word toggles the `parity` bit indexed by the low six bits of its key, and the matching `half_parity` bit if the
    seventh bit is set. Frequency levels are passed as a scalar subquery because a literal would embed them in the plan.
    """

    def to_word_key(word_hash: Column) -> Column:
        level = F.col("levels")[word_hash.bitwiseAND(num_buckets - 1)]
        # Make the keys non-nullable so Spark sorts them as primitives.
        return F.coalesce(F.shiftleft(level, _HASH_BITS).bitwiseOR(word_hash), F.lit(0))

    numerator, denominator = similarity.as_integer_ratio()
    half_parity_sql = "shiftrightunsigned(aggregate(keys, 0L, (bits, key) -> bits ^ shiftleft(bigint(key & 64), key)), 6)"
    with_levels = lines.withColumn(
        "levels", _compute_frequency_levels(lines, num_buckets).scalar()
    )
    return with_levels.withColumn(
        "keys", F.sort_array(F.transform("hashes", to_word_key))
    ).selectExpr(
        "line",
        "place",
        "size",
        "aggregate(keys, 0L, (bits, key) -> bits ^ shiftleft(1L, key)) AS parity",
        f"if(size > {_WORDS_PER_BITMAP}, {half_parity_sql}, NULL) AS half_parity",
        f"slice(keys, 1, int(size * {denominator - numerator}L div {denominator}) + 1) AS prefix",
    )


def _build_postings(signatures: DataFrame, similarity: Fraction) -> DataFrame:
    """Emit one posting per prefix word. `reach` is the maximum size of a similar line that shares no earlier word."""
    numerator, denominator = similarity.as_integer_ratio()
    exploded = signatures.selectExpr("*", "posexplode(prefix) AS (position, word)")
    max_union_sql = (
        f"(size - position) * {denominator}L div {numerator}"
        if numerator
        else f"{1 << 62}L"
    )
    with_size_bound = exploded.selectExpr("*", f"{max_union_sql} - position AS reach")
    # Materialized columns are read back as nullable; coalescing avoids null checks on every pair in the join.
    non_null_columns = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("word", "line", "size", "reach", "parity")
    )
    return with_size_bound.selectExpr(*non_null_columns, "half_parity")


def _candidate_filter_sql(similarity: Fraction) -> str:
    """Build the length, positional and bitmap filters for postings `a` and `b` of two lines' first shared word.

    Size comparisons come first because they reject most pairs without Spark's overflow-checked arithmetic.
    """
    numerator, denominator = similarity.as_integer_ratio()
    parity_xor = "a.parity ^ b.parity"
    half_xor = "a.half_parity ^ b.half_parity"
    hamming_sql = f"coalesce(bit_count({half_xor}) + bit_count({parity_xor} ^ {half_xor}), bit_count({parity_xor}))"
    return (
        "a.word = b.word AND a.size <= b.reach AND b.size <= a.reach"
        f" AND {denominator + numerator}L * ({hamming_sql}) <= {denominator - numerator}L * (a.size + b.size)"
    )


def _filter_candidate_postings(
    signatures: DataFrame, similarity: Fraction
) -> DataFrame:
    """Keep postings that pass the candidate filters against another line, plus all postings of frequent words."""
    min_frequent_key = _FREQUENT_LEVEL << _HASH_BITS
    rare_postings = (
        _build_postings(signatures, similarity)
        .filter(f"word < {min_frequent_key}")
        .hint("merge")
    )
    condition = F.expr(f"{_candidate_filter_sql(similarity)} AND a.line != b.line")
    candidates = rare_postings.alias("a").join(
        rare_postings.alias("b"), condition, "left_semi"
    )
    with_frequent = signatures.filter(f"element_at(prefix, -1) >= {min_frequent_key}")
    return scratch_table(
        candidates.union(
            _build_postings(with_frequent, similarity).filter(
                f"word >= {min_frequent_key}"
            )
        )
    )


def _find_similar_lines(
    postings: DataFrame, signatures: DataFrame, texts: DataFrame, similarity: Fraction
) -> DataFrame:
    """Locate lines similar to an earlier line. `rank` is an order-preserving surrogate key for `place`."""
    line_ids = store(postings.select("line").distinct())
    locations = checkpoint(
        signatures.select("line", "place").join(line_ids.join_side, "line", "left_semi")
    )
    candidate_lines = scratch_table(
        locations.orderBy("place").withColumn("rank", F.monotonically_increasing_id())
    )
    contents = _fetch_candidate_texts(texts, candidate_lines)
    ranks = CountedFrame(candidate_lines.select("line", "rank"), line_ids.count)
    inverted_index = _assign_probe_order(
        lookup_join(postings, ranks.join_side, ["line"])
    )
    probes = inverted_index.filter("rank > earliest")

    matched = candidate_lines.select("rank").limit(0)
    pending = probes
    start = 0
    stop = _INITIAL_CANDIDATES
    (max_list_length,) = inverted_index.selectExpr("coalesce(max(length), 0)").first()
    while start < max_list_length:
        last_block_sql = (
            f"(least(length, {stop}) - {start + 1}) div {_PARTNERS_PER_BLOCK}"
        )
        probe_side = pending.filter(f"length > {start}").withColumn(
            "block", F.expr(f"explode(sequence(0, {last_block_sql}))")
        )
        index_side = inverted_index.filter(f"turn >= {start} AND turn < {stop}")
        index_side = index_side.withColumn(
            "block", F.expr(f"(turn - {start}) div {_PARTNERS_PER_BLOCK}")
        )
        condition = F.expr(
            f"a.block = b.block AND b.rank < a.rank AND {_candidate_filter_sql(similarity)}"
        )
        candidates = probe_side.alias("a").join(index_side.alias("b"), condition)
        pairs = candidates.selectExpr(
            "a.rank AS later", "b.rank AS earlier", "a.size + b.size AS sizes"
        )
        matched = scratch_table(
            matched.union(_verify(pairs.distinct(), contents, similarity))
        )
        pending = probes.join(
            CountedFrame(matched, line_ids.count).join_side, "rank", "left_anti"
        )
        start, stop = stop, stop * _GROWTH_FACTOR
    return candidate_lines.join(matched, "rank", "left_semi").select("place")


def _assign_probe_order(postings: DataFrame) -> DataFrame:
    """Add the posting list `length` and a probe order `turn` in [0, length): 0 for the earliest line, else hashed."""
    list_stats = postings.groupBy("word").agg(
        F.expr("count(*) AS length"), F.expr("min(rank) AS earliest")
    )
    probe_order = F.expr(
        "if(rank = earliest, 0, bigint(length * (pmod(xxhash64(rank), 1L << 40) / double(1L << 40))))"
    )
    return scratch_table(
        lookup_join(postings, list_stats, ["word"])
        .withColumn("turn", probe_order)
        .drop("line")
    )


def _fetch_candidate_texts(texts: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Return the text of each candidate line, keyed by `rank`."""
    lines_by_document = _group_by_document(
        candidate_lines.select("place.*", "rank"), F.struct("number", "rank")
    )
    joined, entries_col = join_lookup(texts, F.col("document"), lines_by_document)
    with_lines = joined.filter(F.col(entries_col).isNotNull()).select(
        entries_col, F.split("text", "\n").alias("lines")
    )
    return scratch_table(
        with_lines.selectExpr("lines", f"inline({entries_col})").selectExpr(
            "rank", "lines[number] AS content"
        )
    )


def _verify(pairs: DataFrame, contents: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the `rank` of the later line in each pair that meets the Jaccard similarity threshold."""
    with_contents = pairs.join(contents.alias("b"), F.expr("b.rank = earlier"))
    with_contents = with_contents.join(contents.alias("a"), F.expr("a.rank = later"))
    shared_words = F.array_intersect(_words("a.content"), _words("b.content"))
    overlap = F.size(F.filter(shared_words, lambda word: word != "")).cast("long")
    numerator, denominator = similarity.as_integer_ratio()
    is_similar = denominator * overlap >= numerator * (F.col("sizes") - overlap)
    return with_contents.filter(is_similar).select("a.rank").distinct()


def _group_by_document(lines: DataFrame, entry: Column) -> CountedFrame:
    """Collect sorted, distinct entries per `document`. The count estimates their size in equivalent flat rows."""
    grouped = lines.groupBy(F.col("document").alias("key")).agg(
        F.sort_array(F.collect_set(entry)).alias("value")
    )
    materialized = scratch_table(grouped)
    (estimated_rows,) = materialized.selectExpr(
        f"count(*) + coalesce(sum(size(value)), 0) div {_ENTRIES_PER_ROW}"
    ).first()
    return CountedFrame(materialized, estimated_rows)
