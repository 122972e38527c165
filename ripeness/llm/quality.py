"""Quality filtering using count-based heuristics and a likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams (Xie et al. 2023, "Data Selection for
Language Models via Importance Resampling"). Tokens are alphanumeric runs or runs of other non-whitespace characters, so
the separators and symbols typical of low-quality text become separate features. Each task accumulates a fixed-size
count vector and Spark sums the vectors, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ripeness.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    sum_segments,
)
from ripeness.llm.frames import unique_column_name, text_or_empty, filter_by_ids
from ripeness.llm.text import (
    Spans,
    Texts,
    is_space,
    factorize,
    iter_slices,
    is_char_start,
)
from ripeness.llm.workers import Batches, map_batches, ship_library
from ripeness.operators.scratch import CountedFrame

REPEAT_WINDOW_WORDS = 8

_BYTES = np.arange(256, dtype=np.uint8)
_IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_IS_LETTER_OR_DIGIT = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)
_TOKEN_KIND = np.where(is_space(_BYTES), 0, 1 + _IS_LETTER_OR_DIGIT).astype(np.uint8)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _COUNT_COLUMNS), ("score", pa.float64())]
)
_BUCKET_COUNT_SCHEMA = pa.schema([("bucket", pa.int64()), ("count", pa.int64())])


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document must meet all three to be kept.

    `min_score` is in nats per n-gram. Ordinary text scores near zero because it makes up most of the raw corpus;
    the default rejects a text whose n-grams are on average a third less likely in trusted text.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.4


@dataclass(frozen=True)
class LikelihoodRatio:
    """Hashed n-gram model that stores log(P(bucket | trusted) / P(bucket | raw)) for each bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = 1 << 14,
        smoothing: float = 1.0,
    ) -> LikelihoodRatio:
        """Fit the model by counting all n-grams in the `text` column of both DataFrames.

        `smoothing` is added to each bucket of the smaller corpus and scaled proportionally for the larger one to avoid
        biasing the ratio. If either corpus has no n-grams, there is nothing to compare and every text scores zero.
        """
        if buckets < 1 or smoothing <= 0:
            raise ValueError("buckets and smoothing must be positive")
        counts = np.stack(
            [_count_buckets(trusted, buckets), _count_buckets(raw, buckets)]
        )
        totals = counts.sum(axis=1, keepdims=True)
        if not totals.all():
            return cls(np.zeros(buckets))
        trusted_log_probs, raw_log_probs = np.log(
            counts / totals + smoothing / totals.min()
        )
        return cls(trusted_log_probs - raw_log_probs)

    def score(self, texts: Texts) -> np.ndarray:
        """Return the mean log-likelihood ratio of each text's n-grams, or zero if it has none."""
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for bucket_ids, text_ids in _hash_ngrams_to_buckets(
            texts, len(self.log_ratios)
        ):
            totals += np.bincount(text_ids, self.log_ratios[bucket_ids], len(texts))
            counts += np.bincount(text_ids, minlength=len(texts))
        return totals / np.maximum(counts, 1)


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents that have a label where `quality` is 1 and `toxic` is not 1."""
    ids = labels.where("quality = 1 AND NOT toxic <=> 1 AND doc_id IS NOT NULL").select(
        "doc_id"
    )
    return filter_by_ids(documents, CountedFrame(ids, ids.count()))


def assess_quality(
    documents: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags to every row. Words are delimited by ASCII whitespace.

    - `n_words`, `word_chars`: number of words and total code points in them
    - `n_symbols`: number of characters in `#*$%&|<>`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line in the same text
    - `n_repeat_words`: number of words covered by an 8-gram repeated in the text, including its first occurrence
    - `score`: the model's log-likelihood ratio per n-gram
    - `base_failed`: whether the text has too few words or too much repetition
    - `kept`: whether the text passes the base rules and meets the score threshold

    All metrics are zero for null or empty text. Results depend only on the text, so duplicate rows get the same values.
    """
    metrics_col = unique_column_name(documents, "measures")
    base_failed, is_kept = _evaluate_rules(F.col(metrics_col), rules)
    output_columns = {
        name: F.col(metrics_col)[name] for name in _METRICS_SCHEMA.names
    } | {"base_failed": base_failed, "kept": is_kept}
    return (
        documents.withColumn(metrics_col, _compute_metrics(documents, model))
        .withColumns(output_columns)
        .drop(metrics_col)
    )


def filter_by_quality(
    documents: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` would flag as `kept`, without adding columns."""
    return documents.where(
        _evaluate_rules(_compute_metrics(documents, model), rules)[1]
    )


def _evaluate_rules(metrics: Column, rules: QualityRules) -> tuple[Column, Column]:
    num_words = metrics["n_words"]
    num_repeated = metrics["n_repeat_words"]
    base_failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    return base_failed, ~base_failed & (metrics["score"] >= rules.min_score)


def _compute_metrics(documents: DataFrame, model: LikelihoodRatio) -> Column:
    @F.arrow_udf(from_arrow_schema(_METRICS_SCHEMA))
    def quality_measures(column: pa.Array) -> pa.Array:
        chunks = (Texts.of(column[row_slice]) for row_slice in iter_slices(column))
        batches = [
            pa.record_batch(
                [*_compute_text_counts(texts), model.score(texts)],
                schema=_METRICS_SCHEMA,
            )
            for texts in chunks
        ]
        return pa.concat_batches(batches).to_struct_array()

    ship_library(documents.sparkSession)
    return quality_measures(text_or_empty())


def _compute_text_counts(texts: Texts) -> list[np.ndarray]:
    words = texts.words()
    return [
        np.diff(words.bounds),
        sum_segments(is_char_start(texts.data) & ~is_space(texts.data), texts.bounds),
        sum_segments(_IS_SYMBOL[texts.data], texts.bounds),
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    ]


def _factorize_within_texts(spans: Spans) -> np.ndarray:
    """Encode spans as integers that match if and only if the spans have equal content and belong to the same text."""
    return factorize(
        offsets_to_segment_ids(spans.bounds) << 32 | factorize(spans.to_arrow())
    )


def _count_duplicate_lines(words: Spans) -> np.ndarray:
    lines = words.texts.runs(words.texts.data != ord("\n"))
    lines = lines[
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    ]
    is_first_occurrence = (
        np.diff(np.maximum.accumulate(_factorize_within_texts(lines)), prepend=-1) > 0
    )
    return sum_segments(~is_first_occurrence, lines.bounds)


def _count_repeated_words(words: Spans) -> np.ndarray:
    """Count words in repeated windows per text, comparing windows exactly via prefix doubling."""
    window_ids = _factorize_within_texts(words)
    width = 1
    while width < REPEAT_WINDOW_WORDS:
        window_ids = factorize(window_ids[:-width] << 32 | window_ids[width:])
        width = 2 * width
    # A window that crosses a text boundary is always unique because word ids are not shared between texts.
    is_repeat_start = np.zeros(len(words) + width - 1, bool)
    is_repeat_start[width - 1 :][: len(window_ids)] = (
        np.bincount(window_ids)[window_ids] > 1
    )
    cumulative_repeats = lengths_to_offsets(is_repeat_start)
    return sum_segments(
        cumulative_repeats[width:] > cumulative_repeats[:-width], words.bounds
    )


def _hash_ngrams_to_buckets(
    texts: Texts, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bucket ids, text ids) for the unigrams, then for the bigrams.

    Repeated-token bigrams share one bucket: each is too rare to learn, but together they signal low-quality text.
    """
    tokens = texts.runs(_TOKEN_KIND[texts.data])
    hashes = tokens.hashes()
    text_ids = offsets_to_segment_ids(tokens.bounds)
    is_same_text = text_ids[1:] == text_ids[:-1]
    bigrams = np.where(
        hashes[:-1] == hashes[1:], 0, mix64(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:])
    )[is_same_text]
    for ngrams, ngram_text_ids in (
        (hashes, text_ids),
        (bigrams, text_ids[1:][is_same_text]),
    ):
        yield ((ngrams >> 32) * num_buckets >> 32).view(np.int64), ngram_text_ids


def _count_buckets(documents: DataFrame, num_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                for bucket_ids, _ in _hash_ngrams_to_buckets(
                    Texts.of(batch["text"][row_slice]), num_buckets
                ):
                    counts += np.bincount(bucket_ids, minlength=num_buckets)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], schema=_BUCKET_COUNT_SCHEMA
        )

    partial_counts = map_batches(
        documents.select(text_or_empty().alias("text")),
        count_ngrams,
        _BUCKET_COUNT_SCHEMA,
    )
    totals = np.zeros(num_buckets, np.int64)
    for bucket, count in partial_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = count
    return totals
