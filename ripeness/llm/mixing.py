"""Mix corpus sources to target weights by upsampling or downsampling their documents.

Only one row per source is shuffled. Sources can have high cardinality (e.g. web hosts), so they are ranked and capped
in Spark, and broadcast for the join with documents only when their row count is small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.llm.frames import join_lookup, text_or_empty
from ripeness.llm.text import WORD_PATTERN
from ripeness.operators.ordered import OrderedGroups, row_number
from ripeness.operators.scratch import CountedFrame, store

Weights = Mapping[str | None, float] | Sequence[float]

_UNIFORM_BITS = 53


def word_count() -> Column:
    """Count the words in `text`, returning zero for null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    total_share: float = 1.0,
    max_repeats: float = 3.0,
) -> CountedFrame:
    """Compute the `weight`, `source_size`, `target` size and sampling `rate` for each `source`.

    `size` is the document size, defaulting to word count; null counts as zero. `weights` is either a mapping from
    source to weight (missing sources get zero) or a sequence assigned round-robin to sources in code point order.
    Null is treated as a regular source and sorts last.

    Targets divide `total_share` of the corpus by weight, each capped at `max_repeats` times its source size. Any excess
    is redistributed to the other sources, and is dropped only if every source with a positive weight is capped.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_repeats) < 0:
        raise ValueError(
            "a mixture needs weights, and neither they nor its limits may be negative"
        )
    source_size = F.coalesce(
        F.sum(word_count() if size is None else size), F.lit(0)
    ).alias("source_size")
    sources = store(
        _assign_weights(documents.groupBy("source").agg(source_size), weights)
    )

    size_cap = F.col("source_size") * float(max_repeats)
    target = F.least(
        size_cap,
        F.col("weight") * _solve_size_per_weight(sources.rows, size_cap, total_share),
    )
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    plan = sources.rows.withColumns(
        {"target": target, "rate": F.least(rate, F.lit(float(max_repeats)))}
    )
    return CountedFrame(plan, sources.count)


def assign_copies(documents: DataFrame, plan: CountedFrame, seed: int = 0) -> DataFrame:
    """Add each row's `source_size` and `target` from the plan, and its sampled number of `copies`."""
    joined, plan_col = _join_plan(documents, plan)
    output_columns = {name: F.col(plan_col)[name] for name in ("source_size", "target")}
    return joined.withColumns(
        output_columns | {"copies": _sample_copy_count(F.col(plan_col)["rate"], seed)}
    ).drop(plan_col)


def mix_sources(documents: DataFrame, plan: CountedFrame, seed: int = 0) -> DataFrame:
    """Emit each row unchanged `floor(rate)` times, plus once more with probability `rate - floor(rate)`.

    Sampling uses a hash of `seed`, `source` and `doc_id`, so it is deterministic across reruns, task retries and
    partitionings. Rows with the same `source` and `doc_id`, including nulls, get the same number of copies. Sources
    that are missing from the plan or contain no words are dropped.
    """
    joined, plan_col = _join_plan(documents, plan)
    copies = _sample_copy_count(F.col(plan_col)["rate"], seed)
    return joined.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    ).drop(plan_col)


def _join_plan(documents: DataFrame, plan: CountedFrame) -> tuple[DataFrame, str]:
    entries = plan.rows.selectExpr(
        "source AS key", "struct(source_size, target, rate) AS value"
    )
    return join_lookup(documents, F.col("source"), CountedFrame(entries, plan.count))


def _sample_copy_count(rate: Column, seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "source", "doc_id"), 64 - _UNIFORM_BITS
    )
    has_extra_copy = hash_bits / float(1 << _UNIFORM_BITS) < rate - F.floor(rate)
    return F.coalesce(F.floor(rate) + has_extra_copy.cast("long"), F.lit(0))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            entries, "key string, value double"
        )
        joined, weight = join_lookup(
            sources, F.col("source"), CountedFrame(weight_lookup, len(entries))
        )
        return joined.select(
            "source", "source_size", F.coalesce(weight, F.lit(0.0)).alias("weight")
        )
    single_group = sources.selectExpr(
        "*", "true AS all_sources", "source IS NULL AS is_null"
    )
    ranked = (
        OrderedGroups.of(single_group, ["all_sources"])
        .scan(["is_null", "source"], rank=row_number())
        .rows()
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", "source_size", weight.alias("weight"))


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, total_share: float
) -> float:
    """Compute the target size per unit of weight after redistributing the excess from capped sources.

    Uses water-filling: each iteration caps more sources and raises the others' allocation, until no new cap is hit.
    """
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * size_per_weight > size_cap
        num_capped, remaining_size, uncapped_weight = sources.select(
            F.count_if(is_capped),
            total_share * F.sum("source_size")
            - F.sum(F.when(is_capped, size_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = remaining_size / uncapped_weight
        prev_num_capped = num_capped
