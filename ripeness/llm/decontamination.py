"""Detect benchmark contamination in a corpus, allowing for word substitutions, insertions and deletions.

The benchmark is indexed in blocks of bounded size, and each block is broadcast. The corpus is scanned once per block
and never shuffled, so passages shared by many documents do not cause skew.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.llm.benchmark_index import BenchmarkIndex, MatchRules
from ripeness.llm.frames import select_id_and_text, join_lookup, exclude_by_ids
from ripeness.llm.text import SLICE_BYTES, iter_slices
from ripeness.llm.workers import Batches, rows_to_batch, map_batches
from ripeness.operators.grouping import union_all
from ripeness.operators.ordered import OrderedGroups, running_sum
from ripeness.operators.scratch import checkpoint, store

# In each Python worker, a block's index uses about ten times as much memory as its items.
BLOCK_BYTES = 1 << 24

_LEAK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "start", "end", "distance")]
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find approximate matches of `benchmark` items (`item_id`, `text`) in `documents`.

    Returns `doc_id`, `item_id`, the `start` and `end` of the match in code points, and its exact word-level edit
    `distance`. Case, punctuation and whitespace are ignored. The search runs eagerly.

    Null and empty texts on either side never match. Ids are passed through, including nulls. Duplicate documents are
    each reported, while items are deduplicated. `block_bytes` limits the index size without affecting the result.
    """
    items = (
        benchmark.filter("text != ''")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    global_group = OrderedGroups.of(items.withColumn("all", F.lit(True)), ["all"])
    offsets_df = global_group.scan(
        ["item_id", "text"], offset=running_sum(F.octet_length("text")).before()
    ).rows()
    blocks = checkpoint(
        offsets_df.selectExpr(
            "item_id", "text", f"coalesce(offset, 0) div {block_bytes} AS block"
        )
    )
    block_ids = blocks.agg(F.collect_set("block")).first()[0] or [0]
    texts = select_id_and_text(documents)
    return union_all(
        [
            _find_matches(texts, blocks.filter(F.col("block") == i), rules)
            for i in sorted(block_ids)
        ]
    )


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add `contaminated`, `n_leaks` and `min_distance` (null if there are no leaks), computed per `doc_id`."""
    summary = F.expr(
        "struct(count(*) AS n_leaks, min(distance) AS min_distance) AS value"
    )
    stats_df = store(leaks.groupBy(F.col("doc_id").alias("key")).agg(summary))
    joined_df, stats_column = join_lookup(documents, F.col("doc_id"), stats_df)
    new_columns = {
        "contaminated": F.col(stats_column).isNotNull(),
        "n_leaks": F.coalesce(F.col(stats_column)["n_leaks"], F.lit(0)),
        "min_distance": F.col(stats_column)["min_distance"],
    }
    return joined_df.withColumns(new_columns).drop(stats_column)


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop all rows whose `doc_id` appears in `leaks`, using null-safe equality. Other rows are unchanged."""
    return exclude_by_ids(documents, store(leaks.select("doc_id").distinct()))


def _find_matches(texts: DataFrame, items: DataFrame, rules: MatchRules) -> DataFrame:
    block = items.toArrow()
    index = BenchmarkIndex(
        block["item_id"].combine_chunks(), block["text"].combine_chunks(), rules
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_texts(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"], 2 * SLICE_BYTES):
                doc_ids, matches = batch["doc_id"][rows], broadcast_index.value.search(
                    batch["text"][rows]
                )
                yield rows_to_batch(
                    [(doc_ids[row].as_py(), *match) for row, *match in matches],
                    _LEAK_SCHEMA,
                )

    try:
        return checkpoint(map_batches(texts, search_texts, _LEAK_SCHEMA))
    finally:
        broadcast_index.destroy()
