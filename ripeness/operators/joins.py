"""Joins between a large, skewed fact table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.operators.scratch import CountedFrame, checkpoint, store
from ripeness.operators.skew import max_group_rows

_KEY_HASH = "_key_hash"
_KEY_COUNT = "_uses"
_GROUPING = "_grouping"
_NUM_SALTS = "_parts"
_SALT = "_part"


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to `lookup` with a plan that allows Spark's skew join optimization.

    Adaptive query execution broadcasts `lookup` if it is small at runtime, and otherwise splits a skewed
    partition of `facts` across several tasks. It only splits when both sides come directly from a shuffle
    and no later step relies on the join's partitioning, which rules out the usual join to an aggregate
    on the same key. Adding the key's hash to the join keys meets both conditions, and lets a sort-merge join
    compare integers instead of strings.
    """
    key_hash = F.hash(*on)
    hashed_facts, hashed_lookup = (
        df.withColumn(_KEY_HASH, key_hash) for df in (facts, lookup)
    )
    return hashed_facts.join(hashed_lookup, [_KEY_HASH, *on], how).drop(_KEY_HASH)


def count_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count the rows of `facts` per key, as the basis of a lookup table for `salted_lookup_join`.

    Precomputed key counts can be passed in place of the original facts and are returned unchanged.
    """
    if set(facts.columns) == {*on, _KEY_COUNT}:
        return facts
    return facts.groupBy(*on).agg(F.count("*").alias(_KEY_COUNT))


def count_key_sets(facts: DataFrame, *key_sets: Sequence[str]) -> list[DataFrame]:
    """Eagerly compute `count_keys` for each key set in a single scan of `facts`."""
    columns = list(dict.fromkeys(name for on in key_sets for name in on))
    counts = facts.groupingSets(key_sets, *columns).agg(
        F.count("*").alias(_KEY_COUNT), F.grouping_id().alias(_GROUPING)
    )
    checkpointed = checkpoint(counts)

    def get_grouping_id(on: Sequence[str]) -> int:
        return sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in on
        )

    return [
        checkpointed.filter(F.col(_GROUPING) == get_grouping_id(on)).select(
            *on, _KEY_COUNT
        )
        for on in key_sets
    ]


@dataclass(frozen=True)
class PartialLookupTable(CountedFrame):
    """A table for `salted_lookup_join` that lacks some fact keys. `uses` holds the `count_keys` result for all keys."""

    uses: DataFrame


def salted_lookup_join(
    facts: DataFrame,
    lookup: CountedFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to a lookup table built from `count_keys`, salting hot keys to spread them across tasks.

    If the table can be broadcast, the facts are not shuffled. Otherwise a hot key's rows are hashed on `salt_cols`
    into buckets that each fit in one task, and the lookup row is replicated for each salt value.
    Hot keys missing from the table are also salted if it is a `PartialLookupTable`.
    """
    if lookup.fits_broadcast:
        return facts.join(lookup.join_side.drop(_KEY_COUNT), list(on), how)
    num_salts = F.ceil(F.col(_KEY_COUNT) / max_group_rows(facts.sparkSession))
    with_num_salts = lookup.rows.withColumn(_NUM_SALTS, num_salts).drop(_KEY_COUNT)
    key_counts = lookup.uses if isinstance(lookup, PartialLookupTable) else lookup.rows
    hot_keys = store(
        key_counts.select(*on, num_salts.alias(_NUM_SALTS)).filter(f"{_NUM_SALTS} > 1")
    )
    salt = F.pmod(F.xxhash64(*on, *salt_cols), F.coalesce(_NUM_SALTS, F.lit(1)))
    salted_facts = (
        facts.join(hot_keys.join_side, list(on), "left")
        .withColumn(_SALT, salt)
        .drop(_NUM_SALTS)
    )
    salted_lookup = with_num_salts.withColumn(
        _SALT, F.expr(f"explode(sequence(0L, {_NUM_SALTS} - 1))")
    ).drop(_NUM_SALTS)
    return lookup_join(salted_facts, salted_lookup, [*on, _SALT], how).drop(_SALT)
