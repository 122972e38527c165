"""Helpers for joining results to an input DataFrame while preserving its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.operators.scratch import CountedFrame


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to `base_name` until it does not collide with a column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_lookup(
    df: DataFrame, join_key: Column, lookup: CountedFrame
) -> tuple[DataFrame, str]:
    """Left join `lookup` on `join_key` and return the result with the name of the added value column.

    The join is null-safe. Unmatched rows get a null value.
    """
    key_name = unique_column_name(df, "key")
    value_name = unique_column_name(df, "value")
    lookup_df = lookup.join_side.select(
        F.col("key").alias(key_name), F.col("value").alias(value_name)
    )
    return (
        df.join(lookup_df, join_key.eqNullSafe(F.col(key_name)), "left").drop(key_name),
        value_name,
    )


def filter_by_ids(documents: DataFrame, ids: CountedFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, using a null-safe semi join."""
    return _join_ids(documents, ids, "left_semi")


def exclude_by_ids(documents: DataFrame, ids: CountedFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`, using a null-safe anti join."""
    return _join_ids(documents, ids, "left_anti")


def _join_ids(documents: DataFrame, ids: CountedFrame, how: str) -> DataFrame:
    id_alias = unique_column_name(documents, "listed_id")
    ids_df = ids.join_side.select(F.col("doc_id").alias(id_alias))
    return documents.join(ids_df, F.col("doc_id").eqNullSafe(F.col(id_alias)), how)
