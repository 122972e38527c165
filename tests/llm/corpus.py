"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba de fi go lu ma né or pa qui ros sü ta ve wo xa yé zu".split()
_STOP_WORDS = "the of and to in is that it for was".split()

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "value",
    "Value_",
    "lines",
    "measures",
    "listed_id",
    "group",
    "digest",
    "rate",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\x00 WORDS",
    "naïve café   日本語 🙂\n\n",
    "\n",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_survive(df: DataFrame) -> None:
    table = df.toArrow()
    assert table.num_rows and all(
        set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS
    )


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching how `tests.support.to_sorted_tuples` sorts exact columns."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
