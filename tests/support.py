"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ripeness.sources import schemas
from ripeness.sources.folders import Folder

TABLE_SCHEMAS = {
    "dump_versions": schemas.DUMP_VERSIONS,
    "dump_dependencies": schemas.DUMP_DEPENDENCIES,
    "dump_projects": schemas.DUMP_PROJECTS,
    "dump_records": schemas.DUMP_RECORDS,
    "version_feed": schemas.VERSION_FEED,
    "backfill_versions": schemas.DUMP_VERSIONS,
    "backfill_dependencies": schemas.DUMP_DEPENDENCIES,
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dump(dump_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    dump_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            dump_dir / f"{name}.parquet",
        )
    return str(dump_dir)


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order: by non-floating-point columns first, with nulls last."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()

    def sort_key(row: tuple) -> list:
        return [(row[index] is None, row[index]) for index in column_order]

    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def run_sql(statement: str, dump_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against views of the Parquet tables in `dump_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dump_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    abs_tolerances = [
        0.0 if name.startswith("p_") else 1e-10 for name in actual.column_names
    ]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row, abs_tolerances)
        ), f"{actual_row}, expected {expected_row}"


def _is_close(actual: object, expected: object, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final adaptive query execution (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def make_skew_join_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and AQE skew join thresholds of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


class SimulatedStop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_before_publishing(suffix: str) -> Iterator[None]:
    """Simulate a crash just before a completed directory is published to a path ending in `suffix`."""
    original_publish = Folder.publish_as

    def publish_or_raise(folder: Folder, target: Folder) -> None:
        if target.path.endswith(suffix):
            raise SimulatedStop(target.path)
        original_publish(folder, target)

    with patch.object(Folder, "publish_as", publish_or_raise):
        yield
