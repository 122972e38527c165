"""Strict parsing of the dump's CSV records.

Spark's CSV reader silently repairs broken quoting, and reads a file with quoted line breaks in a single
task. This module splits a file into lines in parallel, reassembles only the multiline records, and
validates each record against the RFC 4180 grammar, so that no record is lost or altered.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripeness.functions.times import parse_timestamp
from ripeness.sources import schemas
from ripeness.sources.csv_lines import FIELD_PATTERN, find_records, read_lines


@dataclass(frozen=True)
class RecordLayout:
    """The schema of a dump file and the mapping from its default header to column names (None if unused)."""

    fields: Mapping[str, str | None]
    schema: StructType


# Layouts of the three dump files, with header fields in file order.
LAYOUTS = {
    "versions": RecordLayout(
        {
            "ID": None,
            "Platform": "platform",
            "Project Name": "package",
            "Number": "version",
            "Published Timestamp": "published_at",
            "Created Timestamp": None,
        },
        schemas.DUMP_VERSIONS,
    ),
    "dependencies": RecordLayout(
        {
            "ID": None,
            "Platform": "platform",
            "Project Name": "source",
            "Version Number": "version",
            "Dependency Name": "target",
            "Dependency Platform": "target_platform",
            "Dependency Kind": "kind",
            "Optional Dependency": None,
            "Dependency Requirements": "requirement",
        },
        schemas.DUMP_DEPENDENCIES,
    ),
    "projects": RecordLayout(
        {
            "ID": None,
            "Platform": "platform",
            "Name": "package",
            "Description": None,
            "Dependent Projects Count": "dependent_packages",
            "Dependent Repositories Count": "dependent_projects",
            "Repository Host Type": "host",
            "Repository URL": "repository",
            "Repository Created Timestamp": "created_at",
            "Repository Size": "size_kb",
            "Repository Stars Count": "stars",
            "Repository Forks Count": "forks",
            "Repository Open Issues Count": "issues",
            "Repository Watchers Count": "watchers",
            "Repository Contributors Count": "contributors",
        },
        schemas.DUMP_PROJECTS,
    ),
}


def parse_count(text: Column) -> Column:
    """Parse an integer with an optional `.0` suffix. Return null for invalid input or 64-bit overflow."""
    return F.nullif(
        F.regexp_extract(text, r"\A(-?\d+)(?:\.0)?\z", 1), F.lit("")
    ).try_cast("bigint")


def parse_records(
    records: DataFrame, layout: RecordLayout, header: Sequence[str] | None = None
) -> DataFrame:
    """Parse each row's `csv_text` record, adding a `status` and the layout's typed columns.

    The status is `malformed` if the quoting is broken or the field count differs from the header; all parsed
    columns are then null. It is `bad_value` if a timestamp or count fails to parse; only that column is then
    null. Otherwise it is `ok`. Empty fields become null, and nothing else is trimmed or interpreted.
    """
    header = list(header or layout.fields)
    raw_columns = {
        column: _extract_field_text(header.index(name))
        for name, column in layout.fields.items()
        if column
    }
    parsers = {schemas.COUNT: parse_count, schemas.MOMENT: parse_timestamp}
    column_parsers = {
        field.name: parsers[field.dataType]
        for field in layout.schema
        if field.dataType in parsers
    }
    has_bad_value = (
        " OR ".join(
            f"{name}_text IS NOT NULL AND {name} IS NULL" for name in column_parsers
        )
        or "false"
    )

    all_fields = F.expr(
        f"regexp_extract_all(concat(',', csv_text), r',({FIELD_PATTERN})', 1)"
    )
    return (
        records.withColumn("fields", F.when(_is_well_formed(len(header)), all_fields))
        .withColumns(
            {
                f"{name}_text" if name in column_parsers else name: text
                for name, text in raw_columns.items()
            }
        )
        .withColumns(
            {
                name: parse(F.col(f"{name}_text"))
                for name, parse in column_parsers.items()
            }
        )
        .selectExpr(
            *records.columns,
            f"CASE WHEN fields IS NULL THEN 'malformed' WHEN {has_bad_value} THEN 'bad_value' ELSE 'ok' END AS status",
            *layout.schema.names,
        )
    )


def read_csv_file(spark: SparkSession, path: str, layout: RecordLayout) -> DataFrame:
    """Apply `parse_records` to one or more CSV files with the same header, resolving fields by name.

    Each record includes its `file`, `first_line` and `line_count`. Only a file's first line is a header, and every
    other line belongs to exactly one record. Records are treated as CRLF-terminated if the header is.
    """
    lines = read_lines(spark, path)
    headers = (
        lines.filter("split = 0 AND line = 1").select("csv_text").distinct().take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"{path} must hold CSV files that all start with the same header"
        )
    header_line = headers[0].csv_text
    header = next(csv.reader([header_line]))
    schemas.require_columns(
        header, (name for name, column in layout.fields.items() if column), str(path)
    )
    records = find_records(
        lines.filter("line > 1"),
        len(header),
        ends_with_return=header_line.endswith("\r"),
    )
    return parse_records(records, layout, header)


def nullify_redundant_csv_text(parsed_df: DataFrame) -> DataFrame:
    """Set `csv_text` to null for records that parsed successfully."""
    return parsed_df.withColumn("csv_text", F.expr("if(status = 'ok', NULL, csv_text)"))


def _is_well_formed(field_count: int) -> Column:
    return F.col("csv_text").rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{field_count - 1}}}+\z"
    )


def _extract_field_text(index: int) -> Column:
    field = f"fields[{index}]"
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")
