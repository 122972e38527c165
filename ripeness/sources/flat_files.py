"""Tables that other tools wrote as one flat CSV file per ecosystem, such as `NPM-releases.csv.gz`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.functions.times import parse_iso_timestamp
from ripeness.sources import schemas
from ripeness.sources.csv_records import LAYOUTS, parse_count
from ripeness.sources.folders import Folder
from ripeness.sources.schemas import require_columns

# Map the dump's table names, and the column names that differ, to those used in the flat files.
_TABLES = {
    "versions": "releases",
    "dependencies": "dependencies",
    "projects": "repositories",
}
_HEADERS = {
    "published_at": "date",
    "created_at": "date",
    "requirement": "constraint",
    "size_kb": "size",
}

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
}


def read_flat_files(
    spark: SparkSession, folder: str, kind: str, host: str = "GitHub"
) -> DataFrame:
    """Read one row per record into the dump schema for `kind`, adding `date_text` and `status` columns.

    The platform comes from the file name, or from the partition folder for paths like `releases/ecosystem=NPM/`.
    Columns outside the dump schema, as in curated files, are ignored. All dependencies are assumed to be runtime
    dependencies, and all repositories to be hosted on `host`. Only empty fields are read as null.

    Dates may use any common ISO format. The status is `bad_date` for an unparseable date and `no_date` for an empty
    one, with a null timestamp in both cases. Otherwise it is `ok`.
    """
    table = _TABLES[kind]
    schema = LAYOUTS[kind].schema
    if Folder(spark, f"{folder}/{table}").exists():
        path_glob = f"{folder}/{table}/ecosystem=*/*.csv*"
        platform_regex = ".*/ecosystem=([^/]+)/"
    else:
        path_glob = f"{folder}/*-{table}.csv*"
        platform_regex = rf".*/([^/]+)-{table}\.csv"
    records = spark.read.csv(path_glob, enforceSchema=False, **_READ_OPTIONS)
    platform = F.regexp_extract("_metadata.file_path", platform_regex, 1)
    derived_columns = {
        "platform": platform,
        "target_platform": platform,
        "kind": F.lit("runtime"),
        "host": F.lit(host),
        "dependent_packages": F.lit(""),
    }
    stored_columns = [name for name in schema.names if name not in derived_columns]
    headers = {
        name: name if name in records.columns else _HEADERS.get(name, name)
        for name in stored_columns
    }
    require_columns(records.columns, headers.values(), path_glob)

    raw_columns = derived_columns | {
        name: F.col(header) for name, header in headers.items()
    }
    parsers = {
        schemas.COUNT: parse_count,
        schemas.MOMENT: parse_iso_timestamp,
        schemas.TEXT: lambda text: text,
    }
    columns = [
        parsers[field.dataType](raw_columns[field.name]).alias(field.name)
        for field in schema
    ]
    timestamp_col = next(
        (field.name for field in schema if field.dataType == schemas.MOMENT), None
    )
    if timestamp_col is None:
        return records.select(
            *columns,
            F.lit(None).cast("string").alias("date_text"),
            F.lit("ok").alias("status"),
        )
    status = f"CASE WHEN date_text IS NULL THEN 'no_date' WHEN {timestamp_col} IS NULL THEN 'bad_date' ELSE 'ok' END"
    return records.select(
        *columns, raw_columns[timestamp_col].alias("date_text")
    ).withColumn("status", F.expr(status))
