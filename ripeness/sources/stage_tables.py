"""Intermediate tables passed between batch jobs, partitioned by ecosystem."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType

from ripeness.config import Study
from ripeness.operators.grouping import union_all
from ripeness.operators.scratch import checkpoint
from ripeness.session import with_concurrent_writers
from ripeness.sources import schemas
from ripeness.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder

FILE_FORMATS = ("csv", "parquet")

_RULES_FILE = "rules.txt"

# These options let strings round-trip unchanged: nothing is trimmed, and only an empty field is null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "compression": "gzip",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Other tools write integers as `1.0`, so CSV counts are read with one decimal place.
_CSV_COUNT = DecimalType(20, 1)


class RulesMismatchError(ValueError):
    """Raised when a folder's tables were built with different rules than those requested."""


class StageTables:
    """Tables stored at `<path>/<table>/ecosystem=<name>/`, as gzip CSV with a header or as Parquet.

    The folder records the rules used to build its tables. Opening it with different rules raises `RulesMismatchError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schemas: Mapping[str, StructType],
        rules: str,
    ):
        self.spark = spark
        self.path = str(path)
        self._root = Folder(spark, path)
        self._schemas = table_schemas
        self._rules = rules
        self._record = self._root / "_rules"
        if (
            self._record.is_complete()
            and (stored_rules := self._record.read_text(_RULES_FILE)) != rules
        ):
            raise RulesMismatchError(
                f"{self.path} was made under {stored_rules}, not {rules}; use a new folder"
            )

    @classmethod
    def raw(cls, spark: SparkSession, path: str, study: Study = Study()) -> StageTables:
        return cls(spark, path, schemas.RAW_TABLES, study.extraction_rules)

    @classmethod
    def curated(
        cls, spark: SparkSession, path: str, study: Study = Study()
    ) -> StageTables:
        return cls(spark, path, schemas.CURATED_TABLES, study.curation_rules)

    def record_rules(self) -> None:
        """Save the rules in the folder. Call this before writing the first table."""
        self._record.write_text_once(_RULES_FILE, self._rules)

    def unfinished(self, ecosystems: Sequence[str]) -> tuple[str, ...]:
        """The ecosystems for which at least one table is missing or incomplete."""
        return tuple(
            ecosystem
            for ecosystem in ecosystems
            if not all(
                self._folder(table, ecosystem).is_complete() for table in self._schemas
            )
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        ecosystems: Sequence[str],
        file_format: str = "csv",
    ) -> None:
        """Write the given ecosystem partitions of a table in one pass, leaving complete partitions unchanged."""
        df = df.select("ecosystem", *self._schemas[table].names)
        with self._root.staging() as staging:
            _create_writer(df, file_format).partitionBy("ecosystem").save(
                (staging / table).path
            )
            self._publish(table, staging / table, df, ecosystems, file_format)

    def write_each(
        self,
        table: str,
        df: DataFrame,
        ecosystems: Sequence[str],
        file_format: str = "csv",
    ) -> None:
        """Write directly from a scan with one concurrent writer per ecosystem, so no task sorts its whole split."""
        filtered_df = df.filter(df["ecosystem"].isin(*ecosystems))
        self.write(
            table,
            with_concurrent_writers(filtered_df, len(ecosystems)),
            ecosystems,
            file_format,
        )

    def write_kept(
        self,
        table: str,
        labelled_df: DataFrame,
        ecosystems: Sequence[str],
        file_format: str,
        count_by: str,
    ) -> DataFrame:
        """Write rows whose `outcome` is `kept`, and return counts of all rows by ecosystem, outcome and `count_by`.

        Rejected rows are staged temporarily so they can be counted without recomputing the input.
        """
        df = labelled_df.select("ecosystem", *self._schemas[table].names, "outcome")
        with self._root.staging() as staging:
            staged_folder = staging / table
            _create_writer(df, file_format).partitionBy("outcome", "ecosystem").save(
                staged_folder.path
            )
            reader = (
                self.spark.read.schema(df.schema)
                .format(file_format)
                .options(**_CSV_READ_OPTIONS)
            )
            counts = checkpoint(
                reader.load(staged_folder.path)
                .groupBy(count_by, "ecosystem", "outcome")
                .count()
            )
            self._publish(
                table, staged_folder / "outcome=kept", df, ecosystems, file_format
            )
        return counts

    def read(self, table: str, ecosystems: Sequence[str]) -> DataFrame:
        """Read the given ecosystem partitions of a table into one DataFrame, detecting each partition's format."""
        paths_by_format: dict[str, list[str]] = {}
        for ecosystem in ecosystems:
            folder = self._folder(table, ecosystem)
            if not folder.is_complete():
                raise FileNotFoundError(
                    f"{folder.path} is missing or incomplete; run the job that writes it"
                )
            paths_by_format.setdefault(
                "parquet" if folder.holds("*.parquet") else "csv", []
            ).append(folder.path)
        return union_all(
            self._load(table, file_format, paths)
            for file_format, paths in paths_by_format.items()
        )

    def _publish(
        self,
        table: str,
        staged_folder: Folder,
        df: DataFrame,
        ecosystems: Sequence[str],
        file_format: str,
    ) -> None:
        for ecosystem in ecosystems:
            partition = staged_folder / f"ecosystem={ecosystem}"
            if not partition.exists():
                _create_writer(
                    df.select(self._schemas[table].names).limit(0), file_format
                ).save(partition.path)
            partition.publish_as(self._folder(table, ecosystem))

    def _folder(self, table: str, ecosystem: str) -> Folder:
        return self._root / f"{table}/ecosystem={ecosystem}"

    def _load(self, table: str, file_format: str, paths: list[str]) -> DataFrame:
        fields = [StructField("ecosystem", schemas.TEXT), *self._schemas[table]]
        reader = self.spark.read.option("basePath", f"{self._root.path}/{table}")
        if file_format == "parquet":
            df = reader.schema(StructType(fields)).parquet(*paths)
        else:
            csv_fields = [
                StructField(f.name, _CSV_COUNT) if f.dataType == schemas.COUNT else f
                for f in fields
            ]
            df = (
                reader.schema(StructType(csv_fields))
                .options(**_CSV_READ_OPTIONS)
                .csv(paths)
            )
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return df.write.format(file_format).options(
        **NO_SUCCESS_MARKER_OPTIONS,
        **(_CSV_WRITE_OPTIONS if file_format == "csv" else {}),
    )
