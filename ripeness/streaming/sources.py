"""File stream sources, including replay of a static table as a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ripeness.operators.scratch import create_scratch_folder
from ripeness.sources.dump import read_parquet

_MIN_ROWS_PER_TASK = 50_000


def file_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(input_dir))
    )


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about `batches` micro-batches, e.g. for a backfill.

    A multi-file table is streamed in place. A single file cannot span batches, so it is first rewritten as smaller files.
    """
    table = read_parquet(spark, path, schema)
    if _count_files(spark, path) == 1:
        path = f"{create_scratch_folder(spark, 'replay')}/files"
        rows_per_batch = math.ceil(table.count() / batches)
        tasks_per_batch = min(
            rows_per_batch // _MIN_ROWS_PER_TASK + 1,
            spark.sparkContext.defaultParallelism,
        )
        table.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / tasks_per_batch)
        ).parquet(path)
    return file_stream(
        spark, path, schema, math.ceil(_count_files(spark, path) / batches)
    )


def _count_files(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).count()
