"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Run with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. The data directory contains the Parquet tables
`documents`, `labels` and `benchmark`. Each stage takes the session, the previous stage's output and the data
directory. All but the last preserve the input schema. Edge cases are handled by the underlying operators.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ripeness.llm.decontamination import drop_contaminated, find_leaks
from ripeness.llm.mixing import mix_sources, plan_mixture
from ripeness.llm.quality import (
    LikelihoodRatio,
    filter_by_quality,
    select_trusted_documents,
)
from ripeness.llm.queries import (
    SOURCE_WEIGHTS,
    TRAINING_LAYOUT,
    TRAINING_TOKENIZER,
    read_table,
    shard_checksums,
)
from ripeness.llm.simhash import drop_near_duplicates
from ripeness.llm.token_shards import write_token_shards
from ripeness.operators.scratch import create_scratch_folder, scratch_table
from ripeness.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the labeled trusted set."""
    trusted_docs = select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return filter_by_quality(docs, LikelihoodRatio.fit(trusted_docs, docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates and repeated rows, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited copy of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies keep the original ID."""
    return mix_sources(docs, plan_mixture(docs, SOURCE_WEIGHTS))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row as token IDs and return the index read back from the shards.

    Null text is encoded as just the EOS token. Without `output_dir`, the shards last only until the application exits.
    """
    shard_dir = output_dir or create_scratch_folder(spark, "tokens")
    write_token_shards(docs, shard_dir, TRAINING_TOKENIZER, TRAINING_LAYOUT)
    return shard_checksums(spark, shard_dir)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = scratch_table(stage(spark, docs, data_dir))
    return last_stage(spark, docs, data_dir, output_dir)


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    index_df = run(build_session(), args.data_dir, args.output_dir)
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
