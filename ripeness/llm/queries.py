"""Queries that run each operator on a full table from a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripeness.llm import mixing, quality, warc
from ripeness.llm.decontamination import find_leaks, flag_contaminated
from ripeness.llm.html_extraction import extract_main_text
from ripeness.llm.line_dedup import remove_similar_lines
from ripeness.llm.simhash import find_near_duplicate_groups
from ripeness.llm.token_counts import count_tokens
from ripeness.llm.token_shards import ShardLayout, read_token_shards, write_token_shards
from ripeness.operators.scratch import create_scratch_folder, scratch_table

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TRAINING_TOKENIZER = "word_bpe_49k.json"
TRAINING_LAYOUT = ShardLayout(end_id=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mixture with round-robin source weights 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = scratch_table(
        documents.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    with_copies = mixing.assign_copies(
        doc_sizes, mixing.plan_mixture(doc_sizes, SOURCE_WEIGHTS, F.col("size"))
    )
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    cleaned = remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "text", "n_lines", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using documents labelled as trusted for reference."""
    documents = read_table(spark, data_dir, "documents")
    trusted = quality.select_trusted_documents(
        documents, read_table(spark, data_dir, "labels")
    )
    assessed = quality.assess_quality(
        documents, quality.LikelihoodRatio.fit(trusted, documents)
    )
    return assessed.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read them back and return each page's record metadata."""
    output_dir = create_scratch_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    metadata_columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    records = scratch_table(
        warc.read_warc(spark, output_dir).select(
            *metadata_columns, "record_id", "refers_to_record"
        )
    )
    return warc.resolve_revisits(records).select(*metadata_columns, "refers_to")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and return each document's offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        output_dir,
        TRAINING_TOKENIZER,
        TRAINING_LAYOUT,
    )
    return shard_checksums(spark, output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and minimum word-level edit distance."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(documents.select("doc_id"), leaks)


def shard_checksums(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return the offset, token count and CRC-32 of each document in a directory of token shards."""
    return read_token_shards(spark, shard_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
