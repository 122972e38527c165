"""Split CSV files with multiline quoted fields into records, in parallel and without dropping lines.

The first and last lines of a multiline record have an odd number of quotes, and all lines between have an even number.
A candidate span is validated from per-line separator counts before any text is concatenated. Records can therefore be
any length, while an unclosed quote corrupts only its own line and never builds an oversized string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripeness.operators.joins import lookup_join
from ripeness.operators.ordered import OrderedGroups, row_number, running_max
from ripeness.operators.scratch import scratch_table

# Matches one RFC 4180 field without backtracking.
FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `file` as `csv_text` lines with 1-based `line` numbers. Only LF terminates a line.

    Line numbers are derived from per-split line counts, which avoids sorting the text.
    """
    lines = spark.read.text(str(path), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS index",
        "value AS csv_text",
    )
    staged = scratch_table(lines)
    splits = staged.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("index").alias("last")
    )
    offset = F.sum("lines").over(Window.partitionBy("file").orderBy("split")) - F.col(
        "last"
    )
    offsets = scratch_table(splits.select("file", "split", offset.alias("offset")))
    return lookup_join(staged, offsets, ["file", "split"]).selectExpr(
        "file", "split", "index + offset AS line", "csv_text"
    )


def find_records(
    lines: DataFrame, field_count: int, ends_with_return: bool
) -> DataFrame:
    """Group lines into records with `file`, `first_line`, `line_count` and `csv_text` columns.

    Every line belongs to exactly one record. In file order, each record is the valid multiline span that starts at
    the next line or, failing that, the line alone. With `ends_with_return`, a record's trailing carriage return is
    treated as part of its line ending and stripped.
    """
    span_lines = _find_multiline_records(
        lines, field_count, ends_with_return
    ).selectExpr("file", "first", "explode(sequence(first, last)) AS line")
    tagged = lookup_join(lines, span_lines, ["file", "line"], "left")
    single_line = tagged.filter("first IS NULL").selectExpr(
        "file", "line AS first_line", "1L AS line_count", "csv_text"
    )
    multiline = (
        tagged.filter("first IS NOT NULL")
        .groupBy("file", "first")
        .agg(
            F.count("*"),
            F.expr(r"listagg(csv_text, '\n') WITHIN GROUP (ORDER BY line)"),
        )
    )
    return single_line.union(multiline).withColumn(
        "csv_text", _strip_line_ending(ends_with_return)
    )


def _strip_line_ending(ends_with_return: bool) -> Column:
    strip_cr_expr = (
        r"if(endswith(csv_text, '\r'), left(csv_text, length(csv_text) - 1), csv_text)"
    )
    return F.expr(strip_cr_expr if ends_with_return else "csv_text")


def _find_multiline_records(
    lines: DataFrame, field_count: int, ends_with_return: bool
) -> DataFrame:
    """Return the `first` and `last` line number of each multiline record."""

    def count_separators(*parts: Column) -> Column:
        """Count a quote-balanced line's separators. If malformed, return `field_count`, too many for a valid record."""
        text = F.concat(F.lit(","), *parts)
        count = F.regexp_count(text, F.lit(f",{FIELD_PATTERN}")) - 1
        return F.when(text.rlike(rf"\A(?:,{FIELD_PATTERN})++\z"), count).otherwise(
            field_count
        )

    quote = F.lit('"')
    text = F.col("csv_text")
    is_odd = F.col("is_odd")
    has_odd_quotes = F.expr(
        """(octet_length(csv_text) - octet_length(replace(csv_text, '"'))) % 2 = 1"""
    )
    closing_count = count_separators(quote, _strip_line_ending(ends_with_return))
    # Skip lines without quotes: inside a quoted field they are always valid and contribute no separators.
    line_stats = (
        lines.filter(text.contains('"'))
        .withColumn("is_odd", has_odd_quotes)
        .select(
            "file",
            "line",
            F.when(is_odd, F.col("line")).alias("odd_line"),
            F.when(is_odd, count_separators(text, quote)).alias("if_opening"),
            F.when(is_odd, closing_count)
            .otherwise(count_separators(quote, text, quote))
            .alias("if_continuing"),
        )
    )
    tagged = (
        OrderedGroups.of(line_stats, ["file"])
        .scan(["line"], opened=running_max("odd_line").before())
        .rows()
    )
    unpivot_expr = "stack(2, opened, odd_line, if_continuing, odd_line, NULL, if_opening) AS (first, last, separators)"
    valid_spans = (
        tagged.selectExpr("file", unpivot_expr)
        .filter("first IS NOT NULL")
        .groupBy("file", "first")
        .agg(
            F.expr(f"if(sum(separators) = {field_count - 1}, max(last), NULL) AS last")
        )
        .filter("last IS NOT NULL")
    )
    # Valid spans overlap when one starts on the last line of the previous one. Keep every other span in such a chain,
    # as a sequential parser would.
    chains = (
        OrderedGroups.of(valid_spans, ["file"])
        .scan(["first"], place=row_number(), previous_last=running_max("last").before())
        .scan(
            ["first"],
            chain_start=running_max(F.expr("if(previous_last <=> first, NULL, place)")),
        )
    )
    return scratch_table(
        chains.rows()
        .filter("(place - chain_start) % 2 = 0")
        .select("file", "first", "last")
    )
