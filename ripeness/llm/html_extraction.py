"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek 2011).

The first pass classifies each block independently by length, link density, stop word density and boilerplate markup.
Many blocks are too short to classify this way. The second pass labels them from their nearest classified neighbours,
since content and boilerplate both tend to be contiguous. Pages are independent, so no shuffle is needed.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.llm.frames import text_or_empty
from ripeness.llm.html_blocks import Block, split_into_blocks
from ripeness.llm.stop_words import STOP_WORDS
from ripeness.llm.workers import ship_library


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    UNDECIDED = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters; densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with the main `text` and its length in code points, `n_chars`.

    Content blocks are joined with newlines in page order. Null, empty and contentless pages yield an empty string, and
    malformed HTML is parsed leniently, as in a browser. The result depends only on `html`, so duplicate rows get
    identical output.
    """

    @F.arrow_udf("string")
    def extract_text_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), rules) for html in column),
            pa.string(),
            size=len(column),
        )

    ship_library(pages.sparkSession)
    extracted = pages.withColumn("text", extract_text_udf(text_or_empty("html"))).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    If the markup declares an article or main area, blocks outside it are dropped and its boundaries count as good
    neighbours. Otherwise, the page boundaries count as bad neighbours.

    Some sites wrap the whole page in a form, or in an element with a name like `content-sidebar-wrap`. If no other
    content is found, each wrapper containing an `h1` is processed as a separate page and the longest text is returned.
    """
    blocks = split_into_blocks(html)
    return _extract_content(blocks, rules) or max(
        (_extract_content(page, rules) for page in _find_wrapped_pages(blocks)),
        key=len,
        default="",
    )


def _find_wrapped_pages(blocks: Sequence[Block]) -> list[list[Block]]:
    blocks_by_wrapper = defaultdict(list)
    for block in blocks:
        if block.wrapper:
            blocks_by_wrapper[block.wrapper].append(replace(block, is_furniture=False))
    return [
        page
        for page in blocks_by_wrapper.values()
        if any(block.heading == 1 for block in page)
    ]


def _extract_content(blocks: Sequence[Block], rules: BlockRules) -> str:
    max_prominence = max(
        (block.prominence for block in blocks if not block.is_furniture), default=0
    )
    content_texts = []
    for in_content_area, group in groupby(
        blocks, lambda block: block.prominence >= max_prominence
    ):
        if in_content_area:
            # Drop boilerplate inside an article, such as ads, so it does not affect the surrounding paragraphs' labels.
            region = [
                block for block in group if not (max_prominence and block.is_furniture)
            ]
            labels = [_classify_block(block, rules) for block in region]
            content_mask = _classify_in_context(
                region, labels, Label.GOOD if max_prominence else Label.BAD, rules
            )
            content_texts += [
                block.text
                for block, is_content in zip(region, content_mask)
                if is_content
            ]
    return "\n".join(content_texts)


def _classify_block(block: Block, rules: BlockRules) -> Label:
    if block.is_furniture or block.link_chars > rules.max_link_density * len(
        block.text
    ):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.UNDECIDED
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density:
        return Label.GOOD if block.prominence else Label.NEAR_GOOD
    # Tables, code and other languages also lack stop words, so only reject shorter blocks outside the content area.
    return (
        Label.UNDECIDED
        if block.prominence or len(block.text) >= rules.long_length
        else Label.BAD
    )


def _classify_in_context(
    blocks: Sequence[Block],
    labels: list[Label],
    boundary_label: Label,
    rules: BlockRules,
) -> list[bool]:
    """A nearly good block needs one good neighbour. An undecided one needs two, or one inside a declared article.

    A heading goes with the text that follows it closely. Without any good block, the nearly good ones are the content.
    """
    if boundary_label is Label.BAD and Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.NEAR_GOOD else label for label in labels]
    min_good_neighbours = {
        Label.NEAR_GOOD: 1,
        Label.UNDECIDED: 1 if boundary_label is Label.GOOD else 2,
    }
    context_free_labels = labels
    for ambiguous_label, min_count in min_good_neighbours.items():
        before, after = (
            _forward_fill_labels(labels, boundary_label),
            _forward_fill_labels(labels[::-1], boundary_label)[::-1],
        )
        good_neighbours = (pair.count(Label.GOOD) for pair in zip(before, after))
        inferred_labels = (
            Label.GOOD if count >= min_count else Label.BAD for count in good_neighbours
        )
        labels = [
            new if old is ambiguous_label else old
            for old, new in zip(labels, inferred_labels)
        ]

    content_mask = [label is Label.GOOD for label in labels]
    gap_indices = []
    gap_chars = None
    for index in reversed(range(len(blocks))):
        if content_mask[index] or context_free_labels[index] is Label.BAD:
            gap_indices = []
            gap_chars = 0 if content_mask[index] else None
        elif gap_chars is not None and gap_chars <= rules.long_length:
            gap_indices.append(index)
            gap_chars += len(blocks[index].text)
            if blocks[index].heading:
                for gap_index in gap_indices:
                    content_mask[gap_index] = True
    return content_mask


def _forward_fill_labels(labels: list[Label], boundary_label: Label) -> list[Label]:
    """Return the nearest preceding GOOD or BAD label for each block, defaulting to `boundary_label`."""
    preceding_labels, last_label = [], boundary_label
    for label in labels:
        preceding_labels.append(last_label)
        if label in (Label.GOOD, Label.BAD):
            last_label = label
    return preceding_labels
