"""Format conversations as training text with a loss mask, using vectorized operations.

Spark sorts, escapes and groups the turns. Each task then formats a whole batch without looping over strings: it
computes segment lengths, converts them to offsets, and scatters markers, roles and texts into one preallocated
Arrow buffer. Very long conversations are split into parts that are formatted by separate tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripeness.llm.arrays import blocks, lengths_to_offsets, concat_ranges
from ripeness.llm.frames import text_or_empty
from ripeness.llm.text import SLICE_BYTES, Texts, iter_slices
from ripeness.llm.workers import Batches, rows_to_batch, map_batches, ship_library
from ripeness.operators.ordered import OrderedGroups, row_number
from ripeness.operators.skew import find_skewed_keys

TURNS_PER_PART = 1024

_ROWS_PER_BATCH = 4096
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `role_open`, the role, `role_close`, a newline, the text, `turn_close` and a newline.

    These markers and the `reserved` strings of other templates are escaped in roles and texts by inserting a backslash
    after their first character. Existing backslashes are doubled, so removing the escapes restores the original.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_close: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        for marker in (self.role_close, self.turn_close):
            if any(marker.startswith(marker[i:]) for i in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could be taken for its start"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.role_open, self.role_close, self.turn_close, *self.reserved)

    def escape(self, text: Column, prefix: str, suffix: str) -> Column:
        """Escape backslashes and control strings, including any formed with the adjacent `prefix` or `suffix`."""
        control_patterns = [
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)"
            for control in self.control_strings
        ]
        escaped = F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")
        splits = [
            (control[:i], control[i:])
            for control in self.control_strings
            for i in range(1, len(control))
        ]
        boundary_patterns = [
            rf"\A(?=\Q{tail}\E)" for head, tail in splits if prefix.endswith(head)
        ]
        boundary_patterns += [
            rf"(?<=\Q{head}\E)\z" for head, tail in splits if suffix.startswith(tail)
        ]
        return (
            F.regexp_replace(escaped, "|".join(boundary_patterns), r"\\")
            if boundary_patterns
            else escaped
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.?)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        *turns, remainder = formatted.split(f"{self.turn_close}\n")
        for turn in turns:
            role, separator, text = turn.partition(f"{self.role_close}\n")
            if not (separator and role.startswith(self.role_open)):
                raise ValueError(f"not a turn of this template: {turn[:80]!r}")
            yield self.unescape(role.removeprefix(self.role_open)), self.unescape(text)
        if remainder:
            raise ValueError(f"an unfinished turn: {remainder[:80]!r}")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `n_parts`, `text` and `loss_spans`.

    Each conversation produces one row, unless it exceeds `turns_per_part` turns and is split into zero-indexed parts
    that concatenate to the full text. `loss_spans` holds the `start` and `end` of each text whose role is in
    `loss_roles`, as code point offsets within the part.

    Turns are sorted ascending with nulls last, breaking ties by role and text. Duplicate rows are kept. A null role or
    text is treated as empty, and all rows with a null `conv_id` form one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = OrderedGroups.given(
        normalized_df, ["conv_id"], find_skewed_keys(normalized_df, ["conv_id"])
    )
    sort_columns = ["is_unnumbered", "turn", "role", "text"]
    numbered_df = conversations.scan(
        sort_columns, place=row_number(), n_turns=row_number().overall()
    ).rows()
    turn_struct = F.struct(
        "place",
        template.escape(F.col("role"), template.role_open, template.role_close).alias(
            "role"
        ),
        template.escape(
            F.col("text"), f"{template.role_close}\n", template.turn_close
        ).alias("text"),
        F.col("role").isin(*loss_roles).alias("has_loss"),
    )
    parts_df = numbered_df.groupBy(
        "conv_id",
        F.expr(f"(place - 1) div {turns_per_part} AS part"),
        F.expr(f"(n_turns - 1) div {turns_per_part} + 1 AS n_parts"),
    ).agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))

    @F.arrow_udf(
        "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
    )
    def assemble_turns(column: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.binary_length(column.flatten().field("text")).to_numpy()
        )[_turn_offsets(column)]
        return pa.concat_arrays(
            [
                _apply_template(column[block], template)
                for block in blocks(offsets, SLICE_BYTES)
            ]
        )

    ship_library(turns.sparkSession)
    return parts_df.withColumn("formatted", assemble_turns("turns")).select(
        "conv_id", "part", "n_parts", "formatted.*"
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for reconciliation with the source.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256` over each turn's role and text, both terminated by a
    newline; `loss_chars` and `loss_sha256` over the unescaped text in the loss spans; and `formatted_chars`. Hashing is
    sequential, so the parts of a long conversation stream through a single task, which holds one part at a time.
    """

    def digest_parts(batches: Batches) -> Batches:
        parts = (
            part
            for batch in batches
            for rows in iter_slices(batch["text"])
            for part in batch[rows].to_pylist()
        )
        digests = (
            (key, *_digest_conversation(group, template))
            for key, group in groupby(parts, lambda part: part["conv_id"])
        )
        for chunk in batched(digests, _ROWS_PER_BATCH):
            yield rows_to_batch(list(chunk), _DIGEST_SCHEMA)

    single_part_df = formatted_df.filter("n_parts = 1")
    multi_part_df = (
        formatted_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(single_part_df, digest_parts, _DIGEST_SCHEMA).union(
        map_batches(multi_part_df, digest_parts, _DIGEST_SCHEMA)
    )


def _turn_offsets(conversations: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(conversations.value_lengths().to_numpy())


def _apply_template(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    turns = conversations.flatten()
    turn_offsets = _turn_offsets(conversations)
    segments = [
        pa.repeat(template.role_open, len(turns)),
        turns.field("role"),
        pa.repeat(f"{template.role_close}\n", len(turns)),
        turns.field("text"),
        pa.repeat(f"{template.turn_close}\n", len(turns)),
    ]
    stride, text_index = len(segments), 3
    byte_offsets = lengths_to_offsets(
        np.column_stack([pc.binary_length(segment) for segment in segments]).ravel()
    )
    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )

    output = np.frombuffer(pa.allocate_buffer(int(byte_offsets[-1])), np.uint8)
    for i, segment in enumerate(map(Texts.of, segments)):
        output[concat_ranges(byte_offsets[i:-1:stride], np.diff(segment.bounds))] = (
            segment.data
        )
    texts = Texts(output, byte_offsets[stride * turn_offsets]).to_arrow()

    has_loss = turns.field("has_loss").to_numpy(zero_copy_only=False)
    part_starts = np.repeat(
        char_offsets[stride * turn_offsets[:-1]], np.diff(turn_offsets)
    )
    span_endpoints = [
        (char_offsets[text_index + side :: stride] - part_starts)[has_loss]
        for side in (0, 1)
    ]
    span_offsets = pa.array(lengths_to_offsets(has_loss)[turn_offsets], pa.int32())
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(span_endpoints, ["start", "end"])
    )
    return pa.StructArray.from_arrays([texts, spans], ["text", "loss_spans"])


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
